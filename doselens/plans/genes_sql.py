"""DuckDB reference queries for the gene selection jobs."""

from doselens.plans.shared_sql import COHORT, FOLDS, MATRIX

_WHOLE_COHORTS = f"{COHORT}, {MATRIX}, training AS (SELECT *, 0 AS fold FROM cohort)"

_TRAINING_FOLDS = f"""{FOLDS}, {MATRIX},
training AS (
    SELECT drug, lab_id, label, tested.fold
    FROM folds JOIN (SELECT DISTINCT drug, fold FROM folds) AS tested USING (drug) WHERE folds.fold != tested.fold
)"""

_TOTALS = """
totals AS (
    SELECT drug, fold, gene, count(*) FILTER (value > 1) AS n_expressed,
        count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1,
        sum(value) FILTER (label = 0) AS o0, sum(value) FILTER (label = 1) AS o1
    FROM training JOIN matrix USING (lab_id) GROUP BY ALL HAVING n0 > 0 AND n1 > 0
)"""

_SELECTED_GENES = """
tails AS (
    SELECT drug, fold, gene, o0 / n0 - o1 / n1 AS log_fc FROM totals WHERE n_expressed >= least(n0, n1)
    WINDOW genes AS (PARTITION BY drug, fold)
    QUALIFY log_fc <= quantile_cont(log_fc, 0.25) OVER genes OR log_fc >= quantile_cont(log_fc, 0.75) OVER genes
),
taken AS (
    SELECT *, row_number() OVER (PARTITION BY drug, fold ORDER BY round(abs(log_fc), 6) DESC, gene)::INT AS gene_rank
    FROM tails QUALIFY gene_rank <= 30
)"""

_CHI2 = """
    (o0 + o1) * n0 / (n0 + n1) AS e0, (o0 + o1) * n1 / (n0 + n1) AS e1,
    if(o0 + o1 = 0, 0, (o0 - e0) ** 2 / e0 + (o1 - e1) ** 2 / e1) AS chi2"""

GENE_ABUNDANCE = f"""WITH {_WHOLE_COHORTS}, {_TOTALS}
SELECT drug, gene, n_expressed, n_expressed >= least(n0, n1) AS kept, o0 / n0 AS mean_low, o1 / n1 AS mean_high
FROM totals"""

DIFFERENTIAL_GENES = f"WITH {_WHOLE_COHORTS}, {_TOTALS}, {_SELECTED_GENES} SELECT * EXCLUDE (fold) FROM taken"

CHI2_GENES = f"""WITH {_WHOLE_COHORTS}, {_TOTALS}
SELECT drug, gene, chi2, row_number() OVER (PARTITION BY drug ORDER BY round(chi2, 6) DESC, gene)::INT AS gene_rank
FROM (SELECT drug, gene, {_CHI2} FROM totals) QUALIFY gene_rank <= 100"""

DIFFERENTIAL_GENES_BY_FOLD = (
    f"WITH {_TRAINING_FOLDS}, {_TOTALS}, {_SELECTED_GENES} SELECT * FROM taken"
)

FOLD_MATRICES = f"""WITH {_TRAINING_FOLDS}, {_TOTALS}, {_SELECTED_GENES}
SELECT drug, taken.fold, lab_id, taken.fold = folds.fold AS is_test, 1 - label AS true_label,
    list(value ORDER BY gene) AS cpms
FROM taken JOIN folds USING (drug) JOIN matrix USING (lab_id, gene) GROUP BY ALL"""

LEAVE_ONE_OUT_GENE_COUNTS = f"""WITH {_WHOLE_COHORTS}, {_TOTALS},
splits AS (
    SELECT drug, lab_id, gene, t.n0 + t.n1 AS n_splits, t.n0 - (1 - label) AS n0, t.n1 - label AS n1,
        t.o0 - value * (1 - label) AS o0, t.o1 - value * label AS o1
    FROM cohort JOIN matrix USING (lab_id) JOIN totals t USING (drug, gene) WHERE least(t.n0, t.n1) >= 2
)
SELECT drug, gene, count(*) AS frequency, n_splits FROM (
    SELECT * FROM (SELECT *, {_CHI2} FROM splits)
    QUALIFY row_number() OVER (PARTITION BY drug, lab_id ORDER BY round(chi2, 6) DESC, gene) <= 100
) GROUP BY ALL"""
