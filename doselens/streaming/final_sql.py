"""DuckDB reference queries for the streaming jobs' output tables once all input has been processed."""

from doselens.plans.shared_sql import (
    CONFUSION_AGGS,
    HOLDOUT,
    EXPECTED_RUNS,
    RATES,
    RUN_KEYS,
    VALID_RESPONSES,
)

WEEKLY_RESPONSES = f"""WITH {VALID_RESPONSES}
SELECT drug, date_trunc('week', measured_at)::DATE AS week_start, count(*) AS n, avg(auc) AS mean_auc,
    min(auc) AS min_auc, max(auc) AS max_auc
FROM usable WHERE measured_at IS NOT NULL GROUP BY ALL"""

LATEST_RESPONSES = """
SELECT inhibitor, lab_id, row_id, auc, if(isfinite(ic50), ic50, NULL) AS ic50,
    count(*) OVER (PARTITION BY inhibitor, lab_id) AS n_measurements
FROM drug_responses WHERE inhibitor IS NOT NULL AND lab_id IS NOT NULL AND isfinite(auc)
QUALIFY row_number() OVER (PARTITION BY inhibitor, lab_id ORDER BY measured_at DESC NULLS LAST, row_id DESC) = 1"""

STUDY_CONFUSION = f"""WITH {HOLDOUT}
SELECT study_id, drug, selector, classifier, {CONFUSION_AGGS}, {RATES}
FROM holdout GROUP BY study_id, drug, selector, classifier"""

DRUG_GENE_COUNTS = """
SELECT drug, selector, gene, symbol, count(DISTINCT (study_id, iteration, split_name)) AS frequency
FROM selected_genes JOIN genes USING (gene) GROUP BY ALL"""

STUDY_PROGRESS = f"""WITH {EXPECTED_RUNS},
runs AS (
    SELECT study_id, validation IS NOT NULL AS wanted, arrived
    FROM ordered FULL JOIN (SELECT DISTINCT {RUN_KEYS}, true AS arrived FROM holdout_results) USING ({RUN_KEYS})
)
SELECT study_id, count(*) FILTER (wanted) AS n_ordered, count(*) FILTER (wanted AND arrived) AS n_arrived,
    count(*) FILTER (NOT wanted) AS n_unordered, n_arrived = n_ordered AND n_arrived > 0 AS complete
FROM studies LEFT JOIN runs USING (study_id) WHERE validation = 'cv_and_test' GROUP BY study_id"""
