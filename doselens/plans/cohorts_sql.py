"""DuckDB reference queries for the cohort jobs that use no random sampling."""

from doselens.plans.shared_sql import COHORT, FOLDS, LABELLED, MATRIX

MATCHED_SAMPLES = f"""WITH {COHORT}, {MATRIX}
SELECT drug, lab_id, label, count(*) FILTER (NOT filled) AS n_genes
FROM cohort JOIN matrix USING (lab_id) GROUP BY ALL"""

ATTRITION = f"""WITH {LABELLED},
samples AS (
    SELECT drug, count(DISTINCT label) AS n_labels, max(label) AS label,
        lab_id IN (SELECT lab_id FROM gene_counts) AS sequenced
    FROM labelled WHERE lab_id IS NOT NULL GROUP BY drug, lab_id
)
SELECT drug, count(n_labels) AS n_screened, count(*) FILTER (n_labels = 0) AS n_middle,
    count(*) FILTER (n_labels = 2) AS n_conflicting, count(*) FILTER (n_labels = 1 AND NOT sequenced) AS n_unsequenced,
    count(*) FILTER (n_labels = 1 AND sequenced AND label = 0) AS n_low,
    count(*) FILTER (n_labels = 1 AND sequenced AND label = 1) AS n_high
FROM (SELECT DISTINCT drug FROM labelled) LEFT JOIN samples USING (drug) GROUP BY drug"""

SAMPLE_VECTORS = f"""WITH {MATRIX}
SELECT lab_id, list(value ORDER BY gene) AS cpms, count(*) FILTER (filled) AS n_filled FROM matrix GROUP BY lab_id"""

STRATIFIED_FOLDS = f"WITH {FOLDS} SELECT * FROM folds"

LEAVE_ONE_OUT_SPLITS = f"""WITH {COHORT}
SELECT drug, row_number() OVER (PARTITION BY drug ORDER BY lab_id) - 1 AS split_no, lab_id, label,
    count(*) FILTER (label = 0) OVER others AS n_train_low, count(*) FILTER (label = 1) OVER others AS n_train_high
FROM cohort
WINDOW others AS (PARTITION BY drug ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""
