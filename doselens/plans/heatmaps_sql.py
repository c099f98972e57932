"""DuckDB reference query for the heat map matrix."""

from doselens.plans.shared_sql import COHORT, MATRIX

SCALED_MATRIX = f"""WITH {COHORT}, {MATRIX}
SELECT drug, lab_id, gene, label,
    (value - min(value) OVER samples) / nullif(max(value) OVER samples - min(value) OVER samples, 0) AS scaled
FROM cohort JOIN (SELECT DISTINCT * FROM curated_genes) USING (drug) JOIN matrix USING (lab_id, gene)
WINDOW samples AS (PARTITION BY drug, gene)"""
