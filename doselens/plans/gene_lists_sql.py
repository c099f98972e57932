"""DuckDB reference queries for the gene list jobs."""

from doselens.plans.shared_sql import RUN_KEYS

_GENE_LISTS = f"""
lists AS (
    SELECT {RUN_KEYS}, split_name, list(DISTINCT gene) AS genes FROM selected_genes WHERE gene IS NOT NULL GROUP BY ALL
)"""

_SHARED_GENE_COLUMNS = "len(shared) AS n_shared, coalesce(array_to_string(list_sort(shared), ','), '') AS shared_genes"

FOLD_GENE_COUNTS = f"""
SELECT {RUN_KEYS}, gene, count(DISTINCT split_name) AS frequency
FROM selected_genes JOIN genes USING (gene) WHERE split_name != 'hold_out' GROUP BY ALL"""

FAMILY_GENE_COUNTS = """
SELECT drug_family, study_id, drug, selector, classifier, gene, count(DISTINCT iteration) AS frequency
FROM selected_genes JOIN genes USING (gene) JOIN drug_families ON drug = string_split(inhibitor, ' ')[1]
WHERE split_name = 'hold_out' AND drug_family IS NOT NULL
    AND NOT (drug_family = 'KINASE_CLASS_C' AND inhibitor IN ('Jorvexatib (JV-77)', 'ZR80213'))
GROUP BY ALL"""

FAMILY_FOLD_GENE_COUNTS = f"""
SELECT drug_family, {RUN_KEYS}, gene, count(DISTINCT split_name) AS frequency
FROM selected_genes JOIN genes USING (gene) JOIN drug_families ON drug = string_split(inhibitor, ' ')[1]
WHERE split_name != 'hold_out' AND drug_family IS NOT NULL
    AND NOT (drug_family = 'KINASE_CLASS_C' AND inhibitor IN ('Jorvexatib (JV-77)', 'ZR80213'))
GROUP BY ALL"""

RANKED_GENE_COUNTS = """
SELECT study_id, iteration, drug, gene, symbol, coalesce(n, 0) AS frequency,
    row_number() OVER (PARTITION BY study_id, iteration, drug ORDER BY frequency DESC, gene)::INT AS gene_rank
FROM (
    SELECT *, unnest((SELECT list(gene) FROM genes)) AS gene
    FROM (SELECT DISTINCT study_id, iteration, drug FROM selected_genes)
)
JOIN genes USING (gene)
LEFT JOIN (
    SELECT study_id, iteration, drug, gene, count(DISTINCT (selector, split_name)) AS n FROM selected_genes GROUP BY ALL
) USING (study_id, iteration, drug, gene)"""

SELECTOR_OVERLAPS = f"""WITH {_GENE_LISTS}
SELECT study_id, iteration, drug, classifier, split_name, n_dge - len(shared) AS dge_only,
    n_shap - len(shared) AS shap_only, {_SHARED_GENE_COLUMNS}
FROM (
    SELECT a.*, len(a.genes) AS n_dge, len(b.genes) AS n_shap, list_intersect(a.genes, b.genes) AS shared
    FROM lists a JOIN lists b USING (study_id, iteration, drug, classifier, split_name)
    WHERE a.selector = 'dge' AND b.selector = 'shap'
)"""

GENE_LIST_UNIONS = """
SELECT study_id, iteration, drug, split_name, gene, bool_or(selector = 'shap') AS by_shap,
    bool_or(selector = 'dge') AS by_dge
FROM selected_genes WHERE selector IN ('shap', 'dge') AND gene IS NOT NULL
GROUP BY study_id, iteration, drug, split_name, gene
WINDOW split AS (PARTITION BY study_id, iteration, drug, split_name)
QUALIFY bool_or(by_shap) OVER split AND bool_or(by_dge) OVER split"""

DRUG_OVERLAPS = f"""WITH {_GENE_LISTS}
SELECT study_id, iteration, selector, classifier, split_name, drug AS drug_a, drug_b, n_a - len(shared) AS a_only,
    n_b - len(shared) AS b_only, {_SHARED_GENE_COLUMNS}
FROM (
    SELECT a.*, b.drug AS drug_b, len(a.genes) AS n_a, len(b.genes) AS n_b, list_intersect(a.genes, b.genes) AS shared
    FROM lists a JOIN lists b USING (study_id, iteration, selector, classifier, split_name) WHERE a.drug < b.drug
)"""
