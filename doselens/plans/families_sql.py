"""DuckDB reference queries for the drug family jobs."""

from doselens.plans.shared_sql import BOX_PLOTS, FAMILY_DRUGS, VALID_RESPONSES

_WELL_SCREENED_DRUGS = "SELECT string_split(side_inhibitor, ' ')[1] FROM drug_responses WHERE side_count > 300"

FAMILIES_OF_DRUGS = """
SELECT split_part(inhibitor, ' ', 1) AS drug, string_agg(drug_family, ', ' ORDER BY drug_family) AS families,
    count(DISTINCT drug_family) AS n_families
FROM drug_families WHERE inhibitor IS NOT NULL AND drug_family IS NOT NULL GROUP BY ALL"""

FAMILY_MEMBERSHIP = f"""WITH {FAMILY_DRUGS},
eligible AS (SELECT DISTINCT string_split(inhibitor, ' ')[1] AS drug FROM drug_families WHERE drug IN ({_WELL_SCREENED_DRUGS}))
SELECT drug_family, drug, family_drugs.drug IS NOT NULL AS in_family
FROM (
    SELECT drug_family, unnest((SELECT list(drug) FROM eligible)) AS drug
    FROM (SELECT DISTINCT drug_family FROM drug_families WHERE drug_family IS NOT NULL)
) LEFT JOIN family_drugs USING (drug_family, drug)"""

FAMILY_OVERLAPS = f"""WITH {FAMILY_DRUGS},
members AS (SELECT *, count(*) OVER (PARTITION BY drug_family) AS n FROM family_drugs WHERE drug IN ({_WELL_SCREENED_DRUGS}))
SELECT a.drug_family AS family_a, b.drug_family AS family_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
    string_agg(drug, ',' ORDER BY drug) AS shared_drugs
FROM members a JOIN members b USING (drug) WHERE a.drug_family < b.drug_family GROUP BY ALL"""

FAMILY_BOX_PLOTS = f"""WITH {VALID_RESPONSES},
measured AS (
    SELECT drug_family AS name, inhibitor AS kind, auc AS value
    FROM usable JOIN (SELECT DISTINCT * FROM drug_families WHERE drug_family IS NOT NULL) USING (inhibitor)
), {BOX_PLOTS}
SELECT name AS drug_family, kind AS inhibitor, * EXCLUDE (name, kind) FROM boxes"""
