"""DuckDB reference queries for the expected output of the ingestion jobs."""

from doselens.plans.shared_sql import CV, NUMBER_PATTERN

_CELLS = f"""
lines AS (SELECT *, string_split(line_text, chr(9)) AS fields FROM (SELECT DISTINCT * FROM matrix_lines)),
headers AS (SELECT file_id, layout, fields AS header FROM lines WHERE line_no = 0),
cells AS (
    SELECT file_id, layout, line_no, delivered_at, (place - 1)::INT AS field_no, first_field, second_field, name,
        CASE WHEN regexp_full_match(field, {NUMBER_PATTERN}) AND isfinite(try_cast(field AS DOUBLE))
            THEN try_cast(field AS DOUBLE) END AS value
    FROM (
        SELECT file_id, layout, line_no, delivered_at, fields[1] AS first_field, fields[2] AS second_field,
            generate_subscripts(fields, 1) AS place, unnest(fields) AS field, unnest(header) AS name
        FROM lines JOIN headers USING (file_id, layout)
        WHERE line_no != 0 AND len(fields) = len(header) AND fields[1] != ''
    )
    WHERE place > if(layout = 'generic', 1, 2)
)"""

_LABEL_EXPR = """
    CASE WHEN cohort = 'vital' THEN (group_text IS NOT DISTINCT FROM 'Alive')::INT
        WHEN cohort = 'treatment' AND group_text IN ('Group 1', '1') THEN 0
        WHEN cohort = 'treatment' AND group_text IN ('Group 2', '2') THEN 1
        WHEN cohort != 'treatment' AND group_text IN ('0', 'low', 'Negative') THEN 0
        WHEN cohort != 'treatment' AND group_text IN ('1', 'high', 'Positive') THEN 1
        ELSE -1 END"""

COUNT_CELLS = f"""WITH {_CELLS}
SELECT file_id, line_no, field_no, first_field AS gene, replace(name, 'X', '-') AS lab_id, value AS cpm
FROM cells WHERE layout = 'counts'"""

RPKM_CELLS = f"""WITH {_CELLS}
SELECT file_id, line_no, field_no, first_field AS gene,
    regexp_extract(name, 'COHORT-[0-9][0-9]-(...*)-[0-9][0-9]A-[0-9][0-9]R', 1) AS sample_id, value AS rpkm
FROM cells WHERE layout = 'rpkm' AND sample_id != ''"""

VARIANT_CELLS = f"""WITH {_CELLS}
SELECT file_id, line_no, field_no, first_field || '-' || second_field AS variant_id, name AS sample_id,
    value AS genotype
FROM cells WHERE layout = 'variants'"""

GENERIC_CELLS = f"""WITH {_CELLS}
SELECT file_id, line_no, field_no, first_field AS feature, name AS sample_id, value AS reading
FROM cells WHERE layout = 'generic'"""

FILE_ERRORS = f"""WITH {_CELLS},
delivered AS (SELECT file_id, layout, count(*) AS n_rows FROM matrix_lines GROUP BY ALL),
bad_cells AS (SELECT file_id, layout, count(*) - count(value) AS n_bad FROM cells GROUP BY ALL),
files AS (
    SELECT file_id, layout, header[if(layout = 'generic', 2, 3):] AS samples, count(*) AS n_distinct,
        count(*) FILTER (line_no != 0) AS n_lines,
        count(*) FILTER (line_no != 0 AND (len(fields) != len(header) OR fields[1] = '')) AS n_skipped
    FROM lines LEFT JOIN headers USING (file_id, layout) GROUP BY ALL
)
SELECT file_id, layout, samples IS NOT NULL AS has_header, n_lines, n_rows - n_distinct AS n_resent,
    len(samples) AS n_samples, len(samples) - len(list_distinct(samples)) AS n_repeated_samples,
    if(has_header, n_skipped, NULL) AS n_bad_lines, if(has_header, coalesce(n_bad, 0), NULL) AS n_bad_cells
FROM files JOIN delivered USING (file_id, layout) LEFT JOIN bad_cells USING (file_id, layout)"""

LATEST_COUNTS = f"""WITH {_CELLS}
SELECT lab_id, gene, cpm, origin FROM (
    SELECT lab_id, gene, cpm, delivered_at, 'stored' AS origin FROM gene_counts
    UNION ALL
    SELECT replace(name, 'X', '-'), first_field, value, delivered_at, 'delivered' FROM cells WHERE layout = 'counts'
)
WHERE isfinite(cpm) AND cpm >= 0
QUALIFY row_number() OVER (PARTITION BY lab_id, gene ORDER BY delivered_at DESC, origin, cpm DESC) = 1"""

WIDE_MATRIX_ROWS = """
SELECT batch_id, gene, symbol, string_agg(replace(lab_id, '-', 'X'), chr(9) ORDER BY lab_id) AS sample_names,
    list(mean ORDER BY lab_id) AS cpms
FROM (SELECT DISTINCT batch_id, gene FROM gene_counts)
JOIN (SELECT DISTINCT batch_id, lab_id FROM gene_counts) USING (batch_id)
LEFT JOIN (
    SELECT batch_id, gene, lab_id, avg(cpm) AS mean FROM gene_counts WHERE isfinite(cpm) AND cpm >= 0 GROUP BY ALL
) USING (batch_id, gene, lab_id)
LEFT JOIN genes USING (gene)
GROUP BY ALL"""

SHEET_STATUSES = """
SELECT row_id, string_split(inhibitor, ' ')[1] AS drug, lab_id,
    if(isfinite(ic50), ic50, NULL) AS ic50, if(isfinite(auc), auc, NULL) AS auc,
    CASE WHEN inhibitor IS NULL THEN 'no_inhibitor' WHEN coalesce(counts, 0) <= 300 THEN 'few_samples'
        WHEN isfinite(auc) IS NOT TRUE THEN 'no_auc' WHEN lab_id IS NULL THEN 'no_sample' ELSE 'ok' END AS status
FROM drug_responses"""

SAMPLE_LABELS = f"""
SELECT cohort, if(cohort = 'treatment', replace(sid, '.', '-'), sid) AS sample_id,
    if(count(DISTINCT code) = 1, max(code), -1) AS label, count(*) AS n_rows
FROM (SELECT *, {_LABEL_EXPR} AS code FROM clinical_labels WHERE sid IS NOT NULL) GROUP BY ALL"""

LABEL_NOTATIONS = f"""
SELECT cohort, group_text, n_rows, {_LABEL_EXPR} AS label, [NULL, false, true][label + 2] AS is_positive,
    [NULL, 'Negative', 'Positive'][label + 2] AS outcome, ['Unknown', 'Group 1', 'Group 2'][label + 2] AS group_name,
    [-1, 1, 0][label + 2] AS training_label
FROM (SELECT cohort, group_text, count(*) AS n_rows FROM clinical_labels GROUP BY ALL)"""

FOLD_PREDICTIONS = f"WITH {CV} SELECT * FROM cv"
