"""DuckDB reference queries for the expected output of the drug screen jobs."""

from doselens.plans.shared_sql import BOX_PLOTS, LABELLED, VALID_RESPONSES

_SUMMARY_AGGS = """
    count(*) AS n, avg(auc) AS mean, stddev_samp(auc) AS std, min(auc) AS minimum, quantile_cont(auc, 0.25) AS q1,
    quantile_cont(auc, 0.5) AS median, quantile_cont(auc, 0.75) AS q3, max(auc) AS maximum"""

_UNPIVOTED_MEASURES = """
measured AS (
    SELECT * FROM (
        SELECT {} AS name, unnest(['auc', 'ic50']) AS kind, unnest([auc, ic50]) AS value
        FROM drug_responses WHERE counts > 300
    ) WHERE name IS NOT NULL AND isfinite(value)
)"""

_DISTANCES = f"""{VALID_RESPONSES},
distances AS (
    SELECT row_id, inhibitor, lab_id, auc, avg(auc) OVER (PARTITION BY inhibitor) AS inhib_mean,
        avg(auc) OVER (PARTITION BY lab_id) AS sample_mean,
        (auc - inhib_mean) ** 2 * auc / nullif(inhib_mean, 0) AS inhib_distance,
        (auc - sample_mean) ** 2 AS sample_distance
    FROM usable WHERE lab_id IS NOT NULL
)"""


def _histograms_sql(key: str, bins: int) -> str:
    return f"""WITH {_UNPIVOTED_MEASURES.format(key)},
    ranges AS (SELECT name, kind, min(value) AS lo, max(value) AS hi FROM measured GROUP BY ALL),
    counted AS (
        SELECT name, kind, if(lo = hi, 0, least(floor((value - lo) * {bins} / (hi - lo)), {bins - 1})) AS bin,
            count(*) AS n
        FROM measured JOIN ranges USING (name, kind) GROUP BY ALL
    )
    SELECT name AS {key}, kind AS measure, bin::INT AS bin_no, lo + bin * (hi - lo) / {bins} AS bin_start,
        lo + (bin + 1) * (hi - lo) / {bins} AS bin_end, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(if(lo = hi, 1, {bins}))) AS bin FROM ranges)
    LEFT JOIN counted USING (name, kind, bin)"""


def _densities_sql(key: str, points: int) -> str:
    return f"""WITH {VALID_RESPONSES},
    shapes AS (
        SELECT {key}, min(auc) AS lo, max(auc) AS hi, stddev_samp(auc) * pow(count(*), -0.2) AS width
        FROM usable GROUP BY ALL HAVING lo < hi
    ),
    grid AS (SELECT *, unnest(range({points}))::INT AS point_no FROM shapes),
    curves AS (
        SELECT {key}, point_no, x, avg(exp(-(((x - auc) / width) ** 2) / 2) / (width * sqrt(2 * pi()))) AS height
        FROM (SELECT *, lo + point_no * (hi - lo) / {points - 1} AS x FROM grid) JOIN usable USING ({key}) GROUP BY ALL
    )
    SELECT {key}, point_no, x AS auc, if(height < 1e-12, 0, height) AS density FROM curves"""


def _box_plots_sql(key: str) -> str:
    return f"""WITH {_UNPIVOTED_MEASURES.format(key)}, {BOX_PLOTS}
    SELECT name AS {key}, kind AS measure, * EXCLUDE (name, kind) FROM boxes"""


RESPONSE_LABELS = f"""WITH {LABELLED}
SELECT row_id, drug, lab_id, auc, q1, q3, label FROM labelled WHERE label IS NOT NULL"""

DESIGN_ROWS = f"""WITH {VALID_RESPONSES}
SELECT inhibitor, 'X' || replace(lab_id, '-', 'X') AS sample_name, (auc < q3)::INT AS low, (auc >= q3)::INT AS high
FROM usable
JOIN (SELECT inhibitor, quantile_cont(auc, 0.25) AS q1, quantile_cont(auc, 0.75) AS q3 FROM usable GROUP BY ALL)
USING (inhibitor)
WHERE lab_id IS NOT NULL AND (auc >= q3 OR auc <= q1)"""

INHIBITOR_SUMMARIES = (
    f"WITH {VALID_RESPONSES} SELECT inhibitor, {_SUMMARY_AGGS} FROM usable GROUP BY ALL"
)

SAMPLE_SUMMARIES = f"WITH {VALID_RESPONSES} SELECT lab_id, {_SUMMARY_AGGS} FROM usable WHERE lab_id IS NOT NULL GROUP BY ALL"

INHIBITOR_HISTOGRAMS = _histograms_sql("inhibitor", 20)

SAMPLE_HISTOGRAMS = _histograms_sql("lab_id", 10)

INHIBITOR_DENSITIES = _densities_sql("inhibitor", 200)

SAMPLE_DENSITIES = _densities_sql("lab_id", 50)

INHIBITOR_BOX_PLOTS = _box_plots_sql("inhibitor")

SAMPLE_BOX_PLOTS = _box_plots_sql("lab_id")

RESPONSE_DISTANCES = f"""WITH {_DISTANCES}
SELECT * REPLACE (
    if(abs(inhib_distance) < 1e-18, 0, inhib_distance) AS inhib_distance,
    if(sample_distance < 1e-18, 0, sample_distance) AS sample_distance
) FROM distances"""

DISTANCE_MEDIANS = f"""WITH {_DISTANCES}
SELECT inhibitor, count(*) AS n, median(inhib_distance) AS median_inhib_distance,
    median(sample_distance) AS median_sample_distance
FROM distances GROUP BY ALL"""

DECLARED_COUNTS = """
SELECT inhibitor, count(*) FILTER (measured) AS n_rows, count(DISTINCT lab_id) AS n_samples, max(counts) AS declared,
    max(side_count) AS side_declared, n_rows - declared AS surplus,
    coalesce(declared = side_declared, false) AS lists_agree
FROM (
    SELECT inhibitor, lab_id, counts, true AS measured FROM drug_responses
    UNION ALL BY NAME
    SELECT side_inhibitor AS inhibitor, side_count FROM drug_responses
)
WHERE inhibitor IS NOT NULL GROUP BY inhibitor"""

SCREENED_IDS = """
SELECT kind, id, bool_or(side) AS in_side_list, NOT bool_and(side) AS in_measurements FROM (
    SELECT 'sample' AS kind, side_lab_id AS id, true AS side FROM drug_responses
    UNION SELECT 'sample', lab_id, false FROM drug_responses WHERE counts > 300
    UNION SELECT 'inhibitor', side_inhibitor, true FROM drug_responses WHERE side_count > 300
    UNION SELECT 'inhibitor', inhibitor, false FROM drug_responses WHERE counts > 300
)
WHERE id IS NOT NULL GROUP BY ALL"""
