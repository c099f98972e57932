"""DuckDB reference queries for the expected output of the cross-run reports."""

from doselens.plans.shared_sql import (
    CONFUSION_AGGS,
    CV,
    FAMILY_DRUGS,
    HOLDOUT,
    EXPECTED_RUNS,
    RUN_KEYS,
    metrics_sql,
)

_CLASSIFIER_PIVOT_COLUMNS = ", ".join(
    f"avg({metric}) FILTER (classifier = '{classifier}') AS {classifier}_{suffix}"
    for classifier in ("rf", "gdb", "lgbm")
    for suffix, metric in (
        ("sens", "sensitivity"),
        ("spec", "specificity"),
        ("auc", "roc_auc"),
    )
)

MISSING_RUNS = f"WITH {EXPECTED_RUNS} SELECT * FROM missing"

CV_ACCURACY = f"""WITH {CV}, {EXPECTED_RUNS}
SELECT study_id, drug, selector, {_CLASSIFIER_PIVOT_COLUMNS}
FROM {metrics_sql("cv")} JOIN ordered USING ({RUN_KEYS})
WHERE study_id NOT IN (SELECT study_id FROM missing WHERE stage = 'cv') GROUP BY ALL"""

HOLDOUT_ACCURACY = f"""WITH {HOLDOUT}, {EXPECTED_RUNS}
SELECT study_id, iteration, drug, selector, {_CLASSIFIER_PIVOT_COLUMNS}
FROM {metrics_sql("holdout")} JOIN ordered USING ({RUN_KEYS})
WHERE validation = 'cv_and_test' AND study_id NOT IN (SELECT study_id FROM missing WHERE stage = 'hold_out')
GROUP BY ALL"""

FAMILY_METHOD_RANKS = f"""WITH {CV}, {HOLDOUT}, {EXPECTED_RUNS},
owed AS (
    SELECT * FROM (
        SELECT {RUN_KEYS}, 'cv' AS stage FROM ordered WHERE validation != 'cv_and_test' OR selector != 'random'
        UNION ALL SELECT {RUN_KEYS}, 'hold_out' FROM ordered WHERE validation = 'cv_and_test'
    )
    WHERE drug IN (
        SELECT split_part(inhibitor, ' ', 1) FROM drug_families
        WHERE drug_family = 'KINASE_CLASS_C' AND inhibitor NOT IN ('Jorvexatib (JV-77)', 'ZR80213')
    )
),
runs AS (
    SELECT *, count(lacking) OVER (PARTITION BY study_id, stage) = 0 AS complete
    FROM owed
    LEFT JOIN (SELECT *, true AS lacking FROM missing) USING ({RUN_KEYS}, stage)
    LEFT JOIN (
        SELECT *, 'cv' AS stage FROM {metrics_sql("cv")} UNION ALL SELECT *, 'hold_out' FROM {metrics_sql("holdout")}
    ) USING ({RUN_KEYS}, stage)
),
methods AS (
    SELECT study_id, stage, drug, selector, classifier, count(*) AS n_owed, count(lacking) AS n_missing, complete,
        {", ".join(f"(sum(coalesce({n}, 0)) FILTER (complete))::BIGINT AS {n}" for n in ("tp", "fp", "tn", "fn"))},
        avg(sensitivity) FILTER (complete) AS mean_sens, avg(specificity) FILTER (complete) AS mean_spec,
        avg(roc_auc) FILTER (complete) AS mean_auc
    FROM runs GROUP BY study_id, stage, drug, selector, classifier, complete
)
SELECT *, CASE WHEN mean_auc IS NOT NULL THEN row_number() OVER best_first END::INT AS method_rank FROM methods
WINDOW best_first AS (
    PARTITION BY study_id, stage, drug ORDER BY round(mean_auc, 9) DESC NULLS LAST, selector, classifier
)"""

RUN_ERRORS = f"""WITH {CV}, {HOLDOUT},
predictions AS (
    SELECT {RUN_KEYS}, fold::VARCHAR AS split_name, lab_id, pred, pred_prob FROM cv
    UNION ALL SELECT {RUN_KEYS}, 'hold_out', lab_id, pred, pred_prob FROM holdout
),
splits AS (
    SELECT {RUN_KEYS}, fold::VARCHAR AS split_name FROM cv_results UNION SELECT {RUN_KEYS}, 'hold_out' FROM holdout_results
),
findings AS (
    SELECT {RUN_KEYS}, 'split' AS kind FROM splits
    UNION ALL SELECT {RUN_KEYS}, 'prediction' FROM predictions
    UNION ALL SELECT {RUN_KEYS}, 'fold' FROM (SELECT DISTINCT {RUN_KEYS}, fold FROM cv_results) ANTI JOIN cv USING ({RUN_KEYS}, fold)
    UNION ALL SELECT {RUN_KEYS}, 'line' FROM (SELECT DISTINCT * FROM holdout_results)
        ANTI JOIN holdout USING ({RUN_KEYS}, line_no)
    UNION ALL SELECT {RUN_KEYS}, 'contradiction' FROM predictions WHERE (pred = 1) != (pred_prob > 0.5)
    UNION ALL SELECT {RUN_KEYS}, 'sample' FROM predictions WHERE lab_id IS NOT NULL
        GROUP BY {RUN_KEYS}, lab_id HAVING count(DISTINCT split_name) > 1
    UNION ALL SELECT {RUN_KEYS}, 'list' FROM splits
        ANTI JOIN (FROM selected_genes WHERE gene IS NOT NULL) USING ({RUN_KEYS}, split_name) WHERE selector != 'pca'
)
SELECT {RUN_KEYS}, count(*) FILTER (kind = 'prediction') AS n_predictions, count(*) FILTER (kind = 'fold') AS n_failed_folds,
    count(*) FILTER (kind = 'line') AS n_bad_lines, count(*) FILTER (kind = 'contradiction') AS n_contradictions,
    count(*) FILTER (kind = 'sample') AS n_reused_samples, count(*) FILTER (kind = 'list') AS n_missing_lists,
    bool_and(kind IN ('split', 'prediction')) AS sound
FROM findings GROUP BY {RUN_KEYS}"""

FAMILY_CONFUSION = f"""WITH {CV}, {HOLDOUT}, {FAMILY_DRUGS}
SELECT drug_family, stage, {RUN_KEYS}, {CONFUSION_AGGS}
FROM (SELECT *, 'cv' AS stage FROM cv UNION ALL BY NAME SELECT *, 'hold_out' AS stage FROM holdout)
JOIN family_drugs USING (drug) GROUP BY ALL"""

ARCHIVED_AUCS = """WITH
files AS (
    SELECT DISTINCT file_path, list_filter(string_split(file_path, '/'), lambda piece: piece != '') AS p
    FROM roc_archive
),
strips AS (
    SELECT file_path, (x - lag(x) OVER curve) * (y + lag(y) OVER curve) / 2 AS area
    FROM (SELECT DISTINCT file_path, line_no, sensitivity AS x, one_minus_specificity AS y FROM roc_archive)
    WHERE isfinite(x) AND isfinite(y) WINDOW curve AS (PARTITION BY file_path ORDER BY line_no)
)
SELECT file_path, p[2] AS run_name, try_cast(p[3] AS INT) AS iteration, p[4] AS drug,
    try_strptime(p[5], '%m-%d-%Y')::DATE AS run_date, p[6] AS validation, p[7] AS selector, p[8] AS classifier,
    len(p) = 10 AS hold_out, coalesce(n, 0) AS n_points, roc_auc
FROM files LEFT JOIN (SELECT file_path, count(*) AS n, sum(area) AS roc_auc FROM strips GROUP BY ALL) USING (file_path)
WHERE p[1] = 'results' AND p[9:] IN (['roc_data.tsv'], ['hold_out', 'roc_data.tsv']) AND run_date IS NOT NULL
    AND regexp_full_match(p[3], '[0-9]{1,9}') AND regexp_full_match(p[5], '[0-9]{2}-[0-9]{2}-[0-9]{4}')"""
