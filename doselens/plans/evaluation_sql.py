"""DuckDB reference queries for the jobs that evaluate stored predictions."""

from doselens.plans.shared_sql import CONFUSION_AGGS, CV, HOLDOUT, RUN_KEYS, metrics_sql

_WINDOWS = f"WINDOW whole AS (PARTITION BY {RUN_KEYS}), as_high AS (PARTITION BY {RUN_KEYS} ORDER BY pred_prob DESC)"

_ROC_POINTS = f"""
points AS (
    SELECT DISTINCT {RUN_KEYS}, dense_rank() OVER as_high AS point_no, pred_prob AS threshold,
        sum(1 - true_label) OVER as_high / sum(1 - true_label) OVER whole AS fpr,
        sum(true_label) OVER as_high / sum(true_label) OVER whole AS tpr
    FROM predictions {_WINDOWS} QUALIFY min(true_label) OVER whole < max(true_label) OVER whole
)
SELECT * FROM points UNION SELECT {RUN_KEYS}, 0, NULL, 0, 0 FROM points"""

_PRECISION_RECALL_POINTS = f"""
SELECT DISTINCT {RUN_KEYS}, dense_rank() OVER as_high AS point_no, pred_prob AS threshold,
    avg(true_label) OVER as_high AS prec, sum(true_label) OVER as_high / sum(true_label) OVER whole AS recall,
    avg(true_label) OVER whole AS baseline
FROM predictions {_WINDOWS} QUALIFY baseline > 0"""

HOLDOUT_METRICS = f"WITH {HOLDOUT} SELECT * FROM {metrics_sql('holdout')}"

CHOSEN_THRESHOLDS = f"""WITH {CV}, {HOLDOUT},
steps AS (
    SELECT DISTINCT {RUN_KEYS}, least(greatest(floor(pred_prob * 10000) + nudge, 0), 10000)::INT AS step
    FROM cv, unnest([-1, 0, 1, 2]) AS nudges(nudge)
    UNION SELECT {RUN_KEYS}, 5000 FROM cv
),
tried AS (
    SELECT {RUN_KEYS}, step, sum(true_label) AS positives, sum(1 - true_label) AS negatives,
        count(*) FILTER (true_label = 1 AND pred_prob > step / 10000) AS hits,
        count(*) FILTER (true_label = 0 AND pred_prob <= step / 10000) AS rejections
    FROM steps JOIN cv USING ({RUN_KEYS}) GROUP BY ALL
),
chosen AS (
    SELECT {RUN_KEYS}, step / 10000 AS threshold, hits / positives AS cv_sens, rejections / negatives AS cv_spec
    FROM tried WHERE positives > 0 AND negatives > 0
    QUALIFY row_number() OVER (
        PARTITION BY {RUN_KEYS} ORDER BY hits * negatives + rejections * positives DESC, abs(step - 5000), step
    ) = 1
)
SELECT {RUN_KEYS}, threshold, cv_sens, cv_spec, {CONFUSION_AGGS}, avg((pred = true_label)::INT) AS accuracy,
    avg(((pred_prob > 0.5)::INT = true_label)::INT) AS default_accuracy
FROM (SELECT * REPLACE ((pred_prob > threshold)::INT AS pred) FROM holdout JOIN chosen USING ({RUN_KEYS}))
GROUP BY ALL"""

RUN_AUCS = f"""WITH {CV}
SELECT {RUN_KEYS}, n_folds, n, sensitivity, specificity, roc_auc
FROM {metrics_sql("cv")}
JOIN (SELECT {RUN_KEYS}, count(DISTINCT fold) AS n_folds, count(*) AS n FROM cv GROUP BY ALL) USING ({RUN_KEYS})"""

AVERAGE_PRECISIONS = f"""WITH {CV}
SELECT {RUN_KEYS}, count(*) AS n, avg(true_label) AS baseline, avg(prec) FILTER (true_label = 1) AS average_precision
FROM (SELECT *, avg(true_label) OVER as_high AS prec FROM cv {_WINDOWS}) GROUP BY ALL"""

CV_ROC_POINTS = f"WITH {CV}, predictions AS (FROM cv), {_ROC_POINTS}"

HOLDOUT_ROC_POINTS = f"WITH {HOLDOUT}, predictions AS (FROM holdout), {_ROC_POINTS}"

CV_PRECISION_RECALL_POINTS = (
    f"WITH {CV}, predictions AS (FROM cv) {_PRECISION_RECALL_POINTS}"
)

HOLDOUT_PRECISION_RECALL_POINTS = (
    f"WITH {HOLDOUT}, predictions AS (FROM holdout) {_PRECISION_RECALL_POINTS}"
)

THRESHOLD_GRID = f"""WITH {HOLDOUT},
grid AS (
    SELECT *, step / 10000 AS threshold
    FROM (SELECT *, unnest(range(10001))::INT AS step FROM (SELECT DISTINCT selector, classifier FROM holdout))
)
SELECT selector, classifier, step, threshold,
    count(*) FILTER (true_label = 1) OVER above AS tp, count(*) FILTER (true_label = 0) OVER above AS fp,
    tp / nullif(sum(true_label) OVER pair, 0) AS tpr, fp / nullif(sum(1 - true_label) OVER pair, 0) AS fpr
FROM (FROM grid UNION ALL BY NAME SELECT selector, classifier, pred_prob AS threshold, true_label FROM holdout)
WINDOW pair AS (PARTITION BY selector, classifier),
    above AS (PARTITION BY selector, classifier ORDER BY threshold DESC, step NULLS LAST)
QUALIFY step IS NOT NULL"""

EXACT_POOLED_AUCS = f"""WITH {HOLDOUT}
SELECT drug, selector, classifier, tp + fn AS n_positive, fp + tn AS n_negative, roc_auc
FROM {metrics_sql("holdout", "drug, selector, classifier")}"""

_VOTES = """
SELECT study_id, drug, selector, classifier, lab_id, true_label, count(*) AS n_tests, avg(pred_prob) AS mean_prob,
    count(*) FILTER (pred = 1) AS votes, (avg(pred) > 0.5)::INT AS majority,
    avg((pred = true_label)::INT) AS share_correct
FROM predictions WHERE lab_id IS NOT NULL GROUP BY ALL"""

SAMPLE_VOTES = f"WITH {HOLDOUT}, predictions AS (FROM holdout) {_VOTES}"

CV_SAMPLE_VOTES = f"WITH {CV}, predictions AS (FROM cv) {_VOTES}"

BEST_FOLDS = f"""WITH {CV}
SELECT {RUN_KEYS}, count(*) OVER (PARTITION BY {RUN_KEYS}) AS n_scored, fold AS best_fold, roc_auc AS best_auc
FROM {metrics_sql("cv", f"{RUN_KEYS}, fold")} WHERE roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {RUN_KEYS} ORDER BY round(roc_auc, 9) DESC, fold) = 1"""

BEST_ITERATIONS = f"""WITH {CV}, {HOLDOUT},
runs AS (
    SELECT {RUN_KEYS}, c.roc_auc AS cv_auc, h.roc_auc AS holdout_auc,
        if(selector = 'random', holdout_auc, cv_auc) AS deciding
    FROM {metrics_sql("cv")} AS c FULL JOIN {metrics_sql("holdout")} AS h USING ({RUN_KEYS})
)
SELECT study_id, drug, selector, classifier, iteration, cv_auc, holdout_auc FROM runs WHERE deciding IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY study_id, drug, selector, classifier ORDER BY round(deciding, 9) DESC, iteration
) = 1"""

WINS_OVER_RANDOM = f"""WITH {HOLDOUT},
runs AS (SELECT *, round(roc_auc, 9) AS rounded FROM {metrics_sql("holdout")} WHERE roc_auc IS NOT NULL)
SELECT drug, s.selector, classifier, count(*) AS n_pairs, avg(s.roc_auc) AS mean_auc,
    avg(r.roc_auc) AS mean_random_auc, count(*) FILTER (s.rounded > r.rounded) AS wins,
    count(*) FILTER (s.rounded = r.rounded) AS ties, count(*) FILTER (s.rounded < r.rounded) AS losses
FROM runs s JOIN runs r USING (study_id, iteration, drug, classifier)
WHERE s.selector != 'random' AND r.selector = 'random' GROUP BY ALL"""
