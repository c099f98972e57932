"""Per-group classification metrics and curves for (true_label, pred, pred_prob) rows. Class 1 is positive.

Rank-based metrics use counts per distinct score and running totals that split skewed groups
across partitions, so they scale to groups of any size.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate
from doselens.operators.groups import Groups
from doselens.operators.ordering import with_running_totals

GRID_STEPS = 10_000

# AUC values that are equal when rounded to this many decimals are treated as ties.
AUC_DECIMALS = 9

CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")

_CONFUSION_AGGS = (
    "count_if(true_label = 1 AND pred = 1) AS tp",
    "count_if(true_label = 0 AND pred = 1) AS fp",
    "count_if(true_label = 0 AND pred = 0) AS tn",
    "count_if(true_label = 1 AND pred = 0) AS fn",
)
_POINTS_PER_SEGMENT = 8192


def compute_confusion_counts(
    predictions: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Compute confusion matrix counts and any extra aggregates per group. Supports streaming DataFrames."""
    return aggregate(predictions, keys, *_CONFUSION_AGGS, *extra_aggs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add sensitivity and specificity to confusion counts; a rate is null if its class is absent."""
    return counts.selectExpr(
        "*",
        "try_divide(tp, tp + fn) AS sensitivity",
        "try_divide(tn, tn + fp) AS specificity",
    )


def compute_cumulative_counts(predictions: Groups, *extra_aggs: str) -> DataFrame:
    """Return one row per group and distinct score, with cumulative class counts at or above that score.

    This is the input for all curves. ``extra_aggs`` are additional per-score aggregates to include.
    """
    score_keys = [*predictions.keys, "pred_prob"]
    score_counts = predictions.map(
        lambda df: aggregate(df, score_keys, *_CONFUSION_AGGS, *extra_aggs)
    )
    return with_running_totals(
        score_counts,
        [F.desc("pred_prob")],
        {"positives": "tp + fn", "negatives": "fp + tn", "steps": "1"},
    )


def compute_metrics_from_counts(
    cumulative_counts: DataFrame, keys: Sequence[str], *extra_sum_cols: str
) -> DataFrame:
    """Compute confusion counts, rates, n, accuracy, baseline, roc_auc (ties count half) and average_precision."""
    sums = aggregate(
        cumulative_counts,
        keys,
        *(f"sum({name}) AS {name}" for name in (*CONFUSION_COLUMNS, *extra_sum_cols)),
        "sum((fp + tn) * (cum_positives - (tp + fn) / 2)) AS _wins",
        "sum((tp + fn) * (cum_positives / (cum_positives + cum_negatives))) AS _precisions",
    )
    return with_rates(sums).selectExpr(
        "* EXCEPT (_wins, _precisions)",
        "tp + fp + tn + fn AS n",
        "(tp + tn) / n AS accuracy",
        "(tp + fn) / n AS baseline",
        "try_divide(_wins, double(tp + fn) * (fp + tn)) AS roc_auc",
        "try_divide(_precisions, tp + fn) AS average_precision",
    )


def compute_metrics(predictions: Groups) -> DataFrame:
    """Compute the metrics of ``compute_metrics_from_counts`` directly from predictions."""
    return compute_metrics_from_counts(
        compute_cumulative_counts(predictions), predictions.keys
    )


def compute_roc_points(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ROC curve of each group that has both classes, starting with point 0 at the origin."""
    point_fields = "(cum_steps, pred_prob, cum_negatives / total_negatives, cum_positives / total_positives)"
    point_schema = (
        "struct<point_no: bigint, threshold: double, fpr: double, tpr: double>"
    )
    origin, point = (
        f"cast({fields} AS {point_schema})"
        for fields in ("(0, NULL, 0, 0)", point_fields)
    )
    return cumulative_counts.where(
        "total_positives > 0 AND total_negatives > 0"
    ).selectExpr(
        *keys, f"inline(if(cum_steps = 1, array({origin}, {point}), array({point})))"
    )


def compute_precision_recall_points(
    cumulative_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the precision-recall curve and prevalence of each group with at least one positive sample."""
    return cumulative_counts.where("total_positives > 0").selectExpr(
        *keys,
        "cum_steps AS point_no",
        "pred_prob AS threshold",
        "cum_positives / (cum_positives + cum_negatives) AS prec",
        "cum_positives / total_positives AS recall",
        "total_positives / (total_positives + total_negatives) AS baseline",
    )


def compute_threshold_grid(
    predictions: DataFrame, keys: Sequence[str], steps: int = GRID_STEPS
) -> DataFrame:
    """Compute counts and rates of scores strictly above each of ``steps + 1`` evenly spaced thresholds in [0, 1].

    Each score is bucketed at the first threshold it does not exceed, so the window processes at
    most one row per step.
    """
    counts = _count_by_threshold_step(predictions, keys, steps)
    zero_counts = (
        counts.select(*keys)
        .distinct()
        .selectExpr(
            *keys,
            f"explode(sequence(0, {steps})) AS step",
            "0L AS positives",
            "0L AS negatives",
        )
    )
    grid = aggregate(
        counts.unionByName(zero_counts),
        [*keys, "step"],
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
    )
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("step"))
    higher_steps_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tp, fp = (
        F.coalesce(F.sum(name).over(higher_steps_window), F.lit(0))
        for name in ("positives", "negatives")
    )
    return grid.select(
        *keys,
        "step",
        F.expr(f"step / {steps} AS threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        F.try_divide(tp, F.sum("positives").over(group_window)).alias("tpr"),
        F.try_divide(fp, F.sum("negatives").over(group_window)).alias("fpr"),
    )


def find_best_thresholds(predictions: Groups, steps: int = GRID_STEPS) -> DataFrame:
    """Find the grid ``threshold`` that maximises ``sensitivity`` plus ``specificity`` per group with both classes.

    Sums are compared as exact fractions. Ties go to the threshold closest to 0.5, then to the lower one.
    Rates change only at steps that contain a score, so each interval between them needs only one candidate.
    """
    keys, mid_step = predictions.keys, steps // 2
    counts = predictions.map(
        lambda df: _count_by_threshold_step(df, keys, steps)
    ).rows()
    asc_window = Window.partitionBy(*keys).orderBy("step")
    group_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    intervals = counts.withColumns(
        {
            "is_first": F.row_number().over(asc_window) == 1,
            "next_step": F.lead("step", default=steps + 1).over(asc_window),
            "fn": F.sum("positives").over(asc_window),
            "tn": F.sum("negatives").over(asc_window),
            "n_positive": F.sum("positives").over(group_window),
            "n_negative": F.sum("negatives").over(group_window),
        }
    ).where("n_positive > 0 AND n_negative > 0")
    current_interval = "named_struct('low', step, 'high', next_step - 1, 'tp', n_positive - fn, 'tn', tn)"
    leading_interval = "named_struct('low', 0, 'high', if(is_first, step - 1, -1), 'tp', n_positive, 'tn', 0L)"
    candidates = intervals.selectExpr(
        *keys,
        "n_positive",
        "n_negative",
        f"inline(array({leading_interval}, {current_interval}))",
    )
    scored = candidates.where("low <= high").selectExpr(
        *keys,
        "n_positive + n_negative AS n",
        f"least(greatest(low, {mid_step}), high) AS step",
        f"struct(step / {steps} AS threshold, tp / n_positive AS sensitivity, tn / n_negative AS specificity) AS rates",
        "tp::decimal(19, 0) * n_negative + tn::decimal(19, 0) * n_positive AS merit",
    )
    best_agg = f"max_by(rates, struct(merit, -abs(step - {mid_step}), -step)) AS best"
    return aggregate(scored, [*keys, "n"], best_agg).select(*keys, "n", "best.*")


def compute_approx_auc(
    predictions: DataFrame, keys: Sequence[str], max_error: float
) -> DataFrame:
    """Compute exact class counts and ROC AUC to within ``max_error``, using one mergeable sketch per class.

    Each class is approximated by ``n_quantiles`` evenly spaced quantiles with rank error e. This shifts
    its CDF, and therefore the AUC, by at most 1/(2 * n_quantiles) + e for any score distribution.
    """
    n_quantiles = int(2 / max_error)
    accuracy = int(8 / max_error)
    levels = (
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches = aggregate(
        predictions,
        keys,
        "count_if(true_label = 1) AS n_positive",
        "count_if(true_label = 0) AS n_negative",
        f"approx_percentile(if(true_label = 1, pred_prob, NULL), {levels}, {accuracy}) AS positives",
        f"approx_percentile(if(true_label = 0, pred_prob, NULL), {levels}, {accuracy}) AS negatives",
    )
    auc = F.pandas_udf(_auc_from_quantiles, "double")("positives", "negatives")
    return sketches.select(*keys, "n_positive", "n_negative", auc.alias("roc_auc"))


def compute_trapezoid_auc(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_points`` and ``roc_auc`` of stored (line_no, fpr, tpr) curves, ignoring duplicates and null rates.

    Each curve is integrated in segments of consecutive lines, then the areas between segments are added.
    """

    def trapezoid_area_sql(left: str, right: str) -> str:
        return (
            f"coalesce(({right}.fpr - {left}.fpr) * ({right}.tpr + {left}.tpr) / 2, 0)"
        )

    segments = aggregate(
        points.withColumn("stretch", F.expr(f"line_no div {_POINTS_PER_SEGMENT}")),
        [*keys, "stretch"],
        "sort_array(collect_set(struct(line_no, fpr, tpr)) FILTER (WHERE fpr + tpr IS NOT NULL)) AS points",
    ).selectExpr(
        *keys,
        "stretch",
        "size(points) AS n",
        "get(points, 0) AS head",
        "try_element_at(points, -1) AS tail",
        f"aggregate(transform(points, (p, i) -> {trapezoid_area_sql('get(points, i - 1)', 'p')}), 0D, (a, b) -> a + b) AS area",
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return aggregate(
        segments.withColumn(
            "previous", F.last("tail", ignorenulls=True).over(preceding_window)
        ),
        keys,
        "sum(n) AS n_points",
        f"if(sum(n) > 1, sum(area + {trapezoid_area_sql('previous', 'head')}), NULL) AS roc_auc",
    )


def compute_sample_votes(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each sample's majority vote across its tests. Ties go to class 0; null predictions are not counted."""
    votes = aggregate(
        predictions,
        [*keys, "true_label"],
        "count(pred) AS n_tests",
        "avg(pred_prob) AS mean_prob",
        "count_if(pred = 1) AS votes",
    )
    return votes.selectExpr(
        "*",
        "if(n_tests > 0, int(2 * votes > n_tests), NULL) AS majority",
        "try_divide(if(true_label = 1, votes, n_tests - votes), n_tests) AS share_correct",
    )


def select_best_per_group(
    scored: DataFrame, keys: Sequence[str], score_col: str, tiebreak_col: str
) -> DataFrame:
    """Return each group's highest-scoring row with ``n_scored``. Ties go to the lowest ``tiebreak_col``."""
    value_cols = [name for name in scored.columns if name not in keys]
    best = aggregate(
        scored.where(f"{score_col} IS NOT NULL"),
        keys,
        "count(*) AS n_scored",
        f"min_by(struct({', '.join(value_cols)}), struct(-round({score_col}, {AUC_DECIMALS}), {tiebreak_col})) AS best",
    )
    return best.select(*keys, "n_scored", "best.*")


def _count_by_threshold_step(
    predictions: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    """Count scores per class, bucketed at the first step they do not exceed, or ``steps + 1`` if there is none."""
    nearest_step = f"int(rint(least(greatest(pred_prob, 0), 1) * {steps}))"
    bucketed = predictions.selectExpr(
        *keys,
        "true_label",
        f"{nearest_step} + int(pred_prob > {nearest_step} / {steps}) AS step",
    )
    return aggregate(
        bucketed,
        [*keys, "step"],
        "sum(true_label) AS positives",
        "sum(1 - true_label) AS negatives",
    )


def _auc_from_quantiles(positives: pd.Series, negatives: pd.Series) -> pd.Series:
    def compute_auc(
        pos_scores: np.ndarray | None, neg_scores: np.ndarray | None
    ) -> float | None:
        if pos_scores is None or neg_scores is None:
            return None
        return (
            np.searchsorted(neg_scores, pos_scores, "left")
            + np.searchsorted(neg_scores, pos_scores, "right")
        ).mean() / (2 * len(neg_scores))

    return pd.Series(list(map(compute_auc, positives, negatives)), dtype=float)
