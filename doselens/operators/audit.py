"""Data quality checks for each split of the stored runs. Duplicate rows are counted once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate
from doselens.operators.sampling import HOLD_OUT
from doselens.sources.results import (
    VALID_PREDICTION_FILTER,
    cv_predictions,
    holdout_predictions,
)
from doselens.sources.tables import RUN_KEYS

ERROR_COUNT_COLUMNS = (
    "n_failed_folds",
    "n_bad_lines",
    "n_contradictions",
    "n_reused_samples",
    "n_missing_lists",
)

_SPLIT_KEYS = [*RUN_KEYS, "split_name"]
_AS_FOLD = "string(fold) AS split_name"
_AS_HOLD_OUT = f"'{HOLD_OUT}' AS split_name"


def audit_splits(
    folds_df: DataFrame, lines_df: DataFrame, gene_lists_df: DataFrame
) -> DataFrame:
    """Return ``n_predictions``, the ``ERROR_COUNT_COLUMNS`` and comma-separated failure ``reasons`` per stored split.

    A sample predicted in multiple splits of a run is reported in ``reasons`` for each of them, but is
    counted in ``n_reused_samples`` only for the first.
    """
    bad_lines_expr = f"count(DISTINCT line_no) FILTER (WHERE NOT coalesce({VALID_PREDICTION_FILTER}, false)) AS n_bad_lines"
    holdout_df = aggregate(
        lines_df.selectExpr("*", _AS_HOLD_OUT), _SPLIT_KEYS, bad_lines_expr
    )
    splits_df = (
        folds_df.selectExpr(*RUN_KEYS, _AS_FOLD, "0L AS n_bad_lines")
        .distinct()
        .unionByName(holdout_df)
    )
    has_list_df = (
        gene_lists_df.filter("gene IS NOT NULL")
        .selectExpr(*_SPLIT_KEYS, "true AS has_list")
        .distinct()
    )
    joined_df = (
        splits_df.join(
            _count_prediction_errors(folds_df, lines_df), _SPLIT_KEYS, "left"
        )
        .join(has_list_df, _SPLIT_KEYS, "left")
        .fillna(0)
    )
    return joined_df.selectExpr(
        *_SPLIT_KEYS,
        "n_predictions",
        f"bigint(split_name != '{HOLD_OUT}' AND n_predictions = 0) AS n_failed_folds",
        "n_bad_lines",
        "n_contradictions",
        "n_reused_samples",
        "bigint(selector != 'pca' AND has_list IS NULL) AS n_missing_lists",
        """concat_ws(
            ',',
            if(n_failed_folds > 0, 'failed_fold', NULL),
            if(n_bad_lines > 0, 'bad_lines', NULL),
            if(n_contradictions > 0, 'contradictions', NULL),
            if(shares_samples, 'reused_samples', NULL),
            if(n_missing_lists > 0, 'missing_list', NULL)
        ) AS reasons""",
    )


def _count_prediction_errors(folds_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    select_exprs = (*RUN_KEYS, "lab_id", "pred != int(pred_prob > 0.5) AS contradicts")
    predictions_df = cv_predictions(folds_df, with_samples=True).selectExpr(
        *select_exprs, _AS_FOLD
    )
    predictions_df = predictions_df.unionByName(
        holdout_predictions(lines_df, "lab_id").selectExpr(*select_exprs, _AS_HOLD_OUT)
    )
    samples_df = aggregate(
        predictions_df,
        [*_SPLIT_KEYS, "lab_id"],
        "count(*) AS n",
        "count_if(contradicts) AS wrong",
    )
    sample_window = Window.partitionBy(*RUN_KEYS, "lab_id")
    flagged_df = samples_df.withColumns(
        {
            "is_reused": F.count("lab_id").over(sample_window) > 1,
            "first_split": F.min("split_name").over(sample_window),
        }
    )
    return aggregate(
        flagged_df,
        _SPLIT_KEYS,
        "sum(n) AS n_predictions",
        "sum(wrong) AS n_contradictions",
        "count_if(is_reused AND split_name = first_split) AS n_reused_samples",
        "bool_or(is_reused) AS shares_samples",
    )
