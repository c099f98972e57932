"""Parse the result files of past runs into typed predictions and ROC curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.functions.text import finite_or_null, parse_name_list, parse_number_list
from doselens.operators.groups import Groups
from doselens.sources.tables import RUN_KEYS

PREDICTION_COLUMNS = ("true_label", "pred", "pred_prob")
ROC_PATH_PARTS = (
    "run_name",
    "iteration",
    "drug",
    "run_date",
    "validation",
    "selector",
    "classifier",
    "hold_out",
)
PATH_SEGMENTS_EXPR = "array_remove(split(file_path, '/'), '')"
VALID_PREDICTION_FILTER = (
    "true_label IN (0, 1) AND pred IN (0, 1) AND pred_prob BETWEEN 0 AND 1"
)

_FOLD_COLUMNS = (*RUN_KEYS, "fold", *PREDICTION_COLUMNS)
_FOLD_ERROR_EXPR = """
    CASE
        WHEN labels IS NULL OR classes IS NULL OR scores IS NULL THEN 'not_a_list_of_numbers'
        WHEN size(labels) != size(classes) OR size(labels) != size(scores) THEN 'unequal_lengths'
        WHEN size(array_remove(array_remove(concat(labels, classes), 0D), 1D)) > 0 THEN 'not_two_classes'
    END"""


def cv_predictions(cv_results: DataFrame, with_samples: bool = False) -> DataFrame:
    """Explode the deduplicated valid folds into one row per prediction; ``with_samples`` adds ``lab_id``."""
    folds_df = _parse_folds(
        cv_results.select(
            *_FOLD_COLUMNS, *(["samples"] if with_samples else [])
        ).distinct()
    )
    if with_samples:
        folds_df = folds_df.withColumn("names", parse_name_list("samples"))
    exploded_df = folds_df.selectExpr(
        "*", "posexplode(if(fault IS NULL, scores, NULL)) AS (position, score)"
    )
    return exploded_df.selectExpr(
        *RUN_KEYS,
        "fold",
        "position + 1 AS item_no",
        *(["get(names, position) AS lab_id"] if with_samples else []),
        "int(labels[position]) AS true_label",
        "int(classes[position]) AS pred",
        "score AS pred_prob",
    )


def get_invalid_folds(cv_results: DataFrame) -> DataFrame:
    """Return the deduplicated invalid folds with their raw values and a rejection ``reason``."""
    reason_expr = "explode(if(fault IS NULL, NULL, array(fault))) AS reason"
    return _parse_folds(cv_results).selectExpr(*_FOLD_COLUMNS, reason_expr).distinct()


def holdout_predictions(holdout_results: DataFrame, *extra: str) -> DataFrame:
    """Return the deduplicated valid hold-out rows, with any ``extra`` columns. Supports streaming input."""
    return (
        holdout_results.filter(VALID_PREDICTION_FILTER)
        .select(*RUN_KEYS, "line_no", *extra, *PREDICTION_COLUMNS)
        .distinct()
    )


def cv_runs(cv_results: DataFrame) -> Groups:
    """Group ``cv_predictions`` by run. The serialized lists are shuffled before exploding, to move far fewer rows."""
    return Groups.of(
        cv_results, RUN_KEYS, weight="1 + zeroifnull(octet_length(true_label)) div 2"
    ).map(cv_predictions)


def holdout_runs(holdout_results: DataFrame) -> Groups:
    """Group ``holdout_predictions`` by run."""
    return Groups.of(holdout_results, RUN_KEYS).map(holdout_predictions)


RUN_PARSERS_BY_STAGE = {"cv": cv_runs, "hold_out": holdout_runs}


def predictions_by_stage(
    cv_results: DataFrame, holdout_results: DataFrame
) -> DataFrame:
    """Union all valid predictions, tagged with a ``stage`` of 'cv' or 'hold_out'."""
    cv_df = cv_predictions(cv_results).selectExpr(
        "'cv' AS stage", *RUN_KEYS, *PREDICTION_COLUMNS
    )
    return cv_df.unionByName(
        holdout_predictions(holdout_results).selectExpr(
            "'hold_out' AS stage", *RUN_KEYS, *PREDICTION_COLUMNS
        )
    )


def normalize_archived_points(roc_archive: DataFrame) -> DataFrame:
    """Return archived ROC points with corrected column names; the source files have TPR and FPR swapped."""
    return roc_archive.select(
        "file_path",
        "line_no",
        finite_or_null("sensitivity").alias("fpr"),
        finite_or_null("one_minus_specificity").alias("tpr"),
        F.col("thresholds").alias("threshold"),
    )


def with_path_parts(files_df: DataFrame) -> DataFrame:
    """Add the run metadata parsed from ``file_path`` and a ``valid_path`` flag."""
    segments_df = files_df.withColumn("pieces", F.expr(PATH_SEGMENTS_EXPR))
    date_expr = "get(pieces, 4)"
    return segments_df.selectExpr(
        *files_df.columns,
        "get(pieces, 1) AS run_name",
        r"if(get(pieces, 2) RLIKE r'\A[0-9]{1,9}\z', try_cast(get(pieces, 2) AS int), NULL) AS iteration",
        "get(pieces, 3) AS drug",
        rf"""if(
            {date_expr} RLIKE r'\A[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}\z',
            try_cast(concat(right({date_expr}, 4), '-', left({date_expr}, 5)) AS date),
            NULL
        ) AS run_date""",
        "get(pieces, 5) AS validation",
        "get(pieces, 6) AS selector",
        "get(pieces, 7) AS classifier",
        "size(pieces) = 10 AS hold_out",
        """get(pieces, 0) <=> 'results' AND iteration IS NOT NULL AND run_date IS NOT NULL
            AND array_join(slice(pieces, 9, 3), '/') IN ('roc_data.tsv', 'hold_out/roc_data.tsv') AS valid_path""",
    )


def _parse_folds(folds_df: DataFrame) -> DataFrame:
    """Parse the three serialized lists into array columns and record any validation error in ``fault``.

    Callers drop rows with ``explode``: a filter would be pushed down and re-parse each list once per reference.
    """
    source_columns = {"labels": "true_label", "classes": "pred", "scores": "pred_prob"}
    parsed_df = folds_df.withColumns(
        {name: parse_number_list(source) for name, source in source_columns.items()}
    )
    return parsed_df.withColumn("fault", F.expr(_FOLD_ERROR_EXPR))
