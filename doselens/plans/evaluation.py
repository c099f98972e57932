"""Jobs that evaluate the stored predictions of past runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doselens.functions.labels import THRESHOLD
from doselens.operators import metrics
from doselens.operators.frames import aggregate, run_concurrently, join_summary, stage
from doselens.operators.groups import Groups
from doselens.sources.output import job_output
from doselens.sources.results import (
    cv_predictions,
    cv_runs,
    get_invalid_folds,
    holdout_predictions,
    holdout_runs,
)
from doselens.sources.tables import RUN_KEYS, read_table

_METHOD_KEYS = ["drug", "selector", "classifier"]
_VOTE_KEYS = ["study_id", *_METHOD_KEYS, "lab_id"]


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, sensitivity, specificity, accuracy and ROC AUC for each run's hold-out predictions."""
    run_metrics = metrics.compute_metrics(_read_holdout_runs(spark, data_dir))
    return run_metrics.select(
        *RUN_KEYS,
        *metrics.CONFUSION_COLUMNS,
        "sensitivity",
        "specificity",
        "accuracy",
        "roc_auc",
    )


def collect_run_aucs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each run's cross-validated AUC, pooling its folds before scoring."""
    cv_results = read_table(spark, data_dir, "cv_results")
    with job_output(spark, output, "collect_run_aucs") as out:
        out.parquet("quarantine", get_invalid_folds(cv_results))
        cumulative_counts = metrics.compute_cumulative_counts(
            cv_runs(cv_results), "count_if(item_no = 1) AS n_folds"
        )
        run_metrics = metrics.compute_metrics_from_counts(
            cumulative_counts, RUN_KEYS, "n_folds"
        )
        runs = stage(
            run_metrics.select(
                *RUN_KEYS, "n_folds", "n", "sensitivity", "specificity", "roc_auc"
            )
        )
        sort_cols = ["study_id", "selector", "classifier", "iteration"]
        out.tsv("aucs", runs.select(*RUN_KEYS, "roc_auc"), by=["drug"], order=sort_cols)
    return runs


def cv_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average precision and baseline prevalence over each run's pooled folds, for imbalanced cohorts."""
    return metrics.compute_metrics(_read_cv_runs(spark, data_dir)).select(
        *RUN_KEYS, "n", "baseline", "average_precision"
    )


def roc_curves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the ROC curve of each run's pooled folds."""
    points = stage(
        metrics.compute_roc_points(
            metrics.compute_cumulative_counts(_read_cv_runs(spark, data_dir)), RUN_KEYS
        )
    )
    with job_output(spark, output, "roc_curves") as out:
        out.parquet(
            "points",
            points,
            by=_METHOD_KEYS,
            order=["study_id", "iteration", "point_no"],
        )
    return points


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve and prevalence of each run's hold-out predictions."""
    return metrics.compute_precision_recall_points(
        metrics.compute_cumulative_counts(_read_holdout_runs(spark, data_dir)), RUN_KEYS
    )


def holdout_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of each run's hold-out predictions."""
    return metrics.compute_roc_points(
        metrics.compute_cumulative_counts(_read_holdout_runs(spark, data_dir)), RUN_KEYS
    )


def cv_precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve and prevalence of each run's pooled folds."""
    return metrics.compute_precision_recall_points(
        metrics.compute_cumulative_counts(_read_cv_runs(spark, data_dir)), RUN_KEYS
    )


def roc_threshold_grid(
    spark: SparkSession, data_dir: str, steps: int = metrics.GRID_STEPS
) -> DataFrame:
    """Compute the pooled ROC curve per selector and classifier on a shared threshold grid, for choosing a cut-off."""
    return metrics.compute_threshold_grid(
        _read_holdout_predictions(spark, data_dir), ["selector", "classifier"], steps
    )


def class_threshold_choice(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = metrics.GRID_STEPS,
) -> DataFrame:
    """Tune each run's decision threshold on its folds and compare its hold-out accuracy with the default of 0.5."""
    best_thresholds = metrics.find_best_thresholds(
        _read_cv_runs(spark, data_dir), steps
    )
    predictions = join_summary(
        _read_holdout_predictions(spark, data_dir, "lab_id"), best_thresholds, RUN_KEYS
    ).selectExpr(
        *RUN_KEYS,
        *("line_no", "lab_id", "true_label", "pred_prob", "threshold"),
        "int(pred_prob > threshold) AS pred",
        "sensitivity AS cv_sens",
        "specificity AS cv_spec",
    )
    with job_output(spark, output, "class_threshold_choice") as out:
        predictions = out.stored("predictions", predictions)
    return metrics.compute_confusion_counts(
        predictions,
        [*RUN_KEYS, "threshold", "cv_sens", "cv_spec"],
        "avg(int(pred = true_label)) AS accuracy",
        f"avg(int(int(pred_prob > {THRESHOLD}) = true_label)) AS default_accuracy",
    )


def approx_pooled_auc(
    spark: SparkSession, data_dir: str, max_error: float = 0.005
) -> DataFrame:
    """Approximate each method's ROC AUC over all hold-out predictions for a drug, using sketches to avoid a sort."""
    return metrics.compute_approx_auc(
        _read_holdout_predictions(spark, data_dir), _METHOD_KEYS, max_error
    )


def sample_vote_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate each sample's predictions across a study's iterations to find consistently misclassified samples."""
    report = stage(
        metrics.compute_sample_votes(
            _read_holdout_predictions(spark, data_dir, "lab_id").filter(
                "lab_id IS NOT NULL"
            ),
            _VOTE_KEYS,
        )
    )
    with job_output(spark, output, "sample_vote_report") as out:
        out.tsv(
            "probabilities",
            report.select(*_VOTE_KEYS, "true_label", "n_tests", "mean_prob"),
        )
        out.tsv("votes", report.drop("mean_prob"))
    return report


def cv_sample_vote_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sample's predictions across a study's folds and iterations; no hold-out set is required."""
    predictions = cv_predictions(
        read_table(spark, data_dir, "cv_results"), with_samples=True
    )
    return metrics.compute_sample_votes(
        predictions.filter("lab_id IS NOT NULL"), _VOTE_KEYS
    )


def best_fold_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's best cross-validation fold, whose hyperparameters are used for the hold-out model."""
    best_folds = metrics.select_best_per_group(
        metrics.compute_metrics(_read_cv_runs(spark, data_dir).divided_by("fold")),
        RUN_KEYS,
        "roc_auc",
        "fold",
    )
    return best_folds.selectExpr(
        *RUN_KEYS, "n_scored", "fold AS best_fold", "roc_auc AS best_auc"
    )


def best_iteration_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each method's best iteration by CV AUC, or by hold-out AUC for the random selector, which skips CV."""
    cv_aucs, holdout_aucs = run_concurrently(
        spark,
        lambda: metrics.compute_metrics(_read_cv_runs(spark, data_dir)).selectExpr(
            *RUN_KEYS, "roc_auc AS cv_auc"
        ),
        lambda: metrics.compute_metrics(_read_holdout_runs(spark, data_dir)).selectExpr(
            *RUN_KEYS, "roc_auc AS holdout_auc"
        ),
    )
    runs = cv_aucs.join(holdout_aucs, list(RUN_KEYS), "full")
    score_expr = "if(selector = 'random', holdout_auc, cv_auc)"
    return metrics.select_best_per_group(
        runs, ["study_id", *_METHOD_KEYS], score_expr, "iteration"
    ).drop("n_scored")


def selectors_against_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each selector's AUC wins, ties and losses against the random baseline on the same hold-out set."""
    holdout_window = Window.partitionBy("study_id", "iteration", "drug", "classifier")
    baseline_auc = F.expr("max(if(selector = 'random', roc_auc, NULL))").over(
        holdout_window
    )
    auc_diff_expr = f"round(roc_auc, {metrics.AUC_DECIMALS}) - round(random_auc, {metrics.AUC_DECIMALS})"
    pairs = (
        metrics.compute_metrics(_read_holdout_runs(spark, data_dir))
        .withColumn("random_auc", baseline_auc)
        .withColumn("lead", F.expr(auc_diff_expr))
        .filter("selector != 'random' AND lead IS NOT NULL")
    )
    return aggregate(
        pairs,
        _METHOD_KEYS,
        "count(*) AS n_pairs",
        "avg(roc_auc) AS mean_auc",
        "avg(random_auc) AS mean_random_auc",
        "count_if(lead > 0) AS wins",
        "count_if(lead = 0) AS ties",
        "count_if(lead < 0) AS losses",
    )


def _read_cv_runs(spark: SparkSession, data_dir: str) -> Groups:
    return cv_runs(read_table(spark, data_dir, "cv_results"))


def _read_holdout_runs(spark: SparkSession, data_dir: str) -> Groups:
    return holdout_runs(read_table(spark, data_dir, "holdout_results"))


def _read_holdout_predictions(
    spark: SparkSession, data_dir: str, *extra: str
) -> DataFrame:
    return holdout_predictions(read_table(spark, data_dir, "holdout_results"), *extra)
