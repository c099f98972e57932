"""Derive response classes and cohorts from drug screen measurements."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.functions.labels import quartile_label
from doselens.functions.text import is_finite, extract_drug_name
from doselens.operators.frames import aggregate, collect_catalogue, join_summary, stage
from doselens.operators.quantiles import OUTER_QUARTILES, with_quantiles

# An inhibitor is well screened if the lab declared more samples than this.
MIN_DECLARED_SAMPLES = 300

# Models are trained only where both classes have at least this many samples.
MIN_CLASS_SIZE = 5


def filter_well_screened(
    responses: DataFrame, min_declared: int = MIN_DECLARED_SAMPLES
) -> DataFrame:
    """Keep rows whose declared sample count exceeds ``min_declared``."""
    return responses.filter(f"counts > {min_declared}")


def filter_valid_responses(
    responses: DataFrame, min_declared: int = MIN_DECLARED_SAMPLES
) -> DataFrame:
    """Keep well-screened rows with a non-null inhibitor and a finite auc, and add the ``drug`` column."""
    with_inhibitor = filter_well_screened(responses, min_declared).filter(
        "inhibitor IS NOT NULL"
    )
    return with_inhibitor.filter(is_finite("auc")).withColumn(
        "drug", extract_drug_name("inhibitor")
    )


def unpivot_measures(responses: DataFrame, key: str) -> DataFrame:
    """Unpivot auc and ic50 to (key, ``measure``, ``value``) rows, dropping null keys and non-finite values."""
    unpivoted = responses.filter(f"{key} IS NOT NULL").unpivot(
        key, ["auc", "ic50"], "measure", "value"
    )
    return unpivoted.filter(is_finite("value"))


def label_quartiles(valid_responses: DataFrame, key: str = "drug") -> DataFrame:
    """Add the group's ``q1`` and ``q3`` and each row's ``label``, which is null within the interquartile range."""
    return with_quantiles(valid_responses, [key], "auc", OUTER_QUARTILES).withColumn(
        "label", quartile_label("auc", "q1", "q3")
    )


def classify_screened_samples(
    valid_responses: DataFrame, sequenced: DataFrame
) -> DataFrame:
    """Return each drug's screened samples with their ``label`` and ``status``.

    The status is 'middle', 'conflicting', 'unsequenced' or 'matched'; a drug's rows with a null lab_id
    collapse into one 'unnamed' row. Quartiles are computed before matching, so they include every status.
    """
    samples = aggregate(
        label_quartiles(valid_responses),
        ["drug", "lab_id"],
        "min(label) AS label",
        "max(label) AS top_label",
    )
    sequenced_ids = (
        sequenced.select("lab_id").distinct().withColumn("sequenced", F.lit(True))
    )
    return samples.join(sequenced_ids, "lab_id", "left").selectExpr(
        "drug",
        "lab_id",
        "label",
        """CASE
            WHEN lab_id IS NULL THEN 'unnamed'
            WHEN label IS NULL THEN 'middle'
            WHEN label != top_label THEN 'conflicting'
            WHEN sequenced IS NULL THEN 'unsequenced'
            ELSE 'matched'
        END AS status""",
    )


def filter_matched_samples(screened: DataFrame) -> DataFrame:
    """Return the matched samples as (drug, lab_id, label) cohort rows."""
    return screened.filter("status = 'matched'").select("drug", "lab_id", "label")


def build_cohorts(
    responses: DataFrame,
    sequenced: DataFrame,
    drugs: Sequence[str] | None = None,
    min_declared: int = MIN_DECLARED_SAMPLES,
) -> DataFrame:
    """Build and stage cohorts of sequenced samples with exactly one label, for the given drugs (default: all)."""
    valid_responses = filter_valid_responses(responses, min_declared)
    if drugs is not None:
        valid_responses = valid_responses.filter(F.col("drug").isin(list(drugs)))
    return stage(
        filter_matched_samples(classify_screened_samples(valid_responses, sequenced))
    )


def compute_class_sizes(
    samples: DataFrame, keys: Sequence[str] = ("drug",)
) -> DataFrame:
    """Count the samples in each class (``n_low`` and ``n_high``) per group."""
    return aggregate(
        samples, keys, "count_if(label = 0) AS n_low", "count_if(label = 1) AS n_high"
    )


def filter_by_min_class_size(cohorts: DataFrame, min_size: int) -> DataFrame:
    """Filter staged cohorts to those in which both classes have at least ``min_size`` samples."""
    undersized_cohorts = collect_catalogue(
        compute_class_sizes(cohorts).filter(f"least(n_low, n_high) < {min_size}"),
        "drugs",
    )
    return cohorts.filter(~F.col("drug").isin([row.drug for row in undersized_cohorts]))


def compute_distances_from_means(valid_responses: DataFrame) -> DataFrame:
    """Compute each auc's squared distance from its inhibitor mean (weighted by auc / mean) and from its sample mean."""
    responses = valid_responses.filter("lab_id IS NOT NULL").select(
        "row_id", "inhibitor", "lab_id", "auc"
    )
    with_means = responses
    for key, mean_col in (("inhibitor", "inhib_mean"), ("lab_id", "sample_mean")):
        means = aggregate(responses, [key], "count(*) AS n", f"avg(auc) AS {mean_col}")
        with_means = join_summary(with_means, means, [key]).drop("n")
    return with_means.selectExpr(
        *responses.columns,
        "inhib_mean",
        "sample_mean",
        "try_divide(pow(auc - inhib_mean, 2) * auc, inhib_mean) AS inhib_distance",
        "pow(auc - sample_mean, 2) AS sample_distance",
    )
