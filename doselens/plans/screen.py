"""Jobs that profile the drug screen: response labels, distributions and data quality checks on the response sheet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doselens.functions.labels import quartile_label
from doselens.functions.text import to_design_sample_id
from doselens.operators import distributions
from doselens.operators.frames import aggregate, join_summary, stage
from doselens.operators.quantiles import compute_exact_quantiles
from doselens.operators.responses import (
    MIN_DECLARED_SAMPLES,
    unpivot_measures,
    compute_class_sizes,
    compute_distances_from_means,
    label_quartiles,
    filter_valid_responses,
    filter_well_screened,
)
from doselens.sources.output import job_output
from doselens.sources.tables import read_table

# Squared distances below this threshold are floating-point error from computing the means.
_DISTANCE_FLOOR = 1e-18

_DISTANCE_COLUMNS = ["inhib_distance", "sample_distance"]


def response_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each drug's responses 0 in the bottom quartile and 1 in the top quartile."""
    labelled = label_quartiles(_read_valid_responses(spark, data_dir)).filter(
        "label IS NOT NULL"
    )
    return labelled.select("row_id", "drug", "lab_id", "auc", "q1", "q3", "label")


def approx_response_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate each drug's quartile thresholds within ``rank_error`` and count the resulting classes exactly."""
    valid_responses = _read_valid_responses(spark, data_dir).select("drug", "auc")
    quartiles_expr = (
        f"approx_percentile(auc, array(0.25D, 0.75D), {round(4 / rank_error)})"
    )
    thresholds = aggregate(
        valid_responses,
        ["drug"],
        "count(*) AS n",
        f"{quartiles_expr}[0] AS q1",
        f"{quartiles_expr}[1] AS q3",
    )
    labelled = join_summary(valid_responses, thresholds, ["drug"]).withColumn(
        "label", quartile_label("auc", "q1", "q3")
    )
    return compute_class_sizes(labelled, thresholds.columns)


def design_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each inhibitor's one-hot design matrix of low and high responders for external statistics tools."""
    labelled = label_quartiles(
        _read_valid_responses(spark, data_dir), "inhibitor"
    ).filter("label IS NOT NULL AND lab_id IS NOT NULL")
    with_sample_names = labelled.withColumn(
        "sample_name", to_design_sample_id("lab_id")
    )
    design = stage(
        with_sample_names.selectExpr(
            "inhibitor", "sample_name", "1 - label AS low", "label AS high"
        )
    )
    with job_output(spark, output, "design_tables") as out:
        out.tsv(
            "designs",
            design.withColumnRenamed("sample_name", "Sample"),
            by=["inhibitor"],
            order=["Sample"],
        )
    return design


def response_summary_by_inhibitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of auc for each inhibitor."""
    return distributions.compute_summary_stats(
        _read_valid_responses(spark, data_dir), ["inhibitor"], "auc"
    )


def response_summary_by_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each sample's auc across inhibitors."""
    return distributions.compute_summary_stats(
        _read_valid_responses(spark, data_dir).filter("lab_id IS NOT NULL"),
        ["lab_id"],
        "auc",
    )


def response_histograms(
    spark: SparkSession, data_dir: str, bins: int = 20
) -> DataFrame:
    """Compute histograms of auc and ic50 for each inhibitor."""
    return distributions.compute_histograms(
        _read_measure_values(spark, data_dir, "inhibitor"),
        ["inhibitor", "measure"],
        "value",
        bins,
    )


def inhibitor_response_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of auc and ic50 for each inhibitor, including those without a drug family."""
    return distributions.compute_box_plots(
        _read_measure_values(spark, data_dir, "inhibitor"),
        ["inhibitor", "measure"],
        "value",
    )


def response_density(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Compute a kernel density estimate of each inhibitor's auc."""
    return distributions.compute_densities(
        _read_valid_responses(spark, data_dir), ["inhibitor"], "auc", points
    )


def sample_response_histograms(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Compute histograms of each sample's auc and ic50 across inhibitors."""
    return distributions.compute_histograms(
        _read_measure_values(spark, data_dir, "lab_id"),
        ["lab_id", "measure"],
        "value",
        bins,
    )


def sample_response_density(
    spark: SparkSession, data_dir: str, points: int = 50
) -> DataFrame:
    """Compute a kernel density estimate of each sample's auc across inhibitors."""
    return distributions.compute_densities(
        _read_valid_responses(spark, data_dir).filter("lab_id IS NOT NULL"),
        ["lab_id"],
        "auc",
        points,
    )


def sample_response_boxes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute box plot statistics of auc and ic50 per sample, to find broadly resistant or sensitive samples.

    The measurements are written sorted by sample, so a filter on lab_id reads only that sample's row groups.
    """
    screened = filter_well_screened(_read_responses(spark, data_dir)).filter(
        "lab_id IS NOT NULL"
    )
    with job_output(spark, output, "sample_response_boxes") as out:
        measurements = screened.select("lab_id", "row_id", "inhibitor", "auc", "ic50")
        out.parquet("measurements", measurements, order=["lab_id", "row_id"])
        return distributions.compute_box_plots(
            unpivot_measures(screened, "lab_id"), ["lab_id", "measure"], "value"
        )


def response_distances(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each response's distance from its inhibitor mean and its sample mean, to detect outliers."""
    denoised_columns = {
        name: F.expr(f"if(abs({name}) < {_DISTANCE_FLOOR}, 0, {name})")
        for name in _DISTANCE_COLUMNS
    }
    distances = stage(
        compute_distances_from_means(
            _read_valid_responses(spark, data_dir)
        ).withColumns(denoised_columns)
    )
    with job_output(spark, output, "response_distances") as out:
        out.tsv("distances", distances, by=["inhibitor"], order=["row_id"])
    return distances


def response_distance_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inhibitor's median distances, the thresholds between typical and atypical responders."""
    unpivoted = compute_distances_from_means(
        _read_valid_responses(spark, data_dir)
    ).unpivot("inhibitor", _DISTANCE_COLUMNS, "kind", "distance")
    medians = compute_exact_quantiles(
        stage(unpivoted.dropna()), ["inhibitor", "kind"], "distance", {"median": 0.5}
    )
    pivot_exprs = (
        f"max(median) FILTER (WHERE kind = '{kind}') AS median_{kind}"
        for kind in _DISTANCE_COLUMNS
    )
    return aggregate(medians, ["inhibitor"], "max(n) AS n", *pivot_exprs)


def declared_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the response sheet's two declared sample counts with the actual row count for each inhibitor."""
    responses = _read_responses(spark, data_dir)
    measurement_counts = aggregate(
        responses.filter("inhibitor IS NOT NULL"),
        ["inhibitor"],
        "count(*) AS n_rows",
        "count(DISTINCT lab_id) AS n_samples",
        "max(counts) AS declared",
    )
    side_list = responses.filter("side_inhibitor IS NOT NULL").selectExpr(
        "side_inhibitor AS inhibitor", "side_count"
    )
    side_counts = aggregate(
        side_list, ["inhibitor"], "max(side_count) AS side_declared"
    )
    return (
        measurement_counts.join(side_counts, "inhibitor", "full")
        .fillna(0, ["n_rows", "n_samples"])
        .selectExpr(
            "*",
            "n_rows - declared AS surplus",
            "coalesce(declared = side_declared, false) AS lists_agree",
        )
    )


def screened_ids(
    spark: SparkSession, data_dir: str, min_declared: int = MIN_DECLARED_SAMPLES
) -> DataFrame:
    """List all samples and well-screened inhibitors found in the measurements or the sheet's side lists."""
    id_occurrences = _read_responses(spark, data_dir).selectExpr(f"""stack(
        4,
        'sample', side_lab_id, true,
        'sample', if(counts > {min_declared}, lab_id, NULL), false,
        'inhibitor', if(side_count > {min_declared}, side_inhibitor, NULL), true,
        'inhibitor', if(counts > {min_declared}, inhibitor, NULL), false
    ) AS (kind, id, on_side)""")
    return aggregate(
        id_occurrences.filter("id IS NOT NULL"),
        ["kind", "id"],
        "bool_or(on_side) AS in_side_list",
        "bool_or(NOT on_side) AS in_measurements",
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drug_responses")


def _read_measure_values(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    return unpivot_measures(filter_well_screened(_read_responses(spark, data_dir)), key)


def _read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_responses(_read_responses(spark, data_dir))
