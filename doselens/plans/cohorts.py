"""Jobs that build each drug's cohort and split or resample it."""

from pyspark.sql import DataFrame, SparkSession

from doselens.operators import sampling
from doselens.operators.expression import Matrix, Panel, build_dense_vectors
from doselens.operators.frames import aggregate, broadcast_if_small, stage
from doselens.operators.responses import (
    filter_matched_samples,
    classify_screened_samples,
    filter_valid_responses,
)
from doselens.operators.sampling import FOLDS, SEED, TEST_FRACTION
from doselens.plans.inputs import (
    load_cohorts,
    load_readings,
    load_all_cohorts_and_matrix,
)
from doselens.sources.output import job_output
from doselens.sources.tables import read_table


def matched_cohort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each drug's samples that have both a response class and gene counts, with their number of valid genes."""
    matrix = Matrix.of(load_readings(spark, data_dir))
    screened = stage(
        classify_screened_samples(
            _read_valid_responses(spark, data_dir), matrix.vectors
        )
    )
    cohorts = filter_matched_samples(screened)
    with job_output(spark, output, "matched_cohort") as out:
        out.parquet("labels", cohorts, by=["drug"], order=["lab_id"])
        out.parquet(
            "left_out",
            screened.filter("status IN ('unsequenced', 'conflicting')").drop("label"),
        )
        cohort_samples = broadcast_if_small(cohorts)
        counts = matrix.vectors.join(cohort_samples, "lab_id", "left_semi")
        out.parquet("counts", counts.selectExpr("lab_id", "vector AS cpms"))
        out.parquet("gene_order", matrix.panel.table)
    valid_gene_counts = matrix.vectors.selectExpr(
        "lab_id", f"{len(matrix.panel)} - n_filled AS n_genes"
    )
    return valid_gene_counts.join(cohort_samples, "lab_id").select(
        *cohorts.columns, "n_genes"
    )


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drug's class sizes and the number of screened samples excluded for each reason."""
    return aggregate(
        classify_screened_samples(
            _read_valid_responses(spark, data_dir),
            read_table(spark, data_dir, "gene_counts"),
        ),
        ["drug"],
        "count(lab_id) AS n_screened",
        *(
            f"count_if(status = '{status}') AS n_{status}"
            for status in ("middle", "conflicting", "unsequenced")
        ),
        "count_if(status = 'matched' AND label = 0) AS n_low",
        "count_if(status = 'matched' AND label = 1) AS n_high",
    )


def sample_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the count matrix to one dense vector per sample and write it with its gene order."""
    readings = load_readings(spark, data_dir)
    panel = Panel.of(readings)
    with job_output(spark, output, "sample_vectors") as out:
        out.parquet("gene_order", panel.table)
        return out.stored(
            "vectors",
            build_dense_vectors(readings, panel).withColumnRenamed("vector", "cpms"),
        )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Assign each cohort to stratified folds, without randomising the sample order."""
    return sampling.assign_ordered_folds(load_cohorts(spark, data_dir), folds)


def holdout_and_folds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_share: float = TEST_FRACTION,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Split each cohort into a random hold-out set and stratified folds."""
    splits = stage(
        sampling.holdout_then_folds(
            load_cohorts(spark, data_dir), test_share, folds, seed
        )
    )
    with job_output(spark, output, "holdout_and_folds") as out:
        out.parquet("splits", splits)
    return splits


def repeated_holdout_splits(
    spark: SparkSession,
    data_dir: str,
    iterations: int = 5,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Generate independent random train/test splits of each cohort."""
    splits = sampling.build_repeated_holdout_splits(
        load_cohorts(spark, data_dir), range(iterations), test_share, seed
    )
    return splits.select("drug", "iteration", "lab_id", "label", "is_test")


def leave_one_out_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's leave-one-out splits with their training class sizes."""
    return sampling.build_leave_one_out_splits(load_cohorts(spark, data_dir))


def balance_cohort(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Balance each cohort by undersampling the majority class to the size of the minority class."""
    return sampling.balance(load_cohorts(spark, data_dir), seed)


def oversample_cohort(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_size: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Oversample each cohort by 50% or to ``target_size``, and write the gene counts of the duplicated samples."""
    cohorts, matrix = load_all_cohorts_and_matrix(spark, data_dir)
    samples = stage(sampling.oversample(cohorts, target_size, seed))
    copies = samples.filter("is_copy").selectExpr(
        "drug", "sample_id", "source_lab_id AS lab_id"
    )
    with job_output(spark, output, "oversample_cohort") as out:
        out.parquet("samples", samples)
        out.parquet(
            "copy_counts",
            matrix.rows_of(copies).selectExpr("drug", "sample_id", "vector AS cpms"),
        )
        out.parquet("gene_order", matrix.panel.table)
    return samples.drop("is_copy")


def _read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_responses(read_table(spark, data_dir, "drug_responses"))
