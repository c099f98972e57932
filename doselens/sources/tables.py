"""Input table schemas and readers. Each table is a ``NAME.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from doselens.session import apply_defaults

RUN_KEYS = ("study_id", "iteration", "drug", "selector", "classifier")
_RUN_SCHEMA = (
    "study_id bigint, iteration int, drug string, selector string, classifier string"
)

SCHEMAS = {
    "gene_counts": "lab_id string, gene string, cpm double, batch_id bigint, delivered_at timestamp_ntz",
    "genes": "gene string, symbol string",
    "drug_responses": (
        "row_id bigint, inhibitor string, lab_id string, ic50 double, auc double, counts int, "
        "measured_at timestamp_ntz, side_inhibitor string, side_count int, side_lab_id string"
    ),
    "drug_families": "inhibitor string, drug_family string",
    "curated_genes": "drug string, gene string",
    "matrix_lines": "file_id bigint, layout string, line_no int, line_text string, delivered_at timestamp_ntz",
    "clinical_labels": "cohort string, sid string, group_text string",
    "studies": (
        "study_id bigint, run_name string, validation string, iterations int, drugs array<string>, "
        "selectors array<string>, classifiers array<string>, submitted_at timestamp_ntz"
    ),
    "cv_results": (
        f"{_RUN_SCHEMA}, fold int, samples string, true_label string, pred string, pred_prob string, "
        "written_at timestamp_ntz"
    ),
    "holdout_results": (
        f"{_RUN_SCHEMA}, line_no int, lab_id string, true_label int, pred int, pred_prob double, "
        "written_at timestamp_ntz"
    ),
    "selected_genes": f"{_RUN_SCHEMA}, split_name string, gene string, written_at timestamp_ntz",
    "roc_archive": (
        "file_path string, line_no int, sensitivity double, one_minus_specificity double, thresholds double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        apply_defaults(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = apply_defaults(spark).readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only as a glob pattern; the same glob also matches a directory.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
