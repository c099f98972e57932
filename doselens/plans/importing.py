"""Ingest raw source files into the input tables of a data directory."""

from pyspark.sql import DataFrame, SparkSession

from doselens.operators.frames import aggregate
from doselens.sources import matrices, raw_files
from doselens.sources.tables import SCHEMAS


def _read_gene_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read gene counts in long format, treating each count file as one batch."""
    cells = matrices.matrix_cells(
        _read_count_lines(spark, path), matrices.COUNTS, "delivered_at"
    )
    return cells.selectExpr(
        "lab_id", "gene", "cpm", "file_id AS batch_id", "delivered_at"
    )


def _read_genes(spark: SparkSession, path: str) -> DataFrame:
    valid_lines = _read_count_lines(spark, path).filter(
        "line_no != 0 AND reason IS NULL"
    )
    gene_symbols = valid_lines.selectExpr(
        "fields[0] AS gene", "nullif(get(fields, 1), '') AS symbol"
    )
    return aggregate(gene_symbols, ["gene"], "max(symbol) AS symbol")


def _read_studies(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path, SCHEMAS["studies"], mode="FAILFAST")


def _read_count_lines(spark: SparkSession, path: str) -> DataFrame:
    return matrices.checked_lines(
        raw_files.read_matrix_files(spark, path, matrices.COUNTS.name), matrices.COUNTS
    )


# Append-only tables, where importing the same batch twice only adds harmless duplicates.
_INCREMENTAL_READERS = {
    "matrix_lines": raw_files.read_matrix_files,
    "clinical_labels": raw_files.read_label_file,
    "cv_results": raw_files.read_cv_result_files,
    "holdout_results": raw_files.read_holdout_result_files,
    "selected_genes": raw_files.read_gene_list_files,
    "roc_archive": raw_files.read_roc_files,
    "curated_genes": raw_files.read_curated_genes,
}
_ONE_TIME_READERS = {
    "gene_counts": _read_gene_counts,
    "genes": _read_genes,
    "drug_responses": raw_files.read_response_sheet,
    "drug_families": raw_files.read_family_sheet,
    "studies": _read_studies,
}
READERS = {**_INCREMENTAL_READERS, **_ONE_TIME_READERS}


def import_table(
    spark: SparkSession, data_dir: str, table: str, source: str, **options
) -> None:
    """Load source files into an input table, passing ``options`` (e.g. layout, cohort, study_id) to its reader."""
    df = READERS[table](spark, source, **options)
    df.write.mode(
        "append" if table in _INCREMENTAL_READERS else "errorifexists"
    ).parquet(f"{data_dir}/{table}.parquet")
