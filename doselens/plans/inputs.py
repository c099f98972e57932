"""Loaders for the drug screen cohorts and gene counts that most jobs use as input."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doselens.functions.text import extract_drug_name
from doselens.operators.expression import Matrix, Panel, counts_to_readings
from doselens.operators.frames import run_concurrently
from doselens.operators.responses import (
    MIN_CLASS_SIZE,
    MIN_DECLARED_SAMPLES,
    build_cohorts,
    filter_by_min_class_size,
)
from doselens.sources.tables import read_table

# The default drug for single-drug jobs, and the default drug whose genes are used in the swap experiment.
DEFAULT_DRUG = "Quorvanib"
DEFAULT_SWAP_DRUG = "Halmuxinib"

_log = logging.getLogger(__name__)


def load_cohorts(
    spark: SparkSession,
    data_dir: str,
    drugs: Sequence[str] | None = None,
    min_declared: int = MIN_DECLARED_SAMPLES,
) -> DataFrame:
    """Load the staged cohorts (drug, lab_id, label) for the given drugs, or for all drugs by default."""
    responses, counts = (
        read_table(spark, data_dir, name) for name in ("drug_responses", "gene_counts")
    )
    return build_cohorts(responses, counts, drugs, min_declared)


def load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all gene counts as (lab_id, gene, value)."""
    return counts_to_readings(read_table(spark, data_dir, "gene_counts"))


def load_all_cohorts_and_matrix(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Matrix]:
    """Load the staged cohorts for all drugs and the expression matrix for all samples.

    The matrix is not filtered by cohort because nearly every sample belongs to one.
    """
    readings = load_readings(spark, data_dir)
    cohorts, matrix = run_concurrently(
        spark, lambda: load_cohorts(spark, data_dir), lambda: Matrix.of(readings)
    )
    return cohorts, matrix


def load_drug_cohort_and_matrix(
    spark: SparkSession, data_dir: str, drug: str
) -> tuple[DataFrame, Matrix]:
    """Load a drug's staged cohort and expression matrix. Both are empty if a class is too small to train on."""
    readings = load_readings(spark, data_dir)
    cohort, panel = run_concurrently(
        spark,
        lambda: filter_by_min_class_size(
            load_cohorts(spark, data_dir, [drug]), MIN_CLASS_SIZE
        ),
        lambda: Panel.of(readings),
    )
    if cohort.isEmpty():
        _log.warning(
            "%r is unknown or has fewer than %d samples in a class",
            drug,
            MIN_CLASS_SIZE,
        )
    return cohort, Matrix.of(readings, cohort, panel)


def require_drug(responses: DataFrame, drug: str) -> None:
    """Raise ``ValueError`` unless ``drug`` exactly matches a drug name in the response sheet."""
    if responses.filter(extract_drug_name("inhibitor") == drug).isEmpty():
        raise ValueError(f"unknown drug {drug!r}")
