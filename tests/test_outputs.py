"""Tests that the tables a job writes are consistent with the DataFrame it returns."""

from pathlib import Path

import pandas as pd
import pytest

from doselens.plans import families, screen
from doselens.sources.output import get_latest_output, read_tsv
from tests.helpers import read_tsv_parts

VOTE_COLUMNS = (
    "study_id",
    "drug",
    "selector",
    "classifier",
    "lab_id",
    "true_label",
    "n_tests",
)


def read_output_table(spark, folder: Path, reference_df):
    """Read a Parquet or TSV table using the schema and column order of ``reference_df``."""
    if any(folder.rglob("*.csv")):
        return read_tsv(spark, str(folder), reference_df.schema).select(
            *reference_df.columns
        )
    return (
        spark.read.schema(reference_df.schema)
        .parquet(str(folder))
        .select(*reference_df.columns)
    )


def run(spark, job, data_dir, output_dir):
    return job(spark, data_dir, output_dir), Path(
        get_latest_output(spark, output_dir, job.__name__)
    )


def test_written_measurements_match_box_plot_statistics(spark, odd_dir, tmp_path):
    box_stats_df, folder = run(spark, screen.sample_response_boxes, odd_dir, tmp_path)
    sample_measurements = pd.read_parquet(folder / "measurements")
    assert sample_measurements.lab_id.is_monotonic_increasing
    expected_counts = dict(
        box_stats_df.where("measure = 'auc'").select("lab_id", "n").collect()
    )
    assert (
        dict(sample_measurements.query("auc < inf").lab_id.value_counts())
        == expected_counts
    )

    box_stats_df, folder = run(
        spark, families.family_response_report, odd_dir, tmp_path
    )
    for row in box_stats_df.collect():
        inhibitor_measurements = read_tsv_parts(
            folder / f"measurements/inhibitor={row.inhibitor}"
        )
        assert (len(inhibitor_measurements), inhibitor_measurements.auc.median()) == (
            row.n,
            pytest.approx(row.median),
        )
