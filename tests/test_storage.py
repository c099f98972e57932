"""Tests for output versioning, upserts and the side outputs that jobs write."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.types import StructType
from doselens.operators.frames import scratch_tables
from doselens.plans import cohorts, gene_lists, heatmaps, screen
from doselens.session import CHECKPOINT_DIR, get_shared_dir
from doselens.sources.output import job_output, get_latest_output, read_tsv
from doselens.sources.versions import UpsertTable, VersionedFolder
from tests.helpers import assert_same_rows, read_text_lines, read_tsv_parts

SCHEMA = "key string, value int"


def test_latest_output_ignores_failed_runs(spark, tmp_path):
    with job_output(spark, tmp_path, "job") as committed_output:
        committed_output.parquet("rows", spark.range(3))
    with pytest.raises(Exception, match="broken"), job_output(
        spark, tmp_path, "job"
    ) as failed_output:
        failed_output.parquet("rows", spark.range(3))
        failed_output.parquet(
            "more", spark.range(3).selectExpr("string(raise_error('broken')) AS value")
        )
    assert get_latest_output(spark, tmp_path, "job") == committed_output.folder
    with pytest.raises(FileNotFoundError):
        get_latest_output(spark, tmp_path, "never_run")


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_replaces_all_rows_for_a_key(spark, tmp_path, compact_after):
    table = UpsertTable(
        spark, tmp_path, ["key"], StructType.fromDDL(SCHEMA), compact_after
    )
    assert table.is_empty()
    assert table.current().count() == 0
    for rows in (
        [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        [("a", 3)],
        [],
        [("d", 4), ("d", 5)],
    ):
        table.upsert(spark.createDataFrame(rows, SCHEMA))
    table.upsert(
        spark.createDataFrame([], SCHEMA), spark.createDataFrame([("b",)], "key string")
    )
    assert sorted(table.current().collect()) == [("a", 3), ("c", 1), ("d", 4), ("d", 5)]


def test_shared_dir_is_read_from_session_config_and_required_on_cluster(spark):
    assert get_shared_dir(spark) == spark.conf.get(CHECKPOINT_DIR)
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)


def test_scratch_tables_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.usefixtures("any_task_size")
def test_design_tables_round_trip_with_names_unchanged(spark, odd_dir, tmp_path):
    design_df = screen.design_tables(spark, odd_dir, tmp_path)
    folder = f"{get_latest_output(spark, tmp_path, 'design_tables')}/designs"
    written_df = read_tsv(
        spark, folder, "Sample string, low int, high int, inhibitor string"
    )
    assert_same_rows(
        written_df.selectExpr("inhibitor", "Sample AS sample_name", "low", "high"),
        design_df,
    )
    assert read_text_lines(f"{folder}/inhibitor=β-Mab ")[0] == "Sample\tlow\thigh"


def test_partition_values_round_trip_on_ascii_only_filesystem(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(VersionedFolder, "is_ascii_only", lambda _: True)
    design_df = screen.design_tables(spark, odd_dir, tmp_path)
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))
    folder = f"{get_latest_output(spark, tmp_path, 'design_tables')}/designs"
    written_df = read_tsv(
        spark, folder, "sample_name string, low int, high int, inhibitor string"
    )
    assert_same_rows(written_df, design_df.select(*written_df.columns))


def test_gene_counts_are_written_in_descending_frequency_order(
    spark, small_dir, tmp_path
):
    gene_counts_df = gene_lists.fold_gene_counter(spark, small_dir, tmp_path)
    written = read_tsv_parts(
        f"{get_latest_output(spark, tmp_path, 'fold_gene_counter')}/counter"
    )
    assert len(written) == gene_counts_df.count()
    assert written.groupby(
        gene_counts_df.columns[:5]
    ).frequency.is_monotonic_decreasing.all()


def test_unmatched_samples_and_genes_are_reported(spark, odd_dir, tmp_path):
    cohorts.matched_cohort(spark, odd_dir, tmp_path)
    excluded_samples = pd.read_parquet(
        f"{get_latest_output(spark, tmp_path, 'matched_cohort')}/left_out"
    )
    assert set(excluded_samples.status) == {"conflicting", "unsequenced"}
    heatmaps.heatmap_matrix(spark, odd_dir, tmp_path)
    assert list(
        read_tsv_parts(
            f"{get_latest_output(spark, tmp_path, 'heatmap_matrix')}/missing_genes"
        ).gene
    ) == ["Ünmeasured"]
