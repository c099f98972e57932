import itertools
import shutil
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doselens.session import CLUSTER_DEFAULTS
from doselens.sources.versions import UpsertTable
from doselens.streaming import final_sql, responses, results
from doselens.streaming.tables import Pace
from tests.helpers import assert_same_rows, run_duckdb, session_settings

STREAM_CASES = [
    (responses.stream_weekly_responses, "drug_responses", final_sql.WEEKLY_RESPONSES),
    (responses.stream_latest_responses, "drug_responses", final_sql.LATEST_RESPONSES),
    (results.stream_holdout_confusion, "holdout_results", final_sql.STUDY_CONFUSION),
    (results.stream_gene_counter, "selected_genes", final_sql.DRUG_GENE_COUNTS),
    (results.stream_study_progress, "holdout_results", final_sql.STUDY_PROGRESS),
]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, _, _ in STREAM_CASES],
)
def test_shuffled_arrivals_and_a_crash_lose_and_double_nothing(
    spark, odd_dir, tmp_path, monkeypatch, job, table, sql
):
    data_dir = tmp_path / "tables"
    output = tmp_path / "output"
    inbox = data_dir / f"{table}.parquet"
    inbox.mkdir(parents=True)
    for fixed in ("genes", "studies"):
        shutil.copy(Path(odd_dir, f"{fixed}.parquet"), data_dir)
    rows = pq.read_table(Path(odd_dir, f"{table}.parquet"))
    deliveries = np.array_split(np.random.default_rng(13).permutation(rows.num_rows), 3)

    def deliver(number):
        pq.write_table(
            rows.take(deliveries[number]), inbox / f"delivery-{number}.parquet"
        )

    upsert = UpsertTable.upsert
    calls = itertools.count(1)

    def crash_after_the_second_write(self, changed):
        upsert(self, changed)
        if next(calls) == 2:
            raise RuntimeError("stopped before the batch was marked done")

    deliver(0)
    deliver(1)
    monkeypatch.setattr(UpsertTable, "upsert", crash_after_the_second_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        job(spark, data_dir, output, Pace(files_per_batch=1))
    assert not spark.streams.active

    deliver(2)
    assert_same_rows(job(spark, data_dir, output), run_duckdb(odd_dir, sql))
    if job is responses.stream_latest_responses:
        rejected = spark.read.parquet(
            str(output / job.__name__ / "quarantine")
        ).toPandas()
        assert dict(rejected.reason.value_counts()) == {
            "no_auc": 3,
            "no_sample": 2,
            "no_inhibitor": 1,
        }


def test_state_can_live_in_rocksdb_as_it_does_on_a_cluster(spark, odd_dir):
    with session_settings(spark, CLUSTER_DEFAULTS):
        assert_same_rows(
            results.stream_holdout_confusion(spark, odd_dir),
            run_duckdb(odd_dir, final_sql.STUDY_CONFUSION),
        )
