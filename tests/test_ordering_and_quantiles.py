import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from doselens.operators import frames
from doselens.operators.frames import (
    aggregate,
    broadcast_if_small,
    exceeds_row_limit,
    join_summary,
    cross_join_catalogue,
)
from doselens.operators.groups import Groups
from doselens.operators.ordering import with_row_position, with_running_totals
from doselens.operators.quantiles import compute_exact_quantiles, with_quantiles
from doselens.session import TASK_ROWS
from tests.helpers import get_physical_plan, session_settings

QUANTILE_LEVELS = {
    "lowest": 0.0,
    "q1": 0.25,
    "median": 0.5,
    "near_median": 0.501,
    "p90": 0.9,
    "highest": 1.0,
}


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data: one hot key with distinct values, one key with many ties, and several tiny groups."""
    rng = np.random.default_rng(1)
    groups = {
        "hot": rng.lognormal(0, 3, 30_001) - 2,
        "tied": rng.integers(0, 4, 9_000) / 10,
        "one": [4.0],
        "two": [1.0, 3.0],
        "flat": [0.1] * 7,
    }
    pdf = pd.DataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        columns=["key", "value"],
    )
    return pdf.sample(frac=1, random_state=2).assign(id=np.arange(len(pdf)))


@pytest.mark.usefixtures("any_task_size")
def test_exact_quantiles_match_pandas(spark, skewed):
    df = spark.createDataFrame(skewed).repartition(5)
    actual = (
        compute_exact_quantiles(df, ["key"], "value", QUANTILE_LEVELS, "sum(id) AS ids")
        .toPandas()
        .set_index("key")
    )
    for key, group in skewed.groupby("key"):
        assert actual.loc[key, ["n", "ids"]].tolist() == [len(group), group.id.sum()]
        expected = group.value.quantile(list(QUANTILE_LEVELS.values()))
        np.testing.assert_allclose(
            actual.loc[key, list(QUANTILE_LEVELS)], expected, rtol=1e-11
        )
    assert actual.loc["flat", "q1"] == 0.1


@pytest.mark.usefixtures("any_task_size")
def test_with_quantiles_adds_group_quantiles_to_every_row(spark, skewed):
    actual = with_quantiles(
        spark.createDataFrame(skewed), ["key"], "value", {"q3": 0.75}
    ).toPandas()
    assert sorted(actual.id) == list(range(len(skewed)))
    np.testing.assert_allclose(
        actual.q3, actual.groupby("key").value.transform("quantile", 0.75), rtol=1e-11
    )


@pytest.mark.parametrize(
    ("limit", "weight", "expected"),
    [
        (40_000, "1", set()),
        (9_000, "1", {"hot"}),
        (9_000, "2", {"hot", "tied"}),
        (1, "1", {"hot", "tied", "one", "two", "flat"}),
    ],
    ids=["none", "one", "weighted", "too_many_to_list"],
)
def test_only_oversized_groups_are_detected_as_hot_keys(
    spark, skewed, limit, weight, expected
):
    with session_settings(spark, {TASK_ROWS: str(limit)}):
        groups = Groups.of(spark.createDataFrame(skewed), ["key"], weight)
    assert (set() if groups.hot is None else set(groups.hot.toPandas().key)) == expected
    assert sorted(groups.rows().toPandas().id) == list(range(len(skewed)))


@pytest.mark.usefixtures("any_task_size")
def test_running_totals_match_sorted_cumulative_sum(spark, skewed):
    totals_df = with_running_totals(
        Groups.of(spark.createDataFrame(skewed), ["key"]),
        [F.desc("value"), "id"],
        {"ids": "id"},
    )
    actual = totals_df.toPandas().sort_values(
        ["key", "value", "id"], ascending=[True, False, True]
    )
    assert len(actual) == len(skewed)
    assert (actual.cum_ids == actual.groupby("key").id.cumsum()).all()
    assert (actual.total_ids == actual.groupby("key").id.transform("sum")).all()


@pytest.mark.usefixtures("tiny_tasks")
def test_row_numbering_splits_hot_key_across_partitions(spark, skewed):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        positions_df = with_row_position(
            spark.createDataFrame(skewed), ["key"], ["id"]
        ).withColumn("task", F.spark_partition_id())
        hot_rows = positions_df.toPandas().query("key == 'hot'")
    assert sorted(hot_rows.position) == list(range(len(hot_rows)))
    assert hot_rows.task.value_counts().max() < len(hot_rows) / 2


@pytest.mark.usefixtures("any_task_size")
def test_join_summary_matches_each_row_exactly_once(spark, skewed):
    df = spark.createDataFrame(skewed)
    joined = join_summary(
        df, aggregate(df, ["key"], "count(*) AS n"), ["key"]
    ).toPandas()
    assert sorted(joined.id) == list(range(len(skewed)))
    assert (joined.n == joined.groupby("key").id.transform("size")).all()


@pytest.mark.usefixtures("tiny_tasks")
def test_only_small_tables_are_broadcast(spark):
    def get_join_plan(num_rows):
        return get_physical_plan(
            spark.range(100).join(broadcast_if_small(spark.range(num_rows)), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(3)
    assert "BroadcastHashJoin" not in get_join_plan(4)


def test_exceeds_row_limit_at_boundary(spark):
    df = spark.range(0, 10, numPartitions=4)
    assert [exceeds_row_limit(df, limit) for limit in (0, 9, 10)] == [True, True, False]


def test_oversized_catalogue_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "CATALOGUE_ROWS", 5)
    with pytest.raises(ValueError, match="more than 5 genes"):
        cross_join_catalogue(spark.range(1), spark.range(6).toDF("gene"), "genes")
    with pytest.raises(ValueError, match="more than 5 drugs"):
        frames.collect_catalogue(spark.range(6), "drugs")


def test_scratch_tables_keep_size_estimate_accurate_across_iterative_joins(spark):
    df = spark.range(5)
    with frames.scratch_tables(spark) as materialize:
        for _ in range(6):
            df = materialize(df.join(df.selectExpr("id + 0 AS id"), "id"))
        assert df.count() == 5
        assert "BroadcastHashJoin" in get_physical_plan(
            spark.range(10**9).join(df, "id")
        )
