import re

import pytest

from doselens.operators.gene_lists import count_selections_by_group
from doselens.operators.groups import Groups
from tests.helpers import get_physical_plan


def make_heavy_groups(spark, num_groups):
    """Return a DataFrame of two-row groups, with each row weighted as 100,000 rows."""
    return Groups.of(
        spark.range(2 * num_groups).selectExpr(f"id % {num_groups} AS run", "id"),
        ["run"],
        "100000",
    ).rows()


def get_shuffle_partition_counts(df):
    """Return the partition count of each shuffle in the physical plan, starting from the scan."""
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"hashpartitioning\(.*, (\d+)\)", get_physical_plan(df)
        )
    ]


def test_first_shuffle_partition_count_is_capped(spark):
    assert get_shuffle_partition_counts(make_heavy_groups(spark, 50)) == [40]
    assert get_shuffle_partition_counts(make_heavy_groups(spark, 400)) == [200]


def test_large_input_is_repartitioned_in_two_shuffles(spark):
    df = make_heavy_groups(spark, 1010)
    assert get_shuffle_partition_counts(df) == [200, 808]
    assert sorted(df.collect()) == sorted((i % 1010, i) for i in range(2020))


def test_count_selections_uses_one_shuffle_and_sort_without_aggregate(spark):
    df = spark.range(600).selectExpr(
        "id % 2 AS run", "id % 3 AS gene", "id % 5 AS selector", "id % 7 AS split"
    )
    counts_df = count_selections_by_group(Groups.of(df, ["run"]), ["selector", "split"])
    assert re.findall(
        r"\(\d+\) (Exchange|\w*Aggregate|Sort)", get_physical_plan(counts_df)
    ) == ["Exchange", "Sort"]
    assert sorted(counts_df.collect()) == [
        (run, gene, 35) for run in range(2) for gene in range(3)
    ]


@pytest.mark.usefixtures("any_task_size")
def test_count_selections_counts_distinct_non_null_keys(spark):
    selection_keys = [
        ("a", "1"),
        ("a", "1"),
        ("a", "2"),
        ("b", "1"),
        ("a", None),
        (None, "1"),
        (None, None),
    ]
    rows = [(1, "g", *key) for key in selection_keys]
    rows += [(2, "g", "a", None), (2, "g", None, "1"), (2, None, "a", "1")]
    df = spark.createDataFrame(
        rows, "run int, gene string, selector string, split string"
    )
    counts_df = count_selections_by_group(Groups.of(df, ["run"]), ["selector", "split"])
    assert counts_df.dtypes == [
        ("run", "int"),
        ("gene", "string"),
        ("frequency", "bigint"),
    ]
    assert counts_df.orderBy("run", "gene").collect() == [
        (1, "g", 3),
        (2, None, 1),
        (2, "g", 0),
    ]
