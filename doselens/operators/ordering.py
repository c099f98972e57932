"""Ranks and running totals within groups of any size. Grouping keys must not be null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate, broadcast_if_small, stage
from doselens.operators.groups import Groups
from doselens.session import get_parallelism

Order = Sequence[str | Column]


def with_running_totals(
    groups: Groups, order_by: Order, weights: Mapping[str, str]
) -> DataFrame:
    """Add the inclusive running total ``cum_NAME`` and the group total ``total_NAME`` for each weight.

    ``order_by`` must be unique within a group.
    """
    return groups.combine(
        lambda df: _window_running_totals(df, groups.keys, order_by, weights),
        lambda df: range_partitioned_totals(df, groups.keys, order_by, weights),
    )


def with_row_position(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add each row's zero-based ``position`` within its group and the ``group_size``."""
    totals = with_running_totals(Groups.of(df, keys), order_by, {"rows": "1"})
    return totals.selectExpr(
        *df.columns, "cum_rows - 1 AS position", "total_rows AS group_size"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_col: str
) -> DataFrame:
    """Return each group's top ``limit`` rows, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_col} <= {limit}")


def _cumulative_window(keys: Sequence[str], order_by: Order):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _window_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, weights: Mapping[str, str]
) -> DataFrame:
    cum_window = _cumulative_window(keys, order_by)
    windows = {
        "cum": cum_window,
        "total": cum_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{prefix}_{name}": F.expr(f"sum({weight})").over(window)
            for prefix, window in windows.items()
            for name, weight in weights.items()
        }
    )


def range_partitioned_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, weights: Mapping[str, str]
) -> DataFrame:
    """Like ``with_running_totals``, for when any group may be skewed, or for the whole table if ``keys`` is empty.

    Rows are range-partitioned evenly. Each partition is summed independently and offset by the totals of those
    before it. The partitions are staged because range boundaries are sampled and could change on a retry.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_slice"]
    partition_sums = aggregate(
        partitioned,
        partition_keys,
        *(f"sum({weight}) AS _sum_{name}" for name, weight in weights.items()),
    )
    offsets = _window_running_totals(
        partition_sums, keys, ["_slice"], {name: f"_sum_{name}" for name in weights}
    ).selectExpr(
        *partition_keys,
        *(f"cum_{name} - _sum_{name} AS _before_{name}" for name in weights),
        *(f"total_{name}" for name in weights),
    )
    cum_window = _cumulative_window(partition_keys, order_by)
    repartitioned = partitioned.repartitionById(
        get_parallelism(df.sparkSession), "_slice"
    )
    return repartitioned.join(
        broadcast_if_small(stage(offsets)), partition_keys
    ).select(
        *df.columns,
        *(
            (
                F.expr(f"sum({weight})").over(cum_window) + F.col(f"_before_{name}")
            ).alias(f"cum_{name}")
            for name, weight in weights.items()
        ),
        *(f"total_{name}" for name in weights),
    )
