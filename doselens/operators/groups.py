"""Skew-aware grouping. Each ordinary group is processed by one task, while hot groups are distributed across many."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doselens.operators.frames import aggregate, create_local_df
from doselens.session import get_parallelism, max_bypass_merge_partitions, task_rows

_TARGET_ROWS_PER_TASK = 250_000

# Above this size, a second shuffle into smaller partitions is worth its cost.
_MAX_ROWS_PER_TASK = 1_000_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Groups:
    """Rows split into ordinary and hot groups by group size.

    Attributes:
        keys: The grouping columns. They must not be null.
        ordinary: Groups that fit in one task. They are partitioned by the keys, so deduplication,
            aggregation and sorting within a group all reuse a single shuffle.
        hot: Groups too large for one task, or None if there are none.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], weight: str = "1") -> "Groups":
        """Split a scan or checkpointed DataFrame by group size. ``weight`` is SQL for how many rows each row expands to."""
        keys, limit = list(keys), task_rows(df.sparkSession)
        sizes_df = aggregate(df, keys, f"sum({weight}) AS _size")
        tagged_df = sizes_df.withColumn(
            "name", F.when(F.col("_size") > limit, F.struct(*keys))
        )
        totals = aggregate(tagged_df, ["name"], "zeroifnull(sum(_size)) AS size").take(
            limit + 2
        )
        hot_keys = [total.name for total in totals if total.name is not None]
        if len(hot_keys) > limit:
            return cls(tuple(keys), df.limit(0), df)
        ordinary_size = sum(total.size for total in totals if total.name is None)
        if not hot_keys:
            return cls(tuple(keys), _repartition_by_keys(df, keys, ordinary_size), None)
        hot_keys_df = F.broadcast(
            create_local_df(df.sparkSession, hot_keys, sizes_df.drop("_size").schema)
        )
        ordinary_df, hot_df = (
            df.join(hot_keys_df, keys, how).select(*df.columns)
            for how in ("left_anti", "left_semi")
        )
        return cls(
            tuple(keys), _repartition_by_keys(ordinary_df, keys, ordinary_size), hot_df
        )

    def map(self, transform: Transform) -> "Groups":
        """Apply a transform to all groups. It must preserve the keys and be safe for groups of any size."""
        return replace(
            self,
            ordinary=transform(self.ordinary),
            hot=None if self.hot is None else transform(self.hot),
        )

    def divided_by(self, *columns: str) -> "Groups":
        """Return the same rows with ``columns`` appended to the grouping keys."""
        return replace(self, keys=(*self.keys, *columns))

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot rows."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def combine(
        self, ordinary_transform: Transform, hot_transform: Transform
    ) -> DataFrame:
        """Apply separate transforms to the ordinary and hot groups and union the results."""
        result_df = ordinary_transform(self.ordinary)
        return (
            result_df
            if self.hot is None
            else result_df.unionByName(hot_transform(self.hot))
        )


def _repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_rows: int
) -> DataFrame:
    """Repartition by the keys, deriving the partition count from the row count for large inputs.

    Spark sizes tasks by compressed bytes, which is a poor proxy for hash table memory. For the same reason a scan
    task may read many millions of rows, which it would have to buffer if the shuffle exceeded the bypass-merge threshold.
    """
    if num_rows <= _TARGET_ROWS_PER_TASK:
        return df.repartition(*keys)
    spark = df.sparkSession
    num_partitions = max(
        math.ceil(num_rows / _TARGET_ROWS_PER_TASK), get_parallelism(spark)
    )
    bypass_threshold = max_bypass_merge_partitions(spark)
    if num_rows <= bypass_threshold * _MAX_ROWS_PER_TASK:
        return df.repartition(min(num_partitions, bypass_threshold), *keys)
    prepartitioned_df = df.withColumn("_lot", F.hash(*keys)).repartition(
        bypass_threshold, "_lot"
    )
    return prepartitioned_df.drop("_lot").repartition(num_partitions, *keys)
