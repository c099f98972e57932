"""Blockwise matrix operations on samples, with each block sized to fit in one task."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doselens.operators.expression import vector_length_sql
from doselens.operators.frames import aggregate, collect_catalogue, create_local_df
from doselens.session import get_parallelism, task_cells, task_rows

Kernel = Callable[..., Mapping[str, object] | None]

# Below this size, per-block overhead outweighs the gain from extra parallelism.
_MIN_BLOCK_ROWS = 1500
_TASKS_PER_CORE = 2

# Kernels hold several working copies of a block, all of which must fit in task memory.
_WORKING_COPIES = 16


def apply_kernel(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    output_ddl: str,
    side: DataFrame | None = None,
    partitioned: bool = False,
) -> DataFrame:
    """Apply a kernel to each group and return the keys plus the ``output_ddl`` columns. Callers must bound group sizes.

    The kernel receives the group as an Arrow table, plus the matching group of ``side`` if given. It
    returns a mapping of column names to values, or None for no rows. Groups missing from either input are skipped.
    Inputs are repartitioned by the keys across all cores unless ``partitioned`` is set.
    """
    schema = StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(output_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(key: tuple, *tables: pa.Table) -> pa.Table:
        columns = kernel(*tables) if all(table.num_rows for table in tables) else None
        if not columns:
            return arrow_schema.empty_table()
        num_rows = len(next(iter(columns.values())))
        key_columns = {
            name: pa.repeat(value, num_rows)
            for name, value in zip(keys, key, strict=True)
        }
        return (
            pa.table({**key_columns, **columns})
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    def group_by_keys(input_df: DataFrame):
        partitioned_df = (
            input_df
            if partitioned
            else input_df.repartition(get_parallelism(input_df.sparkSession), *keys)
        )
        return partitioned_df.groupBy(*keys)

    if side is None:
        return group_by_keys(df).applyInArrow(
            lambda key, group: apply_to_group(key, group), schema
        )
    # toDF assigns new column IDs, avoiding ambiguous references when both DataFrames share a source.
    cogrouped = group_by_keys(df).cogroup(group_by_keys(side.toDF(*side.columns)))
    return cogrouped.applyInArrow(
        lambda key, group, side_group: apply_to_group(key, group, side_group), schema
    )


def max_rows_per_block(df: DataFrame, width: int) -> int:
    """Return the maximum number of vectors of the given width that fit in one task."""
    spark = df.sparkSession
    return max(1, min(task_rows(spark), task_cells(spark) // max(width, 1)))


class SampleBlocks:
    """Each group's samples, hash-partitioned into blocks by ``lab_id``.

    The block count is chosen so that each block fits in a task and all cores are used. Groups are
    catalogue entries such as drugs or splits. ``samples_df`` should be checkpointed, since every pass rereads it.
    Blocks leave headroom for a kernel's working copies; set ``full`` to skip this when per-block overhead is high.
    """

    def __init__(self, samples_df: DataFrame, keys: Sequence[str], full: bool = False):
        spark = samples_df.sparkSession
        self.keys = list(keys)
        sizes_df = aggregate(
            samples_df,
            keys,
            "count(*) AS _n",
            f"max({vector_length_sql(samples_df)}) AS _width",
        )
        self.groups = sorted(
            collect_catalogue(sizes_df, "groups of samples"),
            key=lambda group: -group["_n"],
        )
        self.width = max((group["_width"] for group in self.groups), default=0)
        self.capacity = max_rows_per_block(samples_df, self.width)

        total_rows = sum(group["_n"] for group in self.groups)
        target_size = min(
            math.ceil(total_rows / get_parallelism(spark)),
            self.capacity // (1 if full else _WORKING_COPIES),
        )
        block_size = min(self.capacity, max(target_size, _MIN_BLOCK_ROWS))
        block_counts = [math.ceil(group["_n"] / block_size) for group in self.groups]
        self.most_blocks = max(block_counts, default=1)
        offsets = accumulate(block_counts, initial=0)
        layout_rows = (
            (*group, count, offset)
            for group, count, offset in zip(
                self.groups, block_counts, offsets, strict=False
            )
        )
        layout_schema = StructType(
            [*sizes_df.schema, *StructType.fromDDL("_blocks int, _first_block int")]
        )
        self._layout = F.broadcast(create_local_df(spark, layout_rows, layout_schema))
        num_tasks = max(
            _TASKS_PER_CORE * get_parallelism(spark),
            math.ceil(total_rows * self.width / task_cells(spark)),
        )
        self._samples = samples_df
        self._tasks = max(1, min(sum(block_counts), num_tasks))

    def sizes(self) -> DataFrame:
        """Return the sample count ``n`` for each group."""
        return self._layout.selectExpr(*self.keys, "_n AS n")

    def draw(self, size_sql: str, seed: int) -> DataFrame:
        """Sample about ``size_sql`` rows per group, keeping smaller groups whole. The SQL may use the group size ``_n``."""
        sampled_df = self._samples.join(self._layout, self.keys).where(
            f"pmod(xxhash64({seed}L, lab_id), _n) < {size_sql}"
        )
        return sampled_df.select(*self._samples.columns, "_n")

    def map(
        self, kernel: Kernel, output_ddl: str, side: DataFrame | None = None
    ) -> DataFrame:
        """Apply a kernel to each block along with its group's ``side`` rows, which must also fit in one task."""
        blocks_df = self._dealt(self._samples, "int(pmod(xxhash64(lab_id), _blocks))")
        side = (
            None
            if side is None
            else self._dealt(side, "explode(sequence(0, _blocks - 1))")
        )
        return apply_kernel(
            blocks_df,
            ["_task", *self.keys, "block"],
            kernel,
            output_ddl,
            side,
            partitioned=True,
        ).drop("_task")

    def merge(
        self,
        partials_df: DataFrame,
        kernel: Kernel,
        output_ddl: str,
        cells_per_block: int,
    ) -> DataFrame:
        """Tree-reduce partial results of ``cells_per_block`` values each until every group fits in one task."""
        fan_in = max(
            2,
            task_cells(partials_df.sparkSession)
            // max(_WORKING_COPIES * cells_per_block, 1),
        )
        remaining_blocks = self.most_blocks
        while remaining_blocks > fan_in:
            regrouped_df = partials_df.withColumn(
                "block", F.expr(f"block div {fan_in}")
            )
            partials_df = apply_kernel(
                regrouped_df, [*self.keys, "block"], kernel, output_ddl
            )
            remaining_blocks = math.ceil(remaining_blocks / fan_in)
        return partials_df

    def _dealt(self, df: DataFrame, block_sql: str) -> DataFrame:
        """Assign blocks to partitions round-robin, since hash-partitioning so few blocks would cause skew."""
        blocks_df = df.join(self._layout, self.keys).withColumn(
            "block", F.expr(block_sql)
        )
        assigned_df = blocks_df.selectExpr(
            *df.columns, "block", "_first_block + block AS _task"
        )
        return assigned_df.repartitionById(self._tasks, "_task")
