"""DataFrame utilities for checkpointing, size checks and size-aware joins."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from doselens.session import new_scratch_path, get_shared_dir, task_rows

# Enforced row limit for catalogues: lookup tables (genes, drugs, configured splits) that do not grow with sample count.
CATALOGUE_ROWS = 2_000_000

CONCURRENT_JOBS = 6

_MAX_HOT_KEYS = 10_000


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by the keys and compute SQL aggregates such as ``"avg(auc) AS mean"``."""
    return rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows. Uses Arrow so that reading it does not start a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a Parquet-backed ``stage`` for loops. Tables are deleted on exit, so checkpoint the result inside the block.

    A checkpoint inherits its plan's size estimate, which each iteration's joins multiply until query
    planning stalls on the huge number. Writing to Parquet and reading back resets the estimate.
    """
    scratch_dir = new_scratch_path(spark)
    table_ids = count()

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def exceeds_row_limit(rows: DataFrame, limit: int) -> bool:
    """Return whether there are more than ``limit`` rows. Short-circuits on a scan or a checkpointed DataFrame."""
    return not rows.select().offset(limit).isEmpty()


def fits_one_task(rows: DataFrame) -> bool:
    """Return whether the whole DataFrame fits in one task, in which case key skew is not a concern."""
    return not exceeds_row_limit(rows, task_rows(rows.sparkSession))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Assumes short scalar values; each array element counts as a row."""
    size_exprs = ["1L"]
    for field in rows.schema:
        if isinstance(field.dataType, ArrayType):
            array_sql = (
                f"flatten({field.name})"
                if isinstance(field.dataType.elementType, ArrayType)
                else field.name
            )
            size_exprs.append(f"zeroifnull(array_size({array_sql}))")
    exploded_df = (
        rows.selectExpr(f"explode(sequence(1, {' + '.join(size_exprs)}))")
        if size_exprs[1:]
        else rows
    )
    return F.broadcast(rows) if fits_one_task(exploded_df) else rows


def collect_catalogue(rows: DataFrame, description: str) -> list[Row]:
    """Collect a catalogue to the driver. Raises ValueError if it exceeds ``CATALOGUE_ROWS``."""
    collected_rows = rows.take(CATALOGUE_ROWS + 1)
    if len(collected_rows) > CATALOGUE_ROWS:
        raise ValueError(f"more than {CATALOGUE_ROWS} {description}")
    return collected_rows


def broadcast_catalogue(rows: DataFrame, description: str) -> DataFrame:
    """Materialize a catalogue and add a broadcast hint. Raises ValueError if it exceeds ``CATALOGUE_ROWS``."""
    return F.broadcast(
        create_local_df(
            rows.sparkSession, collect_catalogue(rows, description), rows.schema
        )
    )


def catalogue_to_array(catalogue_df: DataFrame, description: str) -> Column:
    """Return a catalogue as one sorted array of structs. Raises ValueError if it exceeds ``CATALOGUE_ROWS``."""
    if exceeds_row_limit(catalogue_df, CATALOGUE_ROWS):
        raise ValueError(f"more than {CATALOGUE_ROWS} {description}")
    return catalogue_df.agg(
        F.sort_array(F.collect_list(F.struct(*catalogue_df.columns)))
    ).scalar()


def cross_join_catalogue(
    rows: DataFrame, catalogue_df: DataFrame, description: str
) -> DataFrame:
    """Cross join ``rows`` with a small catalogue, such as drugs or splits, without shuffling them."""
    return rows.withColumn(
        "_entries", catalogue_to_array(catalogue_df, description)
    ).selectExpr(*rows.columns, "inline(_entries)")


def join_summary(
    rows: DataFrame, summary_df: DataFrame, keys: Sequence[str], size: str = "n"
) -> DataFrame:
    """Join a per-key summary back to its source rows, handling key skew.

    ``size`` names the summary column with the row count per key. A small summary is broadcast in full. Otherwise
    only the hot keys are broadcast, so each key left in the shuffle join holds just a small share of the rows.
    """
    keys = list(keys)
    summary_df = stage(summary_df)
    if fits_one_task(summary_df):
        return rows.join(F.broadcast(summary_df), keys)
    hot_summary_df = summary_df.orderBy(F.desc(size), *keys).limit(
        min(_MAX_HOT_KEYS, task_rows(rows.sparkSession))
    )
    remaining_df = rows.join(
        F.broadcast(hot_summary_df.select(*keys)), keys, "left_anti"
    )
    return rows.join(F.broadcast(hot_summary_df), keys).unionByName(
        remaining_df.join(summary_df, keys)
    )
