"""Join keys for matching results to their input rows, and salted per-key aggregates that avoid hot-key skew."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doselens.session import get_parallelism

AggregateSpec = tuple[Callable[[str], Column], str]


def row_key() -> Column:
    """Return a non-null composite key that distinguishes document rows with the same id but different texts."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def with_salted_aggregates(
    df: DataFrame, key: str, salt_col: str, **aggs: AggregateSpec
) -> DataFrame:
    """Add per-key min, max or sum columns, such as ``first=(F.min, "doc_id")``.

    Rows are salted by ``salt_col``, so the final aggregation of a key sees only one partial aggregate per salt.
    ``df`` is read twice.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_col), get_parallelism(df.sparkSession))
    )
    partials = salted.groupBy(key, "_salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    totals = partials.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggs.items()
        }
    )
    return salted.join(totals, [key, "_salt"]).drop("_salt")
