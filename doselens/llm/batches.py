"""Stream text through Python functions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A kernel's working memory is a few dozen times the batch size.
BATCH_BYTES = 2 << 20

TextKernel = Callable[[list[bytes]], Mapping[str, object]]


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each holds about ``target_bytes`` of ``column``."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch[column]).to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // target_bytes))
            + 1
        )
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    kernel: TextKernel,
    output_ddl: str,
) -> DataFrame:
    """Apply a kernel to each row's text without a shuffle, returning ``keep_cols`` and the ``output_ddl`` fields."""
    schema = StructType(
        [*(df.schema[name] for name in keep_cols), *StructType.fromDDL(output_ddl)]
    ).toNullable()
    kernel_schema = to_arrow_schema(StructType.fromDDL(output_ddl))
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text"):
            output = pa.RecordBatch.from_pydict(
                dict(kernel(batch["text"].to_pylist())), kernel_schema
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.select(aliases).columns, *output.columns], schema.names
            )

    return (
        df.select(*map(named, keep_cols), to_utf8_bytes(text_col))
        .toDF(*aliases, "text")
        .mapInArrow(apply_kernel, schema)
    )


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are not parsed as nested fields."""
    return F.col("`" + name.replace("`", "``") + "`")
