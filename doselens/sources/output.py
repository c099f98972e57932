"""Versioned job output. All tables written by one job run are committed atomically."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from doselens.operators.frames import CONCURRENT_JOBS, fits_one_task
from doselens.operators.ordering import Order
from doselens.session import new_scratch_path, get_parallelism
from doselens.sources.versions import VersionedFolder

# Preserve whitespace so text round-trips unchanged: Spark's CSV writer trims fields by default.
TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class JobOutput:
    """Writes named tables to one output directory. Writes run concurrently in the background.

    ``by`` lists the partition columns and ``order`` sets the sort order within each partition. A large
    partition is split into several part files whose names follow that order. Sorted writes size and
    sample their input first, so it should be a plain scan or a staged DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        pool: ThreadPoolExecutor,
        ascii_only: bool,
    ):
        self.folder = folder
        self._spark = spark
        self._pool = pool
        self._ascii_only = ascii_only
        self._pending: list[Future] = []

    def path(self, name: str) -> str:
        """Return the output path of the named table."""
        return f"{self.folder}/{name}"

    def parquet(
        self, name: str, df: DataFrame, by: Sequence[str] = (), order: Order = ()
    ) -> None:
        """Write a Parquet table."""
        self.submit(lambda: self._writer(df, by, order).parquet(self.path(name)))

    def tsv(
        self, name: str, df: DataFrame, by: Sequence[str] = (), order: Order = ()
    ) -> None:
        """Write tab-separated text with a header."""
        self.submit(
            lambda: self._writer(df, by, order).csv(self.path(name), **TSV_OPTIONS)
        )

    def text(
        self,
        name: str,
        df: DataFrame,
        column: str,
        by: Sequence[str] = (),
        order: Order = (),
    ) -> None:
        """Write one column as plain text, one line per row."""
        self.submit(
            lambda: self._writer(df, by, order, only=column).text(self.path(name))
        )

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table synchronously and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name))
        return self._spark.read.schema(df.schema).parquet(self.path(name))

    def submit(self, write_fn: Callable[[], object]) -> None:
        """Submit a callable that writes to this output to the thread pool."""
        self._pending.append(
            self._pool.submit(inheritable_thread_target(self._spark)(write_fn))
        )

    def wait(self) -> None:
        """Block until all writes are done, and raise the first failure."""
        while self._pending:
            self._pending.pop(0).result()

    def _writer(
        self, df: DataFrame, by: Sequence[str], order: Order, only: str | None = None
    ) -> DataFrameWriter:
        """Build a partitioned DataFrameWriter.

        If paths must be ASCII, a partition column with non-ASCII values stays in the data files, and a
        URL-encoded ``NAME_encoded`` column is used for partitioning instead.
        """
        non_ascii_columns = [
            name
            for name in by
            if self._ascii_only
            and not df.filter(F.col(name).rlike(r"\P{ASCII}")).isEmpty()
        ]
        partition_columns = [
            f"{name}_encoded" if name in non_ascii_columns else name for name in by
        ]
        data_columns = (
            [only]
            if only
            else [*(name for name in df.columns if name not in by), *non_ascii_columns]
        )
        encoded = df.withColumns(
            {f"{name}_encoded": F.url_encode(name) for name in non_ascii_columns}
        )
        return (
            _partition_for_write(encoded, partition_columns, order)
            .select(*data_columns, *partition_columns)
            .write.partitionBy(*partition_columns)
        )


def get_job_root(spark: SparkSession, output: str | None, job: str) -> str:
    """Return the job's directory under ``output``, or under a new scratch path if ``output`` is not set."""
    return f"{output or new_scratch_path(spark)}/{job}"


@contextmanager
def job_output(
    spark: SparkSession, output: str | None, job: str
) -> Iterator[JobOutput]:
    """Open the job's next output version; it is committed once every write has succeeded."""
    versions = VersionedFolder(spark, get_job_root(spark, output, job))
    with versions.new_version() as version_dir, ThreadPoolExecutor(
        CONCURRENT_JOBS
    ) as pool:
        writer = JobOutput(spark, version_dir, pool, versions.is_ascii_only())
        yield writer
        writer.wait()


def get_latest_output(spark: SparkSession, output: str, job: str) -> str:
    """Return the directory of the job's latest committed output version."""
    return VersionedFolder(spark, get_job_root(spark, output, job)).latest()


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table written by ``JobOutput.tsv``. ``schema`` must include the partition columns."""
    df = spark.read.csv(path, schema=schema, multiLine=True, **TSV_OPTIONS)
    return df.drop(*(f"{name}_encoded" for name in df.columns))


def _partition_for_write(df: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Repartition and sort a DataFrame for writing.

    For sorted, partitioned output, a small table is hash-partitioned so one task writes each output partition.
    A large table is range-partitioned so a skewed partition is spread across many tasks.
    """
    if not by:
        return df.orderBy(*order) if order else df
    if not order:
        return df.hint("rebalance", *by)
    if fits_one_task(df):
        repartitioned = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *by
        )
    else:
        repartitioned = df.repartitionByRange(
            get_parallelism(df.sparkSession), *by, *order
        )
    return repartitioned.sortWithinPartitions(*by, *order)
