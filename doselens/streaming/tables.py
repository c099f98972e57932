"""Write streaming aggregations to persistent tables, with checkpointing to survive restarts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doselens.sources.output import get_job_root
from doselens.sources.tables import stream_table
from doselens.sources.versions import UpsertTable


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` such as '5 minutes', a job runs in ``availableNow`` mode and exits."""

    interval: str | None = None
    files_per_batch: int | None = 1000


class StreamJob:
    """A job's streaming queries, with their output tables and checkpoints under one directory.

    Rows may arrive arbitrarily late and must still be counted, so no watermark is set and state never
    expires. A micro-batch replayed after a restart upserts the same aggregates, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        name: str,
        trigger_config: Pace,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._pace = trigger_config
        self._root = get_job_root(spark, output, name)
        self._writers: list[DataStreamWriter] = []

    def read(self, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(
            self._spark, self._data_dir, table_name, self._pace.files_per_batch
        )

    def upsert(
        self, name: str, aggregated_df: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Register a sink that upserts the updated rows of a streaming aggregation, and return its table."""
        table = UpsertTable(
            self._spark, f"{self._root}/{name}", keys, aggregated_df.schema
        )
        self._add(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(
                lambda batch_df, _: table.upsert(batch_df)
            ),
        )
        return table

    def append(self, name: str, df: DataFrame) -> None:
        """Register a sink that appends each incoming row to a Parquet table exactly once."""
        self._add(
            name,
            df.writeStream.format("parquet").option("path", f"{self._root}/{name}"),
        )

    def run(self) -> None:
        """Run all queries until they terminate; if one fails, stop the others and raise."""
        active_queries: list[StreamingQuery] = []
        try:
            active_queries.extend(writer.start() for writer in self._writers)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _add(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        self._writers.append(
            writer.option(
                "checkpointLocation", f"{self._root}/progress/{name}"
            ).trigger(**trigger)
        )
