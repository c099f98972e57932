"""Versioned output. Each write adds a new version, so an interrupted job never corrupts a stored result.

A version is a numbered directory that becomes visible only once it contains a commit marker. Nothing
is ever deleted; expiring old versions is left to the storage retention policy. Each root directory
supports one writer at a time.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from doselens.operators.frames import broadcast_if_small, create_local_df

_COMMIT_MARKER = "_COMMITTED"
_VERSION_PATTERN = re.compile(r"v\d{8}")


class VersionedFolder:
    """Manage the versions under a root directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._path(path))

    def is_ascii_only(self) -> bool:
        """Return whether file names are limited to ASCII, as on a local file system under a non-UTF-8 locale."""
        return (
            self._files.getScheme() == "file"
            and self._jvm.System.getProperty("sun.jnu.encoding") != "UTF-8"
        )

    def committed(self) -> Iterator[str]:
        """Yield the paths of committed versions, newest first."""
        for name in reversed(self._names()):
            if self.exists(f"{self.root}/{name}/{_COMMIT_MARKER}"):
                yield f"{self.root}/{name}"

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        for version_dir in self.committed():
            return version_dir
        raise FileNotFoundError(f"no finished output under {self.root}")

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path of a new version and commit it if the block exits without an error."""
        last_version = max((int(name[1:]) for name in self._names()), default=0)
        version_dir = f"{self.root}/v{last_version + 1:08d}"
        yield version_dir
        self._files.create(self._path(f"{version_dir}/{_COMMIT_MARKER}"), False).close()

    def _names(self) -> list[str]:
        if not self.exists(self.root):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(self.root))
        )
        return sorted(filter(_VERSION_PATTERN.fullmatch, names))


class UpsertTable:
    """A merge-on-read table in which the latest write for a key replaces that key's earlier rows.

    Each upsert writes only a delta. Once there are more than ``compact_after`` live versions, the table
    is compacted into a full snapshot, which bounds the number of versions a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        schema: StructType,
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, root)
        self._keys = list(keys)
        self._schema = schema
        self._compact_after = compact_after

    def is_empty(self) -> bool:
        """Return whether the table has no committed versions."""
        return not self._live()

    def upsert(self, df: DataFrame, replaced_keys: DataFrame | None = None) -> None:
        """Upsert the rows of ``df``. ``replaced_keys``, if given, must list their keys plus any keys to delete."""
        with self._folder.new_version() as version_dir:
            self._write(df, version_dir, "rows")
            if replaced_keys is not None:
                self._write(replaced_keys, version_dir, "keys")
        if len(self._live()) > self._compact_after:
            with self._folder.new_version() as version_dir:
                self._write(self.current(), version_dir, "snapshot")

    def current(self) -> DataFrame:
        """Read the current table. The base version, which holds most rows, is only anti-joined with the delta keys."""
        live_versions = self._live()
        if not live_versions:
            return create_local_df(self._spark, [], self._schema)
        *deltas, (base_path, _) = live_versions
        df = self._read([base_path])
        if deltas:
            delta_df, delta_keys_df = (
                self._read(paths) for paths in zip(*deltas, strict=True)
            )
            if len(deltas) > 1:
                latest_versions_df = delta_keys_df.groupBy(*self._keys).agg(
                    F.max("_version").alias("_version")
                )
                delta_df = delta_df.join(
                    latest_versions_df, [*self._keys, "_version"], "left_semi"
                )
            df = df.join(
                broadcast_if_small(delta_keys_df), self._keys, "left_anti"
            ).unionByName(delta_df)
        return df.select(*self._schema.names)

    def _live(self) -> list[tuple[str, str]]:
        """Return the (rows path, keys path) of each version, newest first, back to the latest snapshot."""
        live_versions = []
        for version_dir in self._folder.committed():
            rows_path, keys_path, snapshot_path = (
                f"{version_dir}/{subdir}" for subdir in ("rows", "keys", "snapshot")
            )
            if self._folder.exists(snapshot_path):
                return [*live_versions, (snapshot_path, snapshot_path)]
            live_versions.append(
                (rows_path, keys_path if self._folder.exists(keys_path) else rows_path)
            )
        return live_versions

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self._schema.fields, StructField("_version", IntegerType())]
        )
        return self._spark.read.schema(schema).parquet(*paths)

    @staticmethod
    def _write(df: DataFrame, version_dir: str, subdir: str) -> None:
        version_number = int(version_dir.rpartition("/v")[2])
        df.withColumn("_version", F.lit(version_number)).write.parquet(
            f"{version_dir}/{subdir}"
        )
