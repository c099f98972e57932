"""SparkSession configuration, the shared scratch directory and per-task size limits."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
TASK_ROWS = "spark.doselens.taskRows"
TASK_CELLS = "spark.doselens.taskCells"

_RUNTIME_DEFAULTS = {
    # Count tables compress to about two bytes per row, so Spark's byte-based defaults would leave cores idle.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep hash aggregation for the sketches of a small gene panel; the sort-based fallback would sort all readings.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Cap Arrow batch size: 10,000 wide vectors make a large batch, and a Python task holds several copies of it.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Size checks use a limit; scanning more partitions up front lets most of them finish in one Spark job.
    "spark.sql.limit.initialNumPartitions": "32",
}

# Use RocksDB because streaming queries keep state for every row they have counted, which outgrows the executor heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STATIC_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode tasks run in the driver JVM, so tune it for throughput.
_LOCAL_DEFAULTS = {
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseTransparentHugePages -XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.buffer.pageSize": "4m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under spark-submit."""
    builder = SparkSession.builder.appName("doselens").config(map=_STATIC_DEFAULTS)
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_DEFAULTS if master.startswith("local") else {}
        )
    return apply_defaults(builder.config(map=dict(settings or {})).getOrCreate())


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults without overriding values already set on the session."""
    defaults = (
        _RUNTIME_DEFAULTS if _is_local(spark) else _RUNTIME_DEFAULTS | CLUSTER_DEFAULTS
    )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or checkpoint_dir
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="doselens-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_dir(spark)}/doselens-{uuid.uuid4().hex}"


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows that may be broadcast or sorted as a single group."""
    return int(spark.conf.get(TASK_ROWS, "250000"))


def task_cells(spark: SparkSession) -> int:
    """Return the maximum number of matrix cells that one task may hold in memory."""
    return int(spark.conf.get(TASK_CELLS, "16000000"))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks for compute-bound stages, whose cost is not driven by data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def max_bypass_merge_partitions(spark: SparkSession) -> int:
    """Return the shuffle bypass-merge threshold or the default parallelism, whichever is larger.

    The threshold is the maximum number of shuffle partitions a task writes without first buffering its rows.
    """
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    return max(bypass_threshold, spark.sparkContext.defaultParallelism)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
