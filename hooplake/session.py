"""Spark session setup, size limits and checkpointing helpers."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_TASK_ROWS = "spark.hooplake.maxTaskRows"
MAX_BROADCAST_ROWS = "spark.hooplake.maxBroadcastRows"
SHUFFLE_TASK_ROWS = "spark.hooplake.shuffleTaskRows"

_MAX_SHUFFLE_TASKS = 100_000
_SORTED_SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Omit `master` to inherit it from spark-submit."""
    builder = SparkSession.builder.appName("hooplake").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_partitioned_reads(spark)
    return spark


def configure_partitioned_reads(spark: SparkSession) -> None:
    """Tune reads for tables with many unevenly sized partitions, without overriding user settings."""
    defaults = {
        # By default Spark launches one listing task per directory, and the task overhead exceeds the listing cost.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(
            spark.sparkContext.defaultParallelism, 8
        ),
        # The default 4 MB open cost overweights small files, so a busy date's large files get packed into one task.
        "spark.sql.files.openCostInBytes": 2**17,
    }
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group per task. Larger groups are split."""
    return int(spark.conf.get(MAX_TASK_ROWS, "500000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a narrow lookup table. Larger lookups are shuffled."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "1000000"))


def shuffle_task_rows(spark: SparkSession) -> int:
    """Return the target number of rows per task for large shuffles."""
    return int(spark.conf.get(SHUFFLE_TASK_ROWS, "250000"))


def shuffle_tasks(spark: SparkSession, row_count: int) -> int:
    """Return the number of shuffle tasks for `row_count` rows, scaling task count rather than task size."""
    num_tasks = math.ceil(row_count / shuffle_task_rows(spark))
    return min(max(num_tasks, 1), _MAX_SHUFFLE_TASKS)


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap input split and Parquet row group sizes so that each task can sort in memory.

    Events take about 15 times their on-disk size in memory, so Spark's default of 128 MB would spill to disk.
    Shuffle data is also compressed, so the same cap applies to shuffle partitions.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: str(min(parse_bytes(spark.conf.get(name)), _SORTED_SPLIT_BYTES))
        for name in _SPLIT_SETTINGS
    }
    return scoped_settings(
        spark, settings | {"parquet.block.size": str(_SORTED_SPLIT_BYTES)}
    )


def shared_folder(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory, `spark.checkpoint.dir`, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hooplake-")
    if not current_dir or urlparse(checkpoint_dir).path.strip("./") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, so the result can be reused even after executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_metric(
    df: DataFrame, metric: Column
) -> tuple[DataFrame, Callable[[], Any]]:
    """Return `df` with an observed aggregate, and a function that gets its value after the write with no extra scan.

    The value is None if Spark found the input empty and pruned it from the plan.
    """
    observation = Observation()

    def get_metric() -> Any:
        return observation.get["measure"] if observation._jo.getRow().length() else None

    return df.observe(observation, metric.alias("measure")), get_metric
