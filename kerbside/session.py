"""Spark session configuration and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# For narrow rows, this limit keeps the broadcast hash table within tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

RUNTIME_DEFAULTS = {
    # INT96 timestamps have no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON allows duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Batches are cached only during sink writes, too briefly to benefit from compression.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keep one writer open per date partition to avoid sorting by date, which spills several times
    # the output size. A task only sorts its remaining rows once it reaches this many dates.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Streaming state grows with the number of entities and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults; if `master` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("kerbside")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults without overriding explicitly configured settings."""
    for name, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def using_settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings; streams started in the block keep the overrides."""
    original_settings = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session, whose executors share one disk, may do without the setting.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="kerbside-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession) -> str:
    """Return a unique directory path for one run's tables and streaming checkpoints."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(
    rows: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and evaluate `aggregate` over them in the same job.

    Stage retries can cause the aggregate to double-count rows, but never to miss them.
    """
    observation = Observation()
    checkpointed_df = materialize(rows.observe(observation, aggregate.alias("value")))
    return checkpointed_df, observation.get["value"]


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition`, or all rows if it is omitted.

    The count is an upper bound because stages may be retried; a count of zero is exact.
    """
    return materialize_with_metric(
        rows, F.count("*") if condition is None else F.count_if(condition)
    )


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame and broadcast it if its row count is at most `max_rows`.

    Broadcasting avoids shuffling the large history side of a join. Above the limit, a sort-merge
    join shuffles both sides, and adaptive query execution splits skewed partitions.
    """
    rows, count = materialize_with_count(rows)
    return F.broadcast(rows) if count <= max_rows else rows.hint("merge")


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Temporarily cache `rows` for multiple sinks. Blocks lost with an executor are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition `rows` to distribute expensive per-row work across all cores.

    Streaming inputs and inputs that already have enough partitions are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or 2 * rows.rdd.getNumPartitions() > parallelism:
        return rows
    return rows.repartition(parallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, wait for all and return results in order."""
    actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]


def portable(function: T) -> T:
    """Register the function's module for pickling by value, so executors don't need the library."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
