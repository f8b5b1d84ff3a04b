"""Spark session configuration and helpers for running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

CONCURRENT_JOBS = 8
# Groups with at most this many rows are not worth splitting across tasks.
MIN_SPLIT_ROWS_SETTING = "spark.quayside.minSplitRows"
DEFAULT_MIN_SPLIT_ROWS = 50_000

# Late rows are never dropped, so streaming state outgrows memory. Use RocksDB and checkpoint only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These settings affect performance only, not results.
SETTINGS = {
    # Choose broadcast joins from runtime statistics, and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Even a small report has one file per month; avoid coalescing to a single task that writes them sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Streams and loops repeat the same plans, so cache the generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Reports are partitioned by month. Listing ten years of partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    **STATE_STORE_SETTINGS,
    # Compress checkpoints, and let Spark clean up unreferenced ones.
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    name: str = "quayside",
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started inside the context keep the overrides."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, which bounds the useful number of splits for a skewed group."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_split_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(DEFAULT_MIN_SPLIT_ROWS)))


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle.

    Actions inherit the caller's job group and tags. All of them finish before any error is raised.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    spark = SparkSession.active()
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
