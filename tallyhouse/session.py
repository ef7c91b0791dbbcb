"""SparkSession configuration for the jobs, and helpers for sharing a session between actions."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so they do not accumulate across iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job loads its own classes, so streams and cached tables can share all compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-session and per-message streaming state outgrows the heap, so keep it in RocksDB.
    # With changelog checkpointing, each micro-batch uploads only its changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallyhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Cluster config and ``overrides`` supersede ``SQL_DEFAULTS``."""
    options = {**STARTUP_OPTIONS, **(overrides or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in options and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def is_untuned_local(spark: SparkSession) -> bool:
    """Return whether a local session still uses the oversized default of 200 shuffle partitions."""
    return is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the effective number of parallel shuffle tasks for this session."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_untuned_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files of DataFrames built in this context as soon as their action ends."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Outcome], items: Iterable[Item]
) -> list[Outcome]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave executors idle.

    Results are returned in the order of ``items``. Threads inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
