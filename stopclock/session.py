"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
DEFAULT_SPARK_CONF = {
    # The logs compress to a few bytes per row, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "128k",
    # For the same reason, estimates based on file size alone would make Spark broadcast millions of rows.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by date or feed. Listing a few dozen partitions is faster on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
}


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the library's tuning defaults without overriding existing session settings."""
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    added_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in added_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def scan_parallelism(
    spark: SparkSession, min_tasks: int
) -> AbstractContextManager[None]:
    """Temporarily split each scan into roughly `min_tasks` or more tasks, as far as its row groups allow.

    Spark splits scans by bytes, and a default-sized split of compressed rows is too large to sort in memory.
    """
    exceeds_default = min_tasks > spark.sparkContext.defaultParallelism
    return default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": str(min_tasks)} if exceeds_default else {},
    )


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or from spark-submit."""
    defaults = {
        "spark.app.name": "stopclock",
        # Recording a Python call site for every column expression slows down building large plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One refresh compiles more classes than the default codegen cache holds, and streams reuse them every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    return apply_default_conf(
        SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent actions concurrently to improve executor utilization.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
