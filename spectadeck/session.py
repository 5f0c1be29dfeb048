"""SparkSession configuration and concurrent execution of steps on a shared session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Adaptive query execution chooses broadcast joins from runtime statistics, and splits
    # skewed join partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics for timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load or micro-batch runs more distinct stages than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    spark_conf = {
        "spark.app.name": "spectadeck",
        **RECOMMENDED_SETTINGS,
        **(settings or {}),
    }
    return SparkSession.builder.config(map=spark_conf).getOrCreate()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], object]]
) -> None:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    Wait for all steps to finish, then raise the first exception in submission order, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()
