"""Write bulk data as compact Parquet without first sorting by the partition columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Parquet v2 delta-encodes IDs and timestamps. Each open file buffers one page.
_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.page.size": "262144",
}

# These can only be set in the session config, not as writer options.
_SETTINGS = {
    # A task writes to this many partition directories concurrently before falling back to a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "40",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_lock = Lock()
_active_writes: Counter[SparkSession] = Counter()
_added_settings: dict[SparkSession, list[str]] = {}


def write_compact(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> None:
    """Write `df` as Parquet to a new `folder`, partitioned by the `partition_by` columns."""
    with _writer_settings(df.sparkSession):
        df.write.options(**_OPTIONS).parquet(
            folder, partitionBy=list(partition_by) or None
        )


@contextmanager
def _writer_settings(spark: SparkSession) -> Iterator[None]:
    """Set any missing writer configs, and unset them when the session's last active write ends."""
    with _lock:
        if not _active_writes[spark]:
            _added_settings[spark] = [
                key for key in _SETTINGS if not spark.conf.get(key, None)
            ]
            for key in _added_settings[spark]:
                spark.conf.set(key, _SETTINGS[key])
        _active_writes[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writes[spark] -= 1
            if not _active_writes[spark]:
                del _active_writes[spark]
                for key in _added_settings.pop(spark):
                    spark.conf.unset(key)
