"""Utilities for running NumPy code on bounded-size Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spectadeck.llm.arrays import lengths_to_offsets
from spectadeck.sources.scratch import ScratchDir

Columns = Mapping[str, Any]

# Text bytes per batch. Intermediate arrays are many times larger and should fit in the CPU cache.
MAX_BATCH_BYTES = 1 << 19
MAX_BATCH_ROWS = 1 << 16

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a `func` that yields mappings of column names to arrays or lists."""
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def process_partition(batches: Iterator[pa.RecordBatch]):
        _raise_malloc_thresholds()
        return map(to_batch, func(batches))

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to bounded-size batches of a DataFrame with a `text` column."""
    return map_partitions(df, lambda batches: map(func, split_batches(batches)), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each group. The caller is responsible for bounding the group size."""
    to_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        _raise_malloc_thresholds()
        return pa.Table.from_batches([to_batch(func(group))])

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = MAX_BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches to at most `size` bytes of `column`. An oversized row gets its own batch."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + size, "right") - 1 - start
            )
            num_rows = min(max(rows_within_limit, 1), MAX_BATCH_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Yield rows as dictionaries, converting one at a time since each may hold a large block."""
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def estimate_task_count(spark: SparkSession, total_size: int, task_size: int) -> int:
    """Estimate how many tasks of `task_size` to run, shrinking them up to 16x to use all cores."""
    min_tasks = min(spark.sparkContext.defaultParallelism, 16 * total_size // task_size)
    return max(-(-total_size // task_size), min_tasks, 1)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    _distribute_library(spark)
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.record_batch(
        [_to_arrow_array(columns[f.name], f.type) for f in fields], fields
    )


def _to_arrow_array(values: Any, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


@cache
def _raise_malloc_thresholds() -> None:
    """Stop glibc from releasing each temporary array to the OS, which causes repeated page faults.

    Freeing one large block raises the dynamic malloc thresholds to its size, up to a 32 MB limit.
    """
    np.empty(31 << 20, np.uint8)


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_path = ScratchDir(spark) / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    archive_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(str(archive_path))
    _contexts_with_library.add(spark.sparkContext)
