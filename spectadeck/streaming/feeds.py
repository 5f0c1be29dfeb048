"""Typed streaming sources that read a Parquet landing directory or replay a table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spectadeck.schema import Table
from spectadeck.sources.parquet import write_compact
from spectadeck.sources.paths import escape_wildcards
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import UNLIMITED_FILE_AGE


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, oldest file first."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", UNLIMITED_FILE_AGE)
        .parquet(escape_wildcards(folder))
    )


def replay_as_stream(
    df: DataFrame,
    table: Table,
    sort_cols: Sequence[str],
    scratch: ScratchDir,
    num_batches: int = 3,
) -> DataFrame:
    """Replay `df` in roughly equal micro-batches ordered by `sort_cols`, for backfills or testing.

    Each batch has enough files to be written and read in parallel.
    """
    spark = df.sparkSession
    files_per_batch = math.ceil(spark.sparkContext.defaultParallelism / num_batches)
    folder = scratch / table.name
    write_compact(
        df.repartitionByRange(num_batches * files_per_batch, *sort_cols), str(folder)
    )
    # File names follow range partition order, but the file source orders by modification time.
    for index, file_name in enumerate(folder.names(), start=1):
        (folder / file_name).set_modified(index * 1000)
    return read_file_stream(spark, table, str(folder), files_per_batch)
