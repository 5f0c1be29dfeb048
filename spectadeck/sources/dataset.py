"""Read datasets, the input to the named queries: directories with one `<table>.parquet` per table.

Datasets are read-only. Queries that write tables use a scratch database, whose files are retained
until the application exits.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession

from spectadeck.schema import EVENTS, Table
from spectadeck.session import run_concurrently
from spectadeck.sources.line_archive import ARCHIVES, ExtractedFiles
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import Export, Stage
from spectadeck.sources.warehouse import Warehouse


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from the dataset using its declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVENTS)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty database in a scratch directory."""
    return Warehouse(
        spark, f"spectadeck_{uuid.uuid4().hex[:12]}", str(ScratchDir(spark))
    )


def create_dataset_warehouse(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse and register the dataset's `tables` so they can be read by name."""
    warehouse = create_scratch_warehouse(spark)
    for table in tables:
        warehouse.attach(table, table_path(data_dir, table))
    return warehouse


def copy_tables(warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Copy the dataset's `tables` into the warehouse, for jobs that modify them."""
    spark = warehouse.spark
    write_table = partial(warehouse.replace, saved=True)
    run_concurrently(
        spark, (partial(write_table, t, read_table(spark, data_dir, t)) for t in tables)
    )


@contextmanager
def restored_stage(
    spark: SparkSession, data_dir: str, *exports: Export
) -> Iterator[Stage]:
    """Extract the archived files for `exports` (all by default) into a temporary stage."""
    with ScratchDir(spark) as scratch:
        stage = Stage(spark, str(scratch / "stage"), escaped_names=True)

        def restore_folder(folder: str) -> None:
            lines_df = read_table(spark, data_dir, ARCHIVES[folder])
            if exports:
                path_filters = (
                    export.covers_path()
                    for export in exports
                    if export.folder == folder
                )
                lines_df = lines_df.where(reduce(or_, path_filters))
            ExtractedFiles(lines_df, scratch / folder).deliver(stage.location / folder)

        folders = {export.folder for export in exports or stage.exports}
        run_concurrently(spark, (partial(restore_folder, folder) for folder in folders))
        yield stage


def stage_in_batches(
    spark: SparkSession, data_dir: str, export: Export, waves: int
) -> Iterator[Stage]:
    """Stage the export's archived files in path order, split into `waves` batches.

    Yields the same stage after each batch is added.
    """
    with ScratchDir(spark) as scratch:
        stage = Stage(spark, str(scratch / "stage"), escaped_names=True)
        lines_df = read_table(spark, data_dir, ARCHIVES[export.folder]).where(
            export.covers_path()
        )
        files = ExtractedFiles(lines_df, scratch / export.folder)
        for batch in files.waves(waves):
            files.deliver(stage.location / export.folder, batch)
            yield stage
