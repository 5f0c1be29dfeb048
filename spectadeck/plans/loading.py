"""Load staged CSV files into typed tables, quarantining lines that violate a constraint."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull

from spectadeck.operators.integrity import FAULT, filter_accepted, mark_key_violations
from spectadeck.operators.joins import build_range_filter
from spectadeck.plans.lookups import refresh_copies, upsert_with_copies
from spectadeck.schema import Table
from spectadeck.session import run_concurrently
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import HEADER, Export, Stage, read_records
from spectadeck.sources.warehouse import Progress, Warehouse, create_empty_df

# Load new files in batches of this size to bound the driver memory used by their paths.
FILES_PER_RUN = 20_000

_LINE_ORDER = ("file_path", "line_no")
_FILE_LOAD_KEY = "file load"
_FILE_COUNT_COLUMNS = {
    "file_path": "string",
    "data_lines": "bigint",
    "loaded_rows": "bigint",
    "rejected_rows": "bigint",
}


def get_quarantine_table(table: Table) -> Table:
    """Return the table for lines rejected from `table`, with their source location and reason."""
    columns = {
        "file_path": "string",
        "line_no": "bigint",
        "line_text": "string",
        FAULT: "string",
    }
    return Table(f"{table.name}_quarantine", columns)


def get_load_history_table(table: Table) -> Table:
    """Return the load history table for `table`, with one row per completed file load."""
    return Table(f"{table.name}_loaded_files", _FILE_COUNT_COLUMNS)


def _get_journal_table(table: Table) -> Table:
    """Return the write-ahead journal table listing the files in the latest `load_new_files` run."""
    return Table(f"{table.name}_load_journal", _FILE_COUNT_COLUMNS)


def load_table(stage: Stage, warehouse: Warehouse, table: Table) -> None:
    """Append all staged files for `table`. Its parent tables must already be loaded.

    Valid lines are deduplicated by key, keeping the first by file path and line number.
    """
    export = stage.export_of(table)
    warehouse.create(table)
    load_lines(stage.lines(export), export, warehouse, table)


def load_lines(
    lines: DataFrame,
    export: Export,
    warehouse: Warehouse,
    target: Table,
    progress: Progress | None = None,
) -> None:
    """Validate staged lines, appending valid records to `target` and quarantining rejected ones.

    In addition to the export's columns, `target` may include `file_path` and `line_no`.
    """
    with checked_records(lines, export, warehouse, warehouse.read(target)) as records:
        _append_records(records, target, warehouse, progress)


def reload_table(
    stage: Stage, warehouse: Warehouse, table: Table, progress: Progress | None = None
) -> None:
    """Overwrite `table` from its staged files, as if running `load_table` on an empty table.

    Readers see the old rows until the reload completes. The load history is replaced too, so that
    `load_new_files` can continue incrementally. A rerun is skipped once the table, its quarantine
    and its load history have all reached `progress`.
    """
    export = stage.export_of(table)
    quarantine = get_quarantine_table(table)
    history = get_load_history_table(table)
    if warehouse.have_reached(progress, table, quarantine, history):
        return
    # This also marks any unfinished run of `load_new_files` as complete.
    progress = {
        **(progress or {}),
        _FILE_LOAD_KEY: _get_last_run(warehouse, _get_journal_table(table)),
    }
    with checked_records(stage.lines(export), export, warehouse) as records:
        writes = [
            partial(
                warehouse.replace, table, filter_accepted(records), progress, saved=True
            ),
            partial(
                warehouse.replace, quarantine, filter_rejected_lines(records), progress
            ),
            partial(warehouse.replace, history, _count_by_file(records), progress),
        ]
        run_concurrently(warehouse.spark, writes)
    refresh_copies(warehouse, table)


def load_new_files(stage: Stage, warehouse: Warehouse, table: Table) -> None:
    """Load the staged files that are not in the load history of `table`, each exactly once.

    An interrupted run is completed first, using the files recorded in its journal.
    """
    export = stage.export_of(table)
    history = get_load_history_table(table)
    journal = _get_journal_table(table)
    warehouse.create(table, history)
    if _get_last_run(warehouse, journal) > _get_last_run(warehouse, history):
        paths = [row.file_path for row in warehouse.read(journal).collect()]
        _load_files(paths, stage, warehouse, export)
    new_files = stage.files(export).join(
        warehouse.read(history), "file_path", "left_anti"
    )
    while paths := [
        row.file_path for row in new_files.orderBy("file_path").take(FILES_PER_RUN)
    ]:
        _load_files(paths, stage, warehouse, export)
        if len(paths) < FILES_PER_RUN:
            break
        new_files = new_files.where(col("file_path") > paths[-1])


def get_load_history(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the line counts and number of loads for each file in the load history."""
    counts = [
        F.max(name).alias(name) for name in _FILE_COUNT_COLUMNS if name != "file_path"
    ]
    history_df = warehouse.read(get_load_history_table(table))
    return history_df.groupBy("file_path").agg(
        *counts, count("*").alias("times_loaded")
    )


@contextmanager
def checked_records(
    lines: DataFrame,
    export: Export,
    warehouse: Warehouse,
    stored: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Parse and validate `lines`, yielding records with any rejection reason in `fault`.

    If `stored` is given, keys are also checked for conflicts with those existing rows.
    """
    table = export.table
    with ScratchDir(warehouse.spark) as scratch:
        records = read_records(lines, export, warehouse.read, scratch)
        existing_df = create_empty_df(warehouse.spark, table)
        if stored is not None:
            existing_df = stored.where(
                build_range_filter(filter_accepted(records), table.key)
            )
        yield mark_key_violations(records, existing_df, table.key, _LINE_ORDER, scratch)


def filter_rejected_lines(records: DataFrame) -> DataFrame:
    return records.where(col(FAULT) != HEADER)


def _load_files(
    file_paths: list[str], stage: Stage, warehouse: Warehouse, export: Export
) -> None:
    table = export.table
    history = get_load_history_table(table)
    journal = _get_journal_table(table)
    progress = {_FILE_LOAD_KEY: _get_last_run(warehouse, history) + 1}
    if not warehouse.revision(table).has_reached(progress):
        lines = stage.lines(export, file_paths)
        with checked_records(
            lines, export, warehouse, warehouse.read(table)
        ) as records:
            warehouse.replace(journal, _count_by_file(records), progress)
            _append_records(records, table, warehouse, progress)
    warehouse.append(history, warehouse.read(journal), progress)


def _get_last_run(warehouse: Warehouse, table: Table) -> int:
    return warehouse.revision(table).progress.get(_FILE_LOAD_KEY, 0)


def _append_records(
    records: DataFrame, table: Table, warehouse: Warehouse, progress: Progress | None
) -> None:
    # Write the table last: once the rows are committed, a retry would reject them as existing keys.
    warehouse.append(
        get_quarantine_table(table), filter_rejected_lines(records), progress
    )
    upsert_with_copies(warehouse, table, filter_accepted(records), progress=progress)


def _count_by_file(records: DataFrame) -> DataFrame:
    counts = records.groupBy("file_path").agg(
        count_if(isnull(FAULT)).alias("loaded_rows"),
        count_if(col(FAULT) != HEADER).alias("rejected_rows"),
    )
    return counts.withColumn("data_lines", expr("loaded_rows + rejected_rows"))
