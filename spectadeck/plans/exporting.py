"""Export warehouse tables to a stage as delimited files that another warehouse can load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id, when

from spectadeck.operators.integrity import FAULT, filter_accepted, filter_rejected
from spectadeck.schema import Table
from spectadeck.session import run_concurrently
from spectadeck.sources.csv_records import format_records
from spectadeck.sources.stage import Export, Stage
from spectadeck.sources.warehouse import Warehouse

# The lower 33 bits of `monotonically_increasing_id` hold the row index within a task's partition.
_ROWS_PER_TASK = 1 << 33


def get_export_rejects_table(table: Table) -> Table:
    """Return the table for rows of `table` that the latest export could not serialize."""
    return Table(f"{table.name}_not_exported", {**table.columns, FAULT: "string"})


def export_tables(warehouse: Warehouse, stage: Stage) -> None:
    """Write the table for each of the stage's exports, using that export's CSV dialect.

    Each task writes one file to a new directory named after the export's prefix. Existing files
    are never overwritten.
    """
    run_concurrently(
        stage.spark,
        (partial(_export_table, warehouse, stage, e) for e in stage.exports),
    )


def _export_table(warehouse: Warehouse, stage: Stage, export: Export) -> None:
    records = format_records(warehouse.read(export.table), export.table, export.dialect)
    warehouse.replace(get_export_rejects_table(export.table), filter_rejected(records))
    writer = _with_headers(filter_accepted(records).select("line_text"), export).write
    writer.option("maxRecordsPerFile", 0).text(
        str(stage.location / export.folder / export.prefix),
        export.compression,
        export.line_end,
    )


def _with_headers(lines: DataFrame, export: Export) -> DataFrame:
    """Prepend the header to each partition's first line. Empty input yields only the header."""
    header = [
        lit(export.dialect.delimiter.join(export.table.columns))
    ] * export.header_lines
    if header and lines.isEmpty():
        lines = lines.sparkSession.sql("SELECT string(NULL) AS line_text")
    is_first_row = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    line_with_header = concat_ws(export.line_end, *header, "line_text")
    return lines.select(
        when(is_first_row, line_with_header).otherwise(col("line_text"))
    )
