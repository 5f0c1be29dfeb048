"""Reprocess quarantined lines once their missing parent rows have been loaded."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spectadeck.operators.integrity import (
    FAULT,
    filter_accepted,
    mark_invalid_rows,
    mark_key_violations,
    filter_rejected,
)
from spectadeck.operators.joins import build_range_filter
from spectadeck.plans.loading import get_quarantine_table
from spectadeck.plans.lookups import refresh_copies
from spectadeck.schema import GAME_SEASONS, GAMES, SEASON_KEY
from spectadeck.sources.csv_records import parse_records
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import EVENT_FILES, STANDARD_EXPORTS, Export
from spectadeck.sources.warehouse import Warehouse

_LINE_COLUMNS = ("file_path", "line_no", "line_text")
_REPLAY_KEY = "replay"


def register_missing_seasons(
    warehouse: Warehouse, export: Export = EVENT_FILES
) -> None:
    """Insert the missing seasons of known games found in quarantined lines, with null names."""
    orphaned_lines = warehouse.read(get_quarantine_table(export.table)).where(
        col(FAULT) == "unknown_season"
    )
    missing_seasons = (
        _parse_quarantined_lines(orphaned_lines, export)
        .select(*SEASON_KEY, lit(None).alias("name"))
        .distinct()
        .join(warehouse.read(GAMES), "game_id", "left_semi")
        .join(warehouse.read(GAME_SEASONS), list(SEASON_KEY), "left_anti")
    )
    warehouse.append(GAME_SEASONS, missing_seasons)


def replay_quarantine(
    warehouse: Warehouse, exports: Sequence[Export] = STANDARD_EXPORTS
) -> None:
    """Revalidate all quarantined lines, parent tables first, without reading the stage.

    Lines that now pass are appended. The others stay in quarantine with their latest error.
    """
    for export in exports:
        _replay_table(warehouse, export)


def _replay_table(warehouse: Warehouse, export: Export) -> None:
    table = export.table
    quarantine = get_quarantine_table(export.table)
    # Persist validation results first, or a retry would reject the released rows as already stored.
    results_table = replace(quarantine, name=f"{table.name}_replay_verdicts")
    progress = {
        _REPLAY_KEY: warehouse.revision(quarantine).progress.get(_REPLAY_KEY, 0) + 1
    }
    if not warehouse.have_reached(progress, table):
        with ScratchDir(warehouse.spark) as scratch:
            lines = warehouse.read(quarantine).dropDuplicates(list(_LINE_COLUMNS))
            records = scratch.save(
                mark_invalid_rows(
                    _parse_quarantined_lines(lines, export), table, warehouse.read
                )
            )
            existing = warehouse.read(table).where(
                build_range_filter(filter_accepted(records), table.key)
            )
            records = mark_key_violations(
                records, existing, table.key, _LINE_COLUMNS, scratch
            )
            warehouse.replace(results_table, records)
            warehouse.append(table, filter_accepted(records), progress)
    results = warehouse.read(results_table)
    warehouse.upsert(
        quarantine, filter_rejected(results), [results.select(*_LINE_COLUMNS)], progress
    )
    refresh_copies(warehouse, table)


def _parse_quarantined_lines(quarantined: DataFrame, export: Export) -> DataFrame:
    return parse_records(
        quarantined.select(*_LINE_COLUMNS), export.table, export.dialect
    )
