"""Pre-load constraint checks for staged files and incoming deliveries."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spectadeck.operators.integrity import (
    find_key_violations,
    find_length_violations,
    find_nulls,
    find_orphans,
)
from spectadeck.operators.joins import union_all
from spectadeck.schema import (
    CARDS,
    EVENTS,
    GAME_SEASONS,
    GAMES,
    HANDS,
    INCOMING_EVENTS,
    INCOMING_HANDS,
    SEASON_KEY,
    Table,
)
from spectadeck.sources.csv_records import find_type_errors
from spectadeck.sources.stage import STANDARD_EXPORTS, Export

TableReader = Callable[[Table], DataFrame]


def type_errors(
    lines_by_folder: Mapping[str, DataFrame],
    exports: Sequence[Export] = STANDARD_EXPORTS,
) -> DataFrame:
    """Find malformed lines and type mismatches in the numbered lines of each stage folder."""

    def find_export_errors(export: Export) -> DataFrame:
        is_record = export.covers_path() & (col("line_no") > export.header_lines)
        records = lines_by_folder[export.folder].where(is_record)
        return find_type_errors(records, export.table, export.dialect).select(
            lit(export.table.name).alias("target_table"),
            "file_path",
            "line_no",
            "column_name",
            "raw_value",
        )

    return union_all(map(find_export_errors, exports))


def find_not_null_violations(
    incoming_events: DataFrame, incoming_hands: DataFrame
) -> DataFrame:
    """Return one row per incoming row and null required column. Replayed events count once."""
    event_violations = find_nulls(incoming_events, EVENTS.not_null).select(
        lit(INCOMING_EVENTS.name).alias("table_name"),
        "column_name",
        "receipt_id",
        "received_at",
        "event_id",
    )
    hand_violations = find_nulls(incoming_hands, HANDS.not_null).select(
        lit(INCOMING_HANDS.name).alias("table_name"),
        "column_name",
        "received_at",
        "event_id",
    )
    return union_all([event_violations.distinct(), hand_violations])


def find_max_length_violations(incoming_events: DataFrame) -> DataFrame:
    """Return one row per receipt and string value that exceeds its column's maximum length."""
    violations = find_length_violations(incoming_events, EVENTS.max_lengths)
    return violations.select(
        "receipt_id", "column_name", "event_id", "actual_length", "max_length"
    ).distinct()


def find_event_key_violations(
    incoming_events: DataFrame, stored_events: DataFrame
) -> DataFrame:
    """Find incoming event ids that are null, duplicated or already stored.

    `versions` distinguishes exact duplicates (1) from conflicting receipts (more than 1).
    """
    versions = incoming_events.distinct().groupBy(*EVENTS.columns).count()
    violations = find_key_violations(
        versions,
        stored_events,
        EVENTS.key,
        count("*").alias("versions"),
        weight="count",
    )
    return violations.select(
        "event_id", col("row_count").alias("receipts"), "versions", "already_stored"
    )


def find_hand_key_violations(
    incoming_hands: DataFrame, stored_hands: DataFrame
) -> DataFrame:
    """Find incoming hand keys that are incomplete, duplicated or already stored."""
    return find_key_violations(incoming_hands, stored_hands, HANDS.key)


def find_foreign_key_violations(read_table: TableReader) -> DataFrame:
    """Find orphaned ids for each single-column foreign key in stored and incoming tables.

    An incoming hand may reference an event in the same delivery.
    """
    incoming_event_ids = read_table(INCOMING_EVENTS).select("event_id").distinct()
    all_event_ids = read_table(EVENTS).select("event_id").union(incoming_event_ids)
    foreign_keys = [
        (GAME_SEASONS, "game_id", read_table(GAMES)),
        (HANDS, "card_id", read_table(CARDS)),
        (HANDS, "event_id", read_table(EVENTS)),
        (INCOMING_HANDS, "card_id", read_table(CARDS)),
        (INCOMING_HANDS, "event_id", all_event_ids),
    ]
    return union_all(
        find_orphans(read_table(child_table), parent_df, [column]).selectExpr(
            f"'{child_table.name}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS missing_id",
            "row_count",
        )
        for child_table, column, parent_df in foreign_keys
    )


def find_unknown_seasons(read_table: TableReader) -> DataFrame:
    """Find nonexistent season and game pairs referenced by cards, events and receipts."""
    seasons = read_table(GAME_SEASONS)
    receipts = read_table(INCOMING_EVENTS).select("receipt_id", *SEASON_KEY).distinct()
    child_tables = [
        (CARDS.name, read_table(CARDS), "card_id"),
        (EVENTS.name, read_table(EVENTS), "event_id"),
        (INCOMING_EVENTS.name, receipts, "receipt_id"),
    ]
    return union_all(
        find_orphans(
            df, seasons, SEASON_KEY, F.min(id_column).alias("first_id")
        ).select(lit(name).alias("table_name"), *SEASON_KEY, "row_count", "first_id")
        for name, df, id_column in child_tables
    )
