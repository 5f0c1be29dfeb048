"""Named queries that run the audits on a dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spectadeck.audits import cards, constraints, events, stage, tables
from spectadeck.operators.rounds import prediction_rounds
from spectadeck.plans.deliveries import apply_changes, find_changed_events
from spectadeck.schema import (
    BASE_TABLES,
    CARDS,
    EVENTS,
    GAME_SEASONS,
    GAMES,
    HANDS,
    INCOMING_EVENTS,
    INCOMING_HANDS,
)
from spectadeck.sources.dataset import (
    read_events,
    read_table,
    read_tables,
    restored_stage,
)
from spectadeck.sources.line_archive import ARCHIVES
from spectadeck.sources.scratch import saved


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed lines and type mismatches in the staged files."""
    lines = {
        folder: read_table(spark, data_dir, archive)
        for folder, archive in ARCHIVES.items()
    }
    return constraints.type_errors(lines)


def inspect_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each staged file's size, line count, type errors and any file it duplicates."""
    with restored_stage(spark, data_dir) as restored:
        return stage.inspect_stage(restored).files


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming rows that violate a NOT NULL constraint."""
    incoming_tables = read_tables(spark, data_dir, INCOMING_EVENTS, INCOMING_HANDS)
    return constraints.find_not_null_violations(*incoming_tables)


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming string values that exceed their column's maximum length."""
    return constraints.find_max_length_violations(
        read_table(spark, data_dir, INCOMING_EVENTS)
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming event ids that are null, duplicated or already stored."""
    return constraints.find_event_key_violations(
        *read_tables(spark, data_dir, INCOMING_EVENTS, EVENTS)
    )


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming hand keys that are incomplete, duplicated or already stored."""
    return constraints.find_hand_key_violations(
        *read_tables(spark, data_dir, INCOMING_HANDS, HANDS)
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown games, cards and events referenced by seasons and hand rows."""
    return constraints.find_foreign_key_violations(partial(read_table, spark, data_dir))


def check_composite_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find season and game pairs that are referenced but do not exist."""
    return constraints.find_unknown_seasons(partial(read_table, spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and maximum string length per base table column."""
    return tables.profile_tables(
        {table.name: read_table(spark, data_dir, table) for table in BASE_TABLES}
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five recorded events."""
    return tables.preview(read_events(spark, data_dir), EVENTS.key)


def staging_copy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rounds that differ between a pre-delivery snapshot and the merged result."""
    table_reader = partial(read_table, spark, data_dir)
    stored = table_reader(EVENTS)
    merged = apply_changes(
        stored, saved(find_changed_events(table_reader(INCOMING_EVENTS), table_reader))
    )
    return tables.detect_drift(
        prediction_rounds(stored), prediction_rounds(merged), ["end_event_id"]
    )


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that were recorded out of event-time order."""
    return events.find_late_events(read_events(spark, data_dir))


def resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that clients resent under a new id."""
    return events.find_resent_events(read_events(spark, data_dir))


def hand_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the deals' card lists and the hands table."""
    return cards.reconcile_hands(*read_tables(spark, data_dir, EVENTS, HANDS))


def unknown_card_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards referenced by events but missing from the catalogue."""
    return cards.find_unknown_card_references(
        *read_tables(spark, data_dir, EVENTS, CARDS)
    )


def selections_outside_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find selections of a card that was not in the viewer's hand."""
    return cards.find_selections_outside_hand(
        *read_tables(spark, data_dir, EVENTS, HANDS)
    )


def card_catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stale names and count deals and misdeals for each card."""
    inputs = read_tables(spark, data_dir, CARDS, GAMES, GAME_SEASONS, EVENTS, HANDS)
    return cards.audit_card_catalogue(*inputs)
