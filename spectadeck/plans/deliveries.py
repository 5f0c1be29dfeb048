"""Apply typed but unvalidated deliveries of events and hands to a populated warehouse.

Every job here is idempotent and can be retried after an interruption. `delivery_id` uniquely
identifies the delivery and prevents a retry from quarantining the same rows twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from spectadeck.operators.integrity import (
    FAULT,
    DUPLICATE_KEY,
    filter_accepted,
    mark_invalid_rows,
    mark_key_violations,
    mark_large_parent_orphans,
    filter_rejected,
    exclude_large_parents,
)
from spectadeck.operators.joins import semi_join
from spectadeck.operators.key_sets import KeySet
from spectadeck.plans.lookups import refresh_copies, upsert_with_copies
from spectadeck.schema import (
    EVENTS,
    HANDS,
    INCOMING_EVENTS,
    INCOMING_HANDS,
    VIEWER_KEY,
    Table,
)
from spectadeck.session import run_concurrently
from spectadeck.sources.scratch import ScratchDir, saved
from spectadeck.sources.warehouse import Progress, Warehouse

APPENDED = "appended"
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

_LOGGED_CHANGES_KEY = "logged changes"

RECEIPT_ORDER = ("received_at", "receipt_id")

REJECTED_RECEIPTS = Table(
    "rejected_receipts", {**INCOMING_EVENTS.columns, FAULT: "string"}
)
REJECTED_HANDS = Table(
    "rejected_hands", {**INCOMING_HANDS.columns, FAULT: "string", "copies": "bigint"}
)

# One row per event inserted or updated by a delivery, with its old and new viewer keys. This is
# a write-ahead log for the events table, so an interruption can never lose a change.
EVENT_CHANGES = Table(
    "event_changes",
    {
        "event_id": "bigint",
        "change_kind": "string",
        "viewers": "array<struct<user_id: bigint, game_id: bigint, season_id: bigint>>",
    },
)


def append_events(
    warehouse: Warehouse, incoming_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Append the earliest valid receipt of each new event, and return every receipt's `verdict`."""
    existing_df = warehouse.read(EVENTS)
    change_cols = {"change_kind": lit(INSERTED), "viewers": array(struct(*VIEWER_KEY))}
    with ScratchDir(warehouse.spark) as scratch:
        receipts = scratch.save(
            mark_invalid_rows(incoming_df.distinct(), EVENTS, warehouse.read)
        )
        receipts = mark_key_violations(
            receipts, existing_df, EVENTS.key, RECEIPT_ORDER, scratch
        )
        new_events = filter_accepted(receipts)
        _write_ahead(
            warehouse,
            new_events.withColumns(change_cols),
            filter_rejected(receipts),
            delivery_id,
        )
        warehouse.append(EVENTS, new_events, _next_logged_progress(warehouse))
        refresh_copies(warehouse, EVENTS)
        verdict = coalesce(FAULT, lit(APPENDED))
        return saved(
            receipts.select("receipt_id", "event_id", verdict.alias("verdict"))
        )


def append_hands(
    warehouse: Warehouse, incoming_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Append and return the hand rows that have a new key and reference an existing card and event.

    Deduplication keeps the earliest row per key, breaking ties on `match_end_card` (true, then
    false, then null). The delivery's events must be appended first.
    """
    previous_revision = warehouse.revision(HANDS).number
    distinct_df = incoming_df.groupBy(*INCOMING_HANDS.columns).agg(
        count("*").alias("copies")
    )
    flag_rank = expr(
        "CASE match_end_card WHEN true THEN 0 WHEN false THEN 1 ELSE 2 END"
    )
    hands = distinct_df.withColumn("flag_rank", flag_rank)
    hands = mark_invalid_rows(hands, exclude_large_parents(HANDS), warehouse.read)
    with ScratchDir(warehouse.spark) as scratch:
        hands = mark_large_parent_orphans(
            scratch.save(hands), HANDS, warehouse.read, scratch
        )
        existing_df = warehouse.read(HANDS)
        order_by = ["received_at", "flag_rank"]
        hands = mark_key_violations(hands, existing_df, HANDS.key, order_by, scratch)
        duplicates = (
            filter_accepted(hands)
            .where("copies > 1")
            .withColumns({FAULT: lit(DUPLICATE_KEY), "copies": expr("copies - 1")})
        )
        warehouse.append(
            REJECTED_HANDS,
            filter_rejected(hands).unionByName(duplicates),
            _idempotency_marker(delivery_id),
        )
        upsert_with_copies(warehouse, HANDS, filter_accepted(hands))
    return warehouse.read(HANDS, after=previous_revision)


def merge_events(
    warehouse: Warehouse, incoming_df: DataFrame, delivery_id: str
) -> DataFrame:
    """Atomically upsert the latest valid receipt of each event.

    Only the parts of the table that contain an updated event are rewritten. Returns the
    `event_id` and `change_kind` of each inserted or updated event.
    """
    change_log_revision = warehouse.revision(EVENT_CHANGES).number
    rejected_df = filter_rejected(
        mark_invalid_rows(incoming_df, EVENTS, warehouse.read)
    ).distinct()
    with ScratchDir(warehouse.spark) as scratch:
        changes = scratch.save(find_changed_events(incoming_df, warehouse.read))
        updated_keys = changes.where(col("change_kind") == UPDATED).select(*EVENTS.key)
        _write_ahead(warehouse, changes, rejected_df, delivery_id)
        upsert_with_copies(
            warehouse, EVENTS, changes, [updated_keys], _next_logged_progress(warehouse)
        )
    return warehouse.read(EVENT_CHANGES, after=change_log_revision).select(
        "event_id", "change_kind"
    )


def get_latest_receipts(receipts: DataFrame) -> DataFrame:
    """Return the latest receipt for each event."""
    latest = max_by(struct(*INCOMING_EVENTS.columns), struct(*RECEIPT_ORDER))
    return receipts.groupBy("event_id").agg(latest.alias("latest")).select("latest.*")


def find_changed_events(
    incoming_df: DataFrame, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return the new version of each event a merge would change, with `EVENT_CHANGES` columns."""
    value_struct = struct(*EVENTS.value_columns)
    # Prefilter the existing events so a small delivery can be joined without shuffling the log.
    existing_df = KeySet.of(incoming_df.select(*EVENTS.key)).narrow(read_table(EVENTS))
    previous_df = semi_join(existing_df, incoming_df, EVENTS.key).select(
        "event_id",
        value_struct.alias("previous"),
        struct(*VIEWER_KEY).alias("old_viewer"),
    )
    return (
        get_latest_receipts(
            filter_accepted(mark_invalid_rows(incoming_df, EVENTS, read_table))
        )
        .join(previous_df, "event_id", "left")
        .where(~value_struct.eqNullSafe(col("previous")))
        .select(
            *EVENTS.columns,
            when(isnull("previous"), INSERTED).otherwise(UPDATED).alias("change_kind"),
            array_compact(array(struct(*VIEWER_KEY), "old_viewer")).alias("viewers"),
        )
    )


def apply_changes(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the event log with the output of `find_changed_events` applied, without writing it."""
    unchanged_df = existing_df.join(changes, "event_id", "left_anti")
    return unchanged_df.unionByName(changes.select(*EVENTS.columns))


def get_affected_viewers(changes: DataFrame) -> DataFrame:
    """Return the distinct viewer keys, both old and new, in the logged changes."""
    return changes.select(inline("viewers")).distinct()


def count_unlogged_changes(warehouse: Warehouse) -> int:
    """Count the revisions of the events table that are not recorded in `EVENT_CHANGES`."""
    revision = warehouse.revision(EVENTS)
    return revision.number - revision.progress.get(_LOGGED_CHANGES_KEY, 0)


def _write_ahead(
    warehouse: Warehouse, changes: DataFrame, rejected_df: DataFrame, delivery_id: str
) -> None:
    """Write the change log and rejected rows, which a retry cannot recompute once events change."""
    writes = [
        partial(warehouse.append, EVENT_CHANGES, changes),
        partial(
            warehouse.append,
            REJECTED_RECEIPTS,
            rejected_df,
            _idempotency_marker(delivery_id),
        ),
    ]
    run_concurrently(warehouse.spark, writes)


def _next_logged_progress(warehouse: Warehouse) -> Progress:
    return {
        _LOGGED_CHANGES_KEY: warehouse.revision(EVENTS).progress.get(
            _LOGGED_CHANGES_KEY, 0
        )
        + 1
    }


def _idempotency_marker(delivery_id: str) -> Progress:
    return {f"delivery {delivery_id}": 1}
