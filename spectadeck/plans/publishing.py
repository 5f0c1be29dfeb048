"""Publish datasets derived from the event log as tables, table snapshots or views."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame

from spectadeck.operators.joins import diff_rows
from spectadeck.operators.key_sets import KeySet
from spectadeck.operators.rounds import prediction_rounds
from spectadeck.operators.sessions import viewing_sessions, viewing_sessions_corrected
from spectadeck.plans.deliveries import (
    EVENT_CHANGES,
    get_affected_viewers,
    count_unlogged_changes,
)
from spectadeck.schema import (
    CORRECTED_SESSIONS,
    DEAL,
    EVENT_TIME,
    EVENTS,
    OUTCOMES,
    ROUNDS,
    SESSIONS,
    VIEWER_KEY,
    Table,
)
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.warehouse import Progress, Warehouse

_EVENT_LOG_REVISION_KEY = "revision of the event log"
_CHANGE_LOG_REVISION_KEY = "revision of the change log"
_UNLOGGED_CHANGES_KEY = "unlogged event changes"


@dataclass(frozen=True)
class Model:
    """A derived table whose rows for each viewer key depend only on that key's events.

    `reads` lists the event columns that `build` requires.
    """

    table: Table
    build: Callable[[DataFrame], DataFrame]
    reads: tuple[str, ...]


SESSIONS_MODEL = Model(SESSIONS, viewing_sessions, (*VIEWER_KEY, EVENT_TIME))
CORRECTED_SESSIONS_MODEL = Model(
    CORRECTED_SESSIONS, viewing_sessions_corrected, (*VIEWER_KEY, EVENT_TIME)
)
ROUNDS_MODEL = Model(
    ROUNDS,
    prediction_rounds,
    (
        *VIEWER_KEY,
        EVENT_TIME,
        "event_id",
        "message_type",
        "message_type_id",
        "hand_shuffled_card_ids",
        "match_end_card_ids",
        "selected_card_id",
    ),
)
MODELS = (SESSIONS_MODEL, CORRECTED_SESSIONS_MODEL, ROUNDS_MODEL)

ROUND_DURATIONS_VIEW = "round_durations"

# A view cannot detect skewed keys in advance, so it splits every key's events into ten-minute
# slots. A deal's outcome is the one with the lowest event id, either in its own slot at or after
# the deal, or in any later slot. The candidate from later slots is added to each slot as an extra
# row, so that `plays` is shuffled only once.
_ROUND_DURATIONS_SQL = """
WITH plays AS (
    SELECT user_id, game_id, season_id, event_id, timestamp_utc, message_type,
           floor(unix_seconds(timestamp_utc) / 600) AS slot,
           message_type_id = {deal} AS is_deal
    FROM {events}
    WHERE (message_type_id = {deal} OR message_type_id IN {outcomes})
      AND timestamp_utc IS NOT NULL AND game_id IS NOT NULL AND season_id IS NOT NULL
),
slots AS (
    SELECT user_id, game_id, season_id, slot,
           min(min(if(is_deal, NULL, struct(event_id, timestamp_utc, message_type)))) OVER (
               PARTITION BY user_id, game_id, season_id ORDER BY slot DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS later_outcome
    FROM plays
    GROUP BY user_id, game_id, season_id, slot
),
candidates AS (
    SELECT * FROM plays
    UNION ALL
    SELECT user_id, game_id, season_id, later_outcome.*, slot, false
    FROM slots
    WHERE later_outcome IS NOT NULL
),
settled AS (
    SELECT user_id, game_id, season_id, if(is_deal, event_id, NULL) AS deal_id, timestamp_utc,
           min(if(is_deal, NULL, struct(event_id, timestamp_utc, message_type))) OVER (
               PARTITION BY user_id, game_id, season_id, slot ORDER BY timestamp_utc DESC
           ) AS closing
    FROM (SELECT * FROM candidates DISTRIBUTE BY user_id, game_id, season_id, slot)
)
SELECT user_id, game_id, season_id,
       min(deal_id) AS start_event_id,
       closing.event_id AS end_event_id,
       unix_seconds(closing.timestamp_utc) - unix_seconds(min_by(timestamp_utc, deal_id))
           AS duration_s,
       closing.message_type AS outcome
FROM settled
WHERE deal_id IS NOT NULL AND closing IS NOT NULL
GROUP BY user_id, game_id, season_id, closing
"""


def publish(
    warehouse: Warehouse, model: Model, progress: Progress | None = None
) -> None:
    """Rebuild the model's table from the full event log."""
    progress = {**(progress or {}), **_get_events_progress(warehouse)}
    warehouse.replace(model.table, model.build(warehouse.read(EVENTS)), progress)


def refresh(warehouse: Warehouse, model: Model) -> None:
    """Incrementally recompute rows for viewers whose events have changed since the last build.

    Only partitions with changed rows are rewritten. The table records the event log state it
    reflects, so an interrupted or repeated refresh is safe. A full rebuild happens only on the
    first run, or if the events table was overwritten.
    """
    last_progress = warehouse.revision(model.table).progress
    current_progress = _get_events_progress(warehouse)
    if warehouse.have_reached(current_progress, model.table):
        return
    changed_viewers = _get_viewers_changed_since(
        warehouse, last_progress, current_progress
    )
    if changed_viewers is None:
        publish(warehouse, model)
        return
    with ScratchDir(warehouse.spark) as scratch:
        viewer_keys = KeySet.of(scratch.save(changed_viewers))
        events = warehouse.read(EVENTS).select(*model.reads)
        events = scratch.save(viewer_keys.matching(events), compact=True)
        existing_df = viewer_keys.matching(warehouse.read(model.table))
        changes = scratch.save(diff_rows(existing_df, model.build(events)))
        warehouse.apply_differences(model.table, changes, current_progress)


def copy_table(table: Table, source: Warehouse, target: Warehouse) -> None:
    """Physically copy the current snapshot of `table` from `source`, unless `target` has it."""
    partitions = source.revision(table).partitions
    snapshot_marker = {
        f"copy of {sha256(' '.join(partitions).encode()).hexdigest()}": 1
    }
    if not (partitions and target.have_reached(snapshot_marker, table)):
        target.replace(table, source.read(table), snapshot_marker, saved=True)


def publish_round_durations(warehouse: Warehouse) -> None:
    """Publish a view with one row per round, which reflects new events without a rebuild."""
    events_table = warehouse.full_name(EVENTS.name)
    query = _ROUND_DURATIONS_SQL.format(
        events=events_table, deal=DEAL, outcomes=OUTCOMES
    )
    warehouse.publish_view(ROUND_DURATIONS_VIEW, query)


def _get_events_progress(warehouse: Warehouse) -> Progress:
    return {
        _EVENT_LOG_REVISION_KEY: warehouse.revision(EVENTS).number,
        _CHANGE_LOG_REVISION_KEY: warehouse.revision(EVENT_CHANGES).number,
        _UNLOGGED_CHANGES_KEY: count_unlogged_changes(warehouse),
    }


def _get_viewers_changed_since(
    warehouse: Warehouse, last_progress: Progress, current_progress: Progress
) -> DataFrame | None:
    """Return the viewer keys with changed events, or None if all of them may have changed.

    Deliveries record these keys in the change log. After loads and other unlogged writes, the keys
    are read from the changed files.
    """
    if (
        last_progress.get(_UNLOGGED_CHANGES_KEY)
        == current_progress[_UNLOGGED_CHANGES_KEY]
    ):
        return get_affected_viewers(
            warehouse.read(EVENT_CHANGES, after=last_progress[_CHANGE_LOG_REVISION_KEY])
        )
    last_revision = last_progress.get(_EVENT_LOG_REVISION_KEY, 0)
    if warehouse.has_only_grown(EVENTS, last_revision):
        changes = warehouse.read(EVENTS, after=last_revision)
    else:
        changes = warehouse.changes_since(EVENTS, last_revision)
    return None if changes is None else changes.select(*VIEWER_KEY).distinct()
