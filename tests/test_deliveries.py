"""Tests that deliveries, refreshes and purges are idempotent and recover from interruptions."""

from __future__ import annotations

from dataclasses import replace

import pytest

from spectadeck.operators.rounds import prediction_rounds
from spectadeck.plans.deliveries import (
    REJECTED_HANDS,
    REJECTED_RECEIPTS,
    append_events,
    append_hands,
    merge_events,
)
from spectadeck.plans.lookups import cluster_table, look_up
from spectadeck.plans.publishing import (
    ROUND_DURATIONS_VIEW,
    ROUNDS_MODEL,
    copy_table,
    publish,
    publish_round_durations,
    refresh,
)
from spectadeck.plans.purge import purge_season
from spectadeck.schema import (
    CARDS,
    EVENTS,
    GAME_SEASONS,
    HANDS,
    INCOMING_EVENTS,
    INCOMING_HANDS,
    ROUNDS,
)
from spectadeck.sources.dataset import create_scratch_warehouse
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    make_event,
    make_df,
    stopping_at,
    collect_sorted,
)


def make_receipt(receipt_id: int, row: dict) -> dict:
    return row | {"receipt_id": receipt_id, "received_at": timestamp_at(receipt_id)}


def make_hand(card_id: int, event_id: int, **columns) -> dict:
    return {"card_position": 1, "card_id": card_id, "event_id": event_id} | columns


@pytest.fixture
def filled(spark, warehouse):
    """Seed one round each for viewer 1 (retained season) and viewer 2 (season to be purged)."""
    trial_fields = {"user_id": 2, "season_id": 2}
    tables = [
        (
            GAME_SEASONS,
            [{"season_id": n, "game_id": 1, "name": f"s{n}"} for n in (1, 2)],
        ),
        (CARDS, [{"card_id": n, "season_id": n, "game_id": 1} for n in (1, 2)]),
        (
            EVENTS,
            [
                make_event(1, 0),
                make_event(2, 9, 2),
                make_event(3, 0, **trial_fields),
                make_event(4, 9, 3, **trial_fields),
            ],
        ),
        (HANDS, [make_hand(1, 1), make_hand(2, 1), make_hand(1, 3), make_hand(2, 3)]),
    ]
    for table, rows in tables:
        warehouse.replace(table, make_df(spark, table, rows))
    return warehouse


@pytest.fixture
def delivery(spark):
    """Build a delivery that adds a re-deal for viewer 1 and reassigns their outcome to viewer 5.

    The re-deal arrives twice under one receipt ID and is replayed under another.
    """
    rows = [
        make_receipt(1, make_event(5, 3)),
        make_receipt(1, make_event(5, 3)),
        make_receipt(2, make_event(5, 4)),
        make_receipt(3, make_event(2, 9, 2, user_id=5)),
        make_receipt(4, make_event(1, 0, user_id=None)),
        make_receipt(5, make_event(6, 1, user_id=5)),
    ]
    return make_df(spark, INCOMING_EVENTS, rows)


def test_append_events_is_idempotent(filled, delivery):
    with stopping_at(EVENTS):
        append_events(filled, delivery, "week 1")
    verdicts = append_events(filled, delivery, "week 1")
    append_events(filled, delivery, "week 1")

    assert [verdict for _, _, verdict in collect_sorted(verdicts)] == [
        "appended",
        "repeated_key",
        "already_stored",
        "null_required",
        "appended",
    ]
    assert collect_sorted(filled.read(EVENTS), "event_id") == [
        (n,) for n in range(1, 7)
    ]
    assert collect_sorted(filled.read(REJECTED_RECEIPTS), "receipt_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_append_hands_appends_or_rejects_each_row_once(spark, filled):
    rows = [make_hand(1, 2, match_end_card=True)] * 3 + [
        make_hand(1, 2),
        make_hand(1, 1),
        make_hand(9, 1),
        make_hand(1, 9),
    ]
    incoming = make_df(
        spark, INCOMING_HANDS, [row | {"received_at": timestamp_at(0)} for row in rows]
    )

    assert collect_sorted(append_hands(filled, incoming, "week 1")) == [(1, 1, 2, True)]
    assert collect_sorted(append_hands(filled, incoming, "week 1")) == []
    assert collect_sorted(filled.read(REJECTED_HANDS), "fault", "copies") == [
        ("already_stored", 1),
        ("repeated_key", 1),
        ("repeated_key", 2),
        ("unknown_card", 1),
        ("unknown_event", 1),
    ]


def test_merge_is_atomic_and_idempotent(filled, delivery):
    original = filled.read(EVENTS)
    with stopping_at(EVENTS):
        merge_events(filled, delivery, "week 1")
    assert_same_rows(filled.read(EVENTS), original)

    changes = merge_events(filled, delivery, "week 1")
    merged = filled.read(EVENTS)
    assert collect_sorted(changes) == [(2, "updated"), (5, "inserted"), (6, "inserted")]
    assert collect_sorted(merge_events(filled, delivery, "week 1")) == []
    assert_same_rows(filled.read(EVENTS), merged)
    assert collect_sorted(filled.read(REJECTED_RECEIPTS), "receipt_id") == [(4,)]


def test_refresh_recomputes_only_affected_viewers_even_after_interruption(
    filled, delivery
):
    recomputed_viewers = []

    def build_spy(events):
        recomputed_viewers.append(
            {user_id for (user_id,) in collect_sorted(events, "user_id")}
        )
        return prediction_rounds(events)

    model = replace(ROUNDS_MODEL, build=build_spy)
    publish(filled, model)
    merge_events(filled, delivery, "week 1")
    with stopping_at(ROUNDS):
        refresh(filled, model)
    refresh(filled, model)
    refresh(filled, model)

    assert recomputed_viewers == [{1, 2}, {1, 5}, {1, 5}]
    assert collect_sorted(filled.read(ROUNDS), "user_id", "start_event_id") == [
        (2, 3),
        (5, 6),
    ]


def test_event_correction_rewrites_only_affected_week_partition(spark, filled):
    weekly_events = [
        make_event(10 * n + k, n * 7 * 86400 + k, k) for n in (1, 2, 3) for k in (0, 2)
    ]
    filled.append(EVENTS, make_df(spark, EVENTS, weekly_events))
    publish(filled, ROUNDS_MODEL)
    corrected = make_receipt(1, weekly_events[3] | {"message_type": "card_voided"})
    merge_events(filled, make_df(spark, INCOMING_EVENTS, [corrected]), "correction")
    refresh(filled, ROUNDS_MODEL)

    for table in (EVENTS, ROUNDS):
        (replaced_partition,) = filled.unused_partitions(table)
        assert "week=2025-03-17" in replaced_partition
    assert_same_rows(filled.read(ROUNDS), prediction_rounds(filled.read(EVENTS)))


def test_lookup_is_not_stale_after_interrupted_merge(spark, filled, delivery):
    filled.append(EVENTS, make_df(spark, EVENTS, [make_event(9, 10**7, user_id=9)]))
    lookup = cluster_table(filled, EVENTS, "user_id")
    with stopping_at(lookup.copy):
        merge_events(filled, delivery, "week 1")
    assert collect_sorted(look_up(filled, lookup, "user_id", 1), "event_id") == [
        (1,),
        (5,),
    ]
    assert (
        len(filled.unused_partitions(lookup.copy)) == 3
    ), "two abandoned buckets and one replaced"

    purge_season(filled, "s2")
    assert_same_rows(filled.read(lookup.copy), filled.read(EVENTS))


def test_refresh_picks_up_direct_appends_and_leaves_copy_unchanged(spark, filled):
    staging = create_scratch_warehouse(spark)
    publish(filled, ROUNDS_MODEL)
    copy_table(ROUNDS, filled, staging)
    filled.append(
        EVENTS, make_df(spark, EVENTS, [make_event(7, 20), make_event(8, 21, 2)])
    )
    refresh(filled, ROUNDS_MODEL)

    assert collect_sorted(filled.read(ROUNDS), "start_event_id") == [(1,), (3,), (7,)]
    assert collect_sorted(staging.read(ROUNDS), "start_event_id") == [(1,), (3,)]


def test_published_view_replaces_existing_view_and_reflects_new_events(spark, filled):
    filled.publish_view(ROUND_DURATIONS_VIEW, "SELECT 1 AS outdated")
    publish_round_durations(filled)
    filled.append(
        EVENTS, make_df(spark, EVENTS, [make_event(7, 20), make_event(8, 21, 2)])
    )
    durations = spark.table(filled.full_name(ROUND_DURATIONS_VIEW))
    assert collect_sorted(durations, "start_event_id", "duration_s") == [
        (1, 9),
        (3, 9),
        (7, 1),
    ]


def test_interrupted_purge_leaves_no_orphans_and_can_resume(filled):
    publish(filled, ROUNDS_MODEL)
    with stopping_at(CARDS):
        purge_season(filled, "s2")
    assert collect_sorted(filled.read(HANDS), "card_id", "event_id") == [(1, 1)]

    assert collect_sorted(purge_season(filled, "s2"), "table_name", "rows_after") == [
        ("card_hands", 1),
        ("cards", 1),
        ("game_seasons", 1),
        ("viewer_events", 2),
    ]
    assert collect_sorted(filled.read(ROUNDS), "user_id") == [(1,)]
