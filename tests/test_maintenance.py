"""Tests for seeding, updates, replay, sync and export, including crash recovery and idempotency.

The malformed lines and values in this module are synthetic test data.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from spectadeck.audits.stage import inspect_stage
from spectadeck.plans import publishing
from spectadeck.plans.catalogue import sync_card_catalogue
from spectadeck.plans.exporting import export_tables, get_export_rejects_table
from spectadeck.plans.loading import load_table, get_quarantine_table
from spectadeck.plans.rebuild import ingest_all
from spectadeck.plans.replay import register_missing_seasons, replay_quarantine
from spectadeck.plans.seeding import Seeds, load_seeds
from spectadeck.plans.update import update_warehouse
from spectadeck.schema import (
    CARDS,
    EVENTS,
    GAME_SEASONS,
    GAMES,
    HANDS,
    ROUNDS,
    SESSIONS,
)
from spectadeck.sources.csv_records import Dialect
from spectadeck.sources.dataset import create_scratch_warehouse
from spectadeck.sources.stage import EVENT_FILES, HAND_FILES, Stage
from tests.helpers import (
    assert_same_rows,
    make_event,
    make_df,
    make_event_line,
    write_stage_file,
    stopping_at,
    collect_sorted,
)

SEASON = {"season_id": 1, "game_id": 1}


def make_seeds(spark, seasons: list[dict]) -> Seeds:
    return Seeds(
        make_df(spark, GAMES, [{"game_id": 1}]), make_df(spark, GAME_SEASONS, seasons)
    )


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(spark, str(tmp_path))


@pytest.fixture
def seeded(spark, warehouse):
    for table, df in make_seeds(spark, [SEASON]).tables():
        warehouse.replace(table, df)
    warehouse.replace(
        CARDS, make_df(spark, CARDS, [{"card_id": card_id} for card_id in (5, 6, 7, 8)])
    )
    return warehouse


def test_inspect_stage_raises_only_when_all_directories_are_missing(stage, tmp_path):
    with pytest.raises(FileNotFoundError, match="cards, log"):
        inspect_stage(stage)
    write_stage_file(tmp_path, "log/card_hands.csv")
    assert collect_sorted(inspect_stage(stage).files, "file_path", "data_lines") == [
        ("card_hands.csv", 0)
    ]


def test_duplicate_seed_key_raises_before_any_write(spark, stage, warehouse):
    with pytest.raises(ValueError, match="repeated key"):
        ingest_all(
            stage, warehouse, make_seeds(spark, [SEASON, SEASON | {"name": "again"}])
        )
    assert warehouse.location.names() == []


def test_rejected_seeds_leave_both_tables_unchanged(spark, seeded):
    seasons = [SEASON | {"name": "é" * 13}, SEASON | {"name": "x" * 14}, {"game_id": 9}]
    assert collect_sorted(load_seeds(seeded, make_seeds(spark, seasons))) == [
        ("game_seasons", 3, 1, 2, 1, 1, 1),
        ("games", 1, 0, 0, 0, 0, 1),
    ]
    assert [seeded.revision(table).number for table in (GAMES, GAME_SEASONS)] == [1, 1]


def test_update_stays_incremental_after_crash(stage, tmp_path, seeded, monkeypatch):
    staging = create_scratch_warehouse(stage.spark)
    seeded.replace(
        EVENTS,
        make_df(stage.spark, EVENTS, [make_event(1, 0), make_event(2, 0, user_id=2)]),
    )
    for model in (publishing.SESSIONS_MODEL, publishing.ROUNDS_MODEL):
        publishing.publish(seeded, model)
    monkeypatch.delattr(publishing, "publish")
    write_stage_file(
        tmp_path,
        "log/viewer_events.csv",
        make_event_line(3, kind="2"),
        make_event_line(1),
    )
    write_stage_file(tmp_path, "log/card_hands.csv", "1,5,3,no", "1,5,4,no")
    with stopping_at(ROUNDS):
        update_warehouse(stage, seeded, staging)
    update_warehouse(stage, seeded, staging)

    assert collect_sorted(staging.read(ROUNDS), "start_event_id", "duration_s") == [
        (1, 36_000)
    ]
    assert collect_sorted(seeded.read(SESSIONS), "user_id", "duration_s") == [
        (1, 0),
        (1, None),
        (2, None),
    ]
    assert collect_sorted(seeded.read(HANDS)) == [(1, 5, 3, False)]

    def get_revisions() -> list:
        return [
            staging.revision(ROUNDS),
            *map(seeded.revision, (EVENTS, HANDS, SESSIONS, ROUNDS)),
        ]

    revisions_before_rerun = get_revisions()
    update_warehouse(stage, seeded, staging)
    assert get_revisions() == revisions_before_rerun


def test_interrupted_replay_does_not_lose_or_duplicate_rows(stage, tmp_path, seeded):
    unknown_season_lines = [
        make_event_line(2, season="2"),
        make_event_line(2, season="2", user="9"),
        make_event_line(1, season="2"),
    ]
    write_stage_file(
        tmp_path,
        "log/viewer_events.csv",
        *unknown_season_lines,
        make_event_line(1),
        make_event_line(3, game="9"),
    )
    write_stage_file(tmp_path, "log/card_hands.csv", "1,5,2,no", "1,5,3,no")
    for table in (EVENTS, HANDS):
        load_table(stage, seeded, table)
    register_missing_seasons(seeded)
    with stopping_at(get_quarantine_table(EVENTS)):
        replay_quarantine(seeded, [EVENT_FILES, HAND_FILES])
    register_missing_seasons(seeded)
    replay_quarantine(seeded, [EVENT_FILES, HAND_FILES])

    assert collect_sorted(seeded.read(GAME_SEASONS), "season_id") == [(1,), (2,)]
    assert collect_sorted(seeded.read(EVENTS), "event_id", "user_id", "season_id") == [
        (1, 1, 1),
        (2, 1, 2),
    ]
    assert collect_sorted(seeded.read(HANDS), "event_id") == [(2,)]
    assert collect_sorted(
        seeded.read(get_quarantine_table(EVENTS)), "line_no", "fault"
    ) == [
        (3, "repeated_key"),
        (4, "already_stored"),
        (6, "unknown_season"),
    ]


def test_catalogue_sync_is_atomic_and_idempotent(spark, stage, tmp_path, seeded):
    seeded.replace(
        HANDS,
        make_df(spark, HANDS, [{"card_position": 1, "card_id": 7, "event_id": 1}]),
    )
    write_stage_file(
        tmp_path,
        "cards/cards_export.csv",
        "5,,,,,,,,",
        '6,,"",,,,,,',
        "8,torn",
        "9,,,,,,,,",
    )
    original_df = seeded.read(CARDS)
    with stopping_at(CARDS):
        sync_card_catalogue(stage, seeded)
    assert_same_rows(seeded.read(CARDS), original_df)

    change_types = [
        change_type
        for _, change_type, _ in collect_sorted(sync_card_catalogue(stage, seeded))
    ]
    assert change_types == ["unchanged", "updated", "retained", "deleted", "inserted"]
    synced_revision = seeded.revision(CARDS)
    sync_card_catalogue(stage, seeded)
    assert seeded.revision(CARDS) == synced_revision
    assert collect_sorted(seeded.read(CARDS), "card_id") == [(5,), (6,), (7,), (9,)]
    assert collect_sorted(seeded.read(get_quarantine_table(CARDS)), "line_no") == [(4,)]


@pytest.mark.parametrize("delimiter", ["|", "-"])
def test_export_round_trips_exactly(spark, tmp_path, seeded, delimiter):
    texts = [None, "", "\\N", '"', ' a|"b",-é\t ', "\\", "two\nlines", "cr\r"]
    timestamp_bounds = [
        datetime.min.replace(tzinfo=UTC),
        datetime.max.replace(tzinfo=UTC),
    ]
    rows = [make_event(-n, 0.000001 * n, reason=text) for n, text in enumerate(texts)]
    rows += [
        make_event(n, 0, timestamp_utc=timestamp)
        for n, timestamp in enumerate([*timestamp_bounds, timestamp_bounds[1]], start=1)
    ]
    shifted_timestamp = expr(
        "timestamp_micros(unix_micros(timestamp_utc) + int(event_id = 3))"
    )
    events_df = make_df(spark, EVENTS, rows).withColumn(
        "timestamp_utc", shifted_timestamp
    )
    source = create_scratch_warehouse(spark)
    source.replace(EVENTS, events_df)
    source.create(HANDS)

    stage = Stage(
        spark, str(tmp_path), [EVENT_FILES.delimited_by(delimiter), HAND_FILES]
    )
    export_tables(source, stage)
    load_table(stage, seeded, EVENTS)
    assert_same_rows(seeded.read(EVENTS), events_df.where("event_id BETWEEN -5 AND 2"))
    assert collect_sorted(
        source.read(get_export_rejects_table(EVENTS)), "event_id"
    ) == [(-7,), (-6,), (3,)]
    (header_only_file,) = tmp_path.glob("log/card_hands/part-*")
    assert (
        header_only_file.read_text()
        == "card_position,card_id,event_id,match_end_card\n"
    )


@pytest.mark.parametrize("delimiter", ["", ";;", '"', "\n", "7"])
def test_invalid_delimiters_are_rejected(delimiter):
    with pytest.raises(ValueError, match="cannot separate"):
        Dialect(delimiter)
