"""Tests that warehouse writes are atomic and idempotent, and rewrite only the affected data."""

from __future__ import annotations

from dataclasses import replace
from types import SimpleNamespace

import pytest

from spectadeck.schema import EVENTS, GAMES, HANDS, SESSIONS
from spectadeck.sources.paths import StoragePath
from spectadeck.sources.scratch import ScratchDir, get_checkpoint_root
from spectadeck.sources.warehouse import TASKS_PER_PIECE_SETTING, Warehouse
from tests.helpers import (
    SimulatedCrash,
    timestamp_at,
    make_event,
    make_df,
    settings,
    stopping_at,
    collect_sorted,
)

WEEK_S = 7 * 86400


def ids(df) -> list[int]:
    return [event_id for (event_id,) in collect_sorted(df, "event_id")]


def assert_stored_events(warehouse: Warehouse, *event_ids: int) -> None:
    """Assert that reads through both the warehouse and the catalog return exactly these events."""
    assert ids(warehouse.read(EVENTS)) == list(event_ids)
    catalog_df = warehouse.spark.table(warehouse.full_name(EVENTS.name))
    assert (
        ids(catalog_df) == list(event_ids) and dict(catalog_df.dtypes) == EVENTS.columns
    )


@pytest.fixture
def filled(spark, warehouse):
    warehouse.replace(
        EVENTS,
        make_df(
            spark,
            EVENTS,
            [make_event(1, 0), make_event(2, WEEK_S), make_event(3, None)],
        ),
    )
    return warehouse


def test_reset_truncates_table_and_preserves_schema(filled):
    filled.reset(EVENTS)
    assert_stored_events(filled)
    assert dict(filled.read(EVENTS).dtypes) == EVENTS.columns


@pytest.mark.parametrize("change", [Warehouse.replace, Warehouse.append])
def test_interrupted_write_leaves_table_unchanged(spark, filled, change):
    with stopping_at(EVENTS):
        change(filled, EVENTS, make_df(spark, EVENTS, [make_event(9, 0)]))
    assert_stored_events(filled, 1, 2, 3)
    assert len(filled.unused_partitions(EVENTS)) == 1


def test_replayed_batch_is_applied_once(spark, filled):
    for batch_id, event_id in [(0, 4), (0, 4), (1, 5), (0, 4)]:
        filled.append(
            EVENTS,
            make_df(spark, EVENTS, [make_event(event_id, 0)]),
            {"feed": batch_id},
        )
    assert_stored_events(filled, 1, 2, 3, 4, 5)


def test_upsert_rewrites_only_matching_partitions(spark, filled):
    original_partitions = filled.revision(EVENTS).partitions
    original_df = filled.read(EVENTS)
    updates_df = make_df(spark, EVENTS, [make_event(1, 2 * WEEK_S)])
    filled.upsert(EVENTS, updates_df, [updates_df.select("event_id")])

    assert_stored_events(filled, 1, 2, 3)
    assert ids(filled.read(EVENTS, week=["2025-03-17"])) == [1]
    assert len(set(original_partitions) & set(filled.revision(EVENTS).partitions)) == 2
    assert collect_sorted(original_df, "event_id", "timestamp_utc")[0] == (
        1,
        timestamp_at(0),
    )


def test_delete_matches_nulls(spark, filled):
    filled.delete(
        EVENTS, make_df(spark, EVENTS, [make_event(0, None)]).select("timestamp_utc")
    )
    assert_stored_events(filled, 1, 2)


def test_compaction_preserves_rows_and_progress(spark, filled):
    filled.append(EVENTS, make_df(spark, EVENTS, [make_event(4, 1)]), {"feed": 7})
    filled.compact(EVENTS)
    assert_stored_events(filled, 1, 2, 3, 4)
    assert len(filled.revision(EVENTS).partitions) == 3
    assert filled.revision(EVENTS).has_reached({"feed": 7})


def test_tables_persist_independently_of_catalog(spark, filled):
    reopened = Warehouse(spark, f"{filled.database}_reopened", str(filled.location))
    reopened.create(EVENTS)
    assert_stored_events(reopened, 1, 2, 3)


def test_retry_recovers_from_crash_before_catalog_update(spark, filled, monkeypatch):
    df = make_df(spark, EVENTS, [make_event(4, 0)])
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_register", lambda *_: None)
        filled.append(EVENTS, df, {"feed": 1})
    filled.append(EVENTS, df, {"feed": 1})
    assert_stored_events(filled, 1, 2, 3, 4)


@pytest.mark.parametrize(
    "step", ["CREATE TABLE", "ALTER TABLE", "ALTER VIEW", "DROP TABLE"]
)
def test_table_stays_readable_after_crash_at_any_catalog_step(
    spark, filled, monkeypatch, step
):
    filled.compact(EVENTS)
    original_sql = spark.sql

    def run_sql_or_crash(statement: str):
        if statement.startswith(step):
            raise SimulatedCrash
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(spark, "sql", run_sql_or_crash)
        filled.append(EVENTS, make_df(spark, EVENTS, [make_event(4, 0)]))
    visible_ids = ids(spark.table(filled.full_name(EVENTS.name)))
    assert visible_ids == ([1, 2, 3, 4] if step == "DROP TABLE" else [1, 2, 3])
    filled.create(EVENTS)
    assert_stored_events(filled, 1, 2, 3, 4)


def test_single_row_delete_rewrites_one_partition_of_large_load(spark, warehouse):
    hands_df = spark.range(800).selectExpr(*(f"id AS {name}" for name in HANDS.columns))
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {TASKS_PER_PIECE_SETTING: "2", **no_coalesce_conf}):
        warehouse.replace(HANDS, hands_df)
    original_revision = warehouse.revision(HANDS)
    warehouse.delete(HANDS, hands_df.where("event_id = 5").select("event_id"))

    assert (
        len(original_revision.partitions) == 4
        and len(warehouse.unused_partitions(HANDS)) == 1
    )
    changes_df = warehouse.changes_since(HANDS, original_revision.number)
    assert collect_sorted(changes_df, "event_id", "old_copies", "new_copies") == [
        (5, 1, 0)
    ]


def test_run_discards_only_its_own_expired_partitions(spark, filled):
    reopened = Warehouse(spark, filled.database, str(filled.location))
    for offset_s in range(4):
        updates_df = make_df(spark, EVENTS, [make_event(1, offset_s)])
        reopened.upsert(EVENTS, updates_df, [updates_df.select("event_id")])
    reopened.discard_replaced(EVENTS, kept_revisions=2)

    assert [path.split("load=")[1][0] for path in filled.unused_partitions(EVENTS)] == [
        "1",
        "4",
    ]
    assert_stored_events(filled, 1, 2, 3)


def test_revision_lookup_returns_latest(warehouse):
    for revision_number in range(1, 10):
        warehouse.reset(GAMES)
        assert warehouse.revision(GAMES).number == revision_number


def test_external_tables_are_read_only(spark, warehouse, awkward_dir):
    warehouse.attach(GAMES, f"{awkward_dir}/games.parquet")
    with pytest.raises(ValueError, match="read-only"):
        warehouse.replace(GAMES, make_df(spark, GAMES, []))
    assert warehouse.read(GAMES).count() == 3


def test_location_supports_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, "odd_location", str(tmp_path / "it's [50%] full"))
    warehouse.append(EVENTS, make_df(spark, EVENTS, [make_event(1, 0)]))
    assert_stored_events(warehouse, 1)


def test_invalid_identifiers_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="not a valid"):
        Warehouse(spark, "a; DROP DATABASE b")
    with pytest.raises(ValueError, match="not a valid"):
        warehouse.reset(replace(GAMES, name="../games"))


def test_sessions_are_stored_sorted_with_nulls_last(spark, warehouse):
    keys = [
        (1, 1, timestamp_at(0)),
        (1, 1, timestamp_at(9)),
        (1, 1, None),
        (1, 2, timestamp_at(0)),
        (None, 1, timestamp_at(0)),
    ]
    columns = ("game_id", "user_id", "session_start")
    rows = [dict(zip(columns, key), season_id=1) for key in reversed(keys)]
    warehouse.replace(SESSIONS, make_df(spark, SESSIONS, rows))
    stored_rows = warehouse.read(SESSIONS).select(*columns).toArrow().to_pylist()
    assert [tuple(row.values()) for row in stored_rows] == keys


def test_scratch_dir_is_under_checkpoint_root_and_cleanup_preserves_siblings(spark):
    sibling_dir = ScratchDir(spark)
    with ScratchDir(spark) as scratch_dir:
        assert scratch_dir.save(spark.range(3)).count() == 3
    assert str(scratch_dir).startswith(
        str(StoragePath(spark, get_checkpoint_root(spark)))
    )
    assert sibling_dir.exists() and not scratch_dir.exists()


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
