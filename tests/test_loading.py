"""Tests for loading CSV files from disk: dialect parsing, constraints, strict loads and restarts.

The invalid lines in this module are synthetic.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from spectadeck.definitions import get_sql_definition
from spectadeck.plans import loading, queries
from spectadeck.plans.loading import (
    get_load_history,
    load_new_files,
    get_load_history_table,
    load_table,
    get_quarantine_table,
)
from spectadeck.plans.rebuild import ingest_all, rebuild_warehouse, summarize_tables
from spectadeck.plans.seeding import Seeds
from spectadeck.plans.strict_loading import load_all_or_nothing
from spectadeck.schema import EVENTS, GAME_SEASONS, GAMES, ROUNDS, Table
from spectadeck.sources.csv_records import Dialect, parse_records
from spectadeck.sources.dataset import create_scratch_warehouse
from spectadeck.sources.line_archive import ARCHIVES, ExtractedFiles
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import Stage
from tests.helpers import (
    make_df,
    make_event_line,
    write_stage_file,
    run_sql,
    settings,
    stopping_at,
    collect_sorted,
)

SEASONS = [{"season_id": 1, "game_id": 1}, {"season_id": 2, "game_id": 2}]


def read_event_ids(warehouse) -> list[int]:
    return [
        event_id for (event_id,) in collect_sorted(warehouse.read(EVENTS), "event_id")
    ]


@pytest.fixture
def stage(spark, tmp_path):
    return Stage(spark, str(tmp_path))


@pytest.fixture
def seeded(spark, warehouse):
    warehouse.replace(GAME_SEASONS, make_df(spark, GAME_SEASONS, SEASONS))
    return warehouse


@pytest.fixture
def seeds(spark):
    return Seeds(
        make_df(spark, GAMES, [{"game_id": 1}]), make_df(spark, GAME_SEASONS, SEASONS)
    )


def test_default_dialect_parses_valid_lines_and_flags_invalid_lines(spark):
    table = Table("sample", {"text": "string", "number": "int", "time": "timestamp"})
    noon = datetime(2025, 3, 3, 12, tzinfo=UTC)
    valid = {
        '"a""b,c",-7.0,2025-03-03 12:00:00': ('a"b,c', -7, noon),
        '"",007,2025-03-03T14:30:00+02:30': ("", 7, noon),
        '"\\N","1",2025-03-03T12:00:00.000Z': ("\\N", 1, noon),
        "\\N,,": (None, None, None),
        " a ,\\N,\\N": (" a ", None, None),
    }
    invalid = dict.fromkeys(
        ["", "a,1", "a,1,,", 'a"b,1,', '"a"b,1,', '"a,1,'], "malformed"
    )
    invalid |= dict.fromkeys(
        ["a, 1,", 'a,"",', "a,2147483648,", "a,1,2025-03-03"], "bad_value"
    )
    lines = make_df(
        spark, ARCHIVES["log"], [{"line_text": text} for text in (*valid, *invalid)]
    )

    rows = collect_sorted(
        parse_records(lines, table, Dialect()), "line_text", "fault", *table.columns
    )
    assert {row[0]: row[2:] for row in rows if row[1] is None} == valid
    assert {row[0]: row[1] for row in rows if row[1] is not None} == invalid


def test_constraint_violations_are_quarantined(stage, tmp_path, seeded):
    write_stage_file(
        tmp_path,
        "log/viewer_events_a.csv",
        make_event_line(1, label="é" * 19),
        make_event_line(2, label="x" * 20),
        make_event_line(3, user=""),
        make_event_line(4, season="1", game="2"),
        make_event_line(5, season="", game="9"),
        make_event_line(6, card="404"),
        make_event_line(1),
        make_event_line(2),
    )
    write_stage_file(tmp_path, "log/other_viewer_events.csv", make_event_line(7))
    load_table(stage, seeded, EVENTS)

    assert read_event_ids(seeded) == [1, 2, 5, 6]
    assert collect_sorted(
        seeded.read(get_quarantine_table(EVENTS)), "line_no", "fault"
    ) == [
        (3, "too_long"),
        (4, "null_required"),
        (5, "unknown_season"),
        (8, "repeated_key"),
    ]


def test_line_numbers_are_preserved_across_input_splits(stage, tmp_path, seeded):
    lines = [
        "" if line_no % 100 == 0 else make_event_line(line_no)
        for line_no in range(2, 1001)
    ]
    write_stage_file(tmp_path, "log/viewer_events.csv", *lines, make_event_line(2))
    with settings(stage.spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        load_table(stage, seeded, EVENTS)
    rejected = collect_sorted(seeded.read(get_quarantine_table(EVENTS)), "line_no")
    assert rejected == [(line_no,) for line_no in (*range(100, 1001, 100), 1001)]


@pytest.mark.parametrize(
    "stop", [EVENTS, get_load_history_table(EVENTS)], ids=lambda table: table.name
)
def test_new_files_load_exactly_once_after_interruption(stage, tmp_path, seeded, stop):
    write_stage_file(tmp_path, "log/viewer_events_a.csv", make_event_line(1), "torn")
    with stopping_at(stop):
        load_new_files(stage, seeded, EVENTS)
    write_stage_file(
        tmp_path, "log/viewer_events_b.csv", make_event_line(1), make_event_line(2)
    )
    write_stage_file(tmp_path, "log/viewer_events_c.csv")
    load_new_files(stage, seeded, EVENTS)

    revision_before = seeded.revision(EVENTS)
    load_new_files(stage, seeded, EVENTS)
    assert seeded.revision(EVENTS) == revision_before
    assert read_event_ids(seeded) == [1, 2]
    faults = collect_sorted(seeded.read(get_quarantine_table(EVENTS)), "fault")
    assert faults == [("already_stored",), ("malformed",)]
    assert collect_sorted(get_load_history(seeded, EVENTS)) == [
        ("viewer_events_a.csv", 2, 1, 1, 1),
        ("viewer_events_b.csv", 2, 1, 1, 1),
        ("viewer_events_c.csv", 0, 0, 0, 1),
    ]


def test_new_files_over_run_limit_are_loaded_in_batches(
    stage, tmp_path, seeded, monkeypatch
):
    monkeypatch.setattr(loading, "FILES_PER_RUN", 2)
    for file_no in range(3):
        write_stage_file(
            tmp_path,
            f"log/viewer_events_{file_no}.csv",
            make_event_line(file_no),
            make_event_line(9),
        )
    load_new_files(stage, seeded, EVENTS)
    assert collect_sorted(get_load_history(seeded, EVENTS), "loaded_rows") == [
        (1,),
        (1,),
        (2,),
    ]
    assert read_event_ids(seeded) == [0, 1, 2, 9]


def test_strict_load_rejection_does_not_block_later_files(stage, tmp_path, seeded):
    for file_no in range(1, 6):
        write_stage_file(
            tmp_path,
            f"log/viewer_events_{file_no}.csv",
            make_event_line(file_no),
            make_event_line(file_no + 1),
        )
    with stopping_at(EVENTS):
        load_all_or_nothing(stage, seeded, EVENTS)
    assert read_event_ids(seeded) == []

    verdicts = collect_sorted(
        load_all_or_nothing(stage, seeded, EVENTS), "file_path", "verdict"
    )
    assert [verdict for _, verdict in verdicts] == ["loaded", "already_stored"] * 2 + [
        "loaded"
    ]
    assert read_event_ids(seeded) == [1, 2, 3, 4, 5, 6]
    rerun_result = load_all_or_nothing(stage, seeded, EVENTS)
    assert set(collect_sorted(rerun_result, "verdict", "loaded_rows")) == {
        ("already_stored", 0)
    }


def test_strict_load_matches_loading_files_sequentially(spark, awkward_dir):
    lines_by_file = defaultdict(list)
    for row in run_sql(
        awkward_dir, get_sql_definition("checked_event_lines")
    ).to_pylist():
        lines_by_file[row["file_path"]].append(row)
    existing_keys, expected = set(), []
    for (path,) in collect_sorted(
        run_sql(awkward_dir, get_sql_definition("load_new_files")), "file_path"
    ):
        keys = [row["event_id"] for row in lines_by_file[path]]
        invalid_count = sum(row["fault"] is not None for row in lines_by_file[path])
        rejection_reasons = {
            "faulty": invalid_count,
            "repeated_key": len(set(keys)) < len(keys),
            "already_stored": existing_keys & set(keys),
        }
        verdict = next(
            (name for name, applies in rejection_reasons.items() if applies), "loaded"
        )
        loaded_keys = keys if verdict == "loaded" else []
        existing_keys.update(loaded_keys)
        expected.append((path, len(keys), invalid_count, verdict, len(loaded_keys)))

    assert len({row[3] for row in expected}) == 4
    assert collect_sorted(queries.load_all_or_nothing(spark, awkward_dir)) == expected


def test_interrupted_rebuild_resumes_and_skips_completed_tables(stage, tmp_path, seeds):
    write_stage_file(tmp_path, "cards/cards_export.csv", "5,1,,1,,,,,no")
    write_stage_file(
        tmp_path,
        "log/viewer_events.csv",
        make_event_line(1),
        make_event_line(2, kind="2", second=30),
    )
    write_stage_file(
        tmp_path, "log/card_hands.csv", "1,5,1,no", "2,6,1,no", "1,5,9,no", '"2",5,1,no'
    )
    warehouse = create_scratch_warehouse(stage.spark)
    staging = create_scratch_warehouse(stage.spark)
    with stopping_at(ROUNDS):
        rebuild_warehouse(stage, warehouse, staging, seeds, run_id="monday")
    assert not stage.spark.catalog.tableExists(warehouse.full_name(ROUNDS.name))

    revision_before = warehouse.revision(EVENTS)
    rebuild_warehouse(stage, warehouse, staging, seeds, run_id="monday")
    assert warehouse.revision(EVENTS) == revision_before
    assert collect_sorted(summarize_tables(warehouse, staging)) == [
        (1, 1, 2, 1, 1, 0, 1, 30, 1)
    ]


def test_ingest_all_overwrites_data_and_incremental_load_continues(
    stage, tmp_path, seeded, seeds
):
    write_stage_file(tmp_path, "cards/unrelated.txt")
    write_stage_file(tmp_path, "log/viewer_events_a.csv", make_event_line(1), "torn")
    load_new_files(stage, seeded, EVENTS)
    write_stage_file(tmp_path, "log/viewer_events_a.csv", make_event_line(2))
    ingest_all(stage, seeded, seeds)
    write_stage_file(tmp_path, "log/viewer_events_b.csv", make_event_line(3))
    load_new_files(stage, seeded, EVENTS)

    assert read_event_ids(seeded) == [2, 3]
    assert seeded.read(get_quarantine_table(EVENTS)).isEmpty()


def test_archive_extraction_rejects_path_traversal(spark):
    lines = make_df(
        spark, ARCHIVES["log"], [{"file_path": "../x", "line_no": 1, "line_text": ""}]
    )
    with ScratchDir(spark) as scratch, pytest.raises(
        ValueError, match="not a plain relative path"
    ):
        ExtractedFiles(lines, scratch / "files").deliver(scratch / "stage")
