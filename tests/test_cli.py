"""End-to-end tests for the CLI commands, run in sequence on one database as an operator would."""

from __future__ import annotations

import shutil

from spectadeck.cli import main
from spectadeck.operators.rounds import prediction_rounds
from spectadeck.registry import get_named_queries
from spectadeck.schema import EVENTS
from spectadeck.sources.dataset import restored_stage, table_path
from tests.helpers import assert_same_rows, write_stage_file, collect_sorted


def test_list_describes_every_query_in_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(get_named_queries())
    assert all(line.endswith(".") for line in lines)


def test_query_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "preview_rows",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 5


def test_warehouse_lifecycle_from_rebuild_to_publish(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    target_args = ["--database", "weekly", "--root", str(tmp_path)]
    with restored_stage(spark, data_dir) as stage:
        main(
            [
                "rebuild",
                *target_args,
                "--stage",
                str(stage.location),
                "--seeds",
                data_dir,
            ]
        )
        initial_count = spark.table("weekly.viewer_events").count()
        main(["load-new", *target_args, "--stage", str(stage.location)])
        main(["update", *target_args, "--stage", str(stage.location)])
    spark.sql("DROP VIEW weekly.round_durations")
    assert spark.table("weekly.viewer_events").count() == initial_count

    main(["deliver", data_dir, "--name", "first", "--merge", *target_args])
    main(["publish", *target_args])
    events = spark.table("weekly.viewer_events")
    assert events.count() > initial_count
    assert_same_rows(
        spark.table("weekly_staging.prediction_rounds"), prediction_rounds(events)
    )
    assert not spark.table("weekly.round_durations").isEmpty()


def test_inspect_reports_on_staged_files_with_custom_delimiter(spark, tmp_path):
    # The malformed lines are synthetic test data.
    for name in ("card_hands_a.csv", "card_hands/again b.csv"):
        write_stage_file(
            tmp_path, f"stage/log/{name}", "1\t2\t3\tno", "x\ty\t3\tno", "1,2,3,no"
        )
    write_stage_file(tmp_path, "stage/cards/notes.txt", "a", "b")
    write_stage_file(tmp_path, "stage/cards/swapped.txt", "b", "a")
    (tmp_path / "stage/log/viewer_events 0%.csv").touch()
    report_dir = tmp_path / "report"
    args = ["--stage", str(tmp_path / "stage"), "--report", str(report_dir)]
    main(["inspect", *args, "--delimiter", "card_hands", r"\t"])

    assert collect_sorted(spark.read.parquet(str(report_dir / "files"))) == [
        ("cards", "notes.txt", None, 11, 2, None, None, None, None),
        ("cards", "swapped.txt", None, 11, 2, None, None, None, None),
        ("log", "card_hands/again b.csv", "card_hands", 34, 3, 1, 1, 3, None),
        (
            "log",
            "card_hands_a.csv",
            "card_hands",
            34,
            3,
            1,
            1,
            3,
            "card_hands/again b.csv",
        ),
        ("log", "viewer_events 0%.csv", "viewer_events", 0, 0, 0, 0, None, None),
    ]
    assert spark.read.parquet(str(report_dir / "errors")).count() == 6


def test_stream_processes_existing_feed_files(spark, awkward_dir, tmp_path):
    (tmp_path / EVENTS.name).mkdir()
    shutil.copy(table_path(awkward_dir, EVENTS), tmp_path / EVENTS.name)
    main(["stream", "sessions", "--feed", str(tmp_path), "--database", "streamed"])
    assert spark.table("streamed.live_sessions").count() > 0
