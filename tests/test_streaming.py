"""Tests that streaming tables stay correct with out-of-order data and after a mid-batch crash."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from spectadeck.definitions import get_sql_definition
from spectadeck.plans.loading import get_quarantine_table
from spectadeck.schema import (
    EVENTS,
    GAME_SEASONS,
    GAMES,
    INCOMING_EVENTS,
    INCOMING_HANDS,
    Table,
)
from spectadeck.sources.dataset import (
    restored_stage,
    table_path,
    create_dataset_warehouse,
)
from spectadeck.streaming import alerts, dashboards, ingest, models, runner
from spectadeck.streaming.feeds import read_file_stream
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_event,
    run_sql,
    stopping_at,
    collect_sorted,
)

JOBS = {
    "stream_viewing_sessions": (models.live_sessions, [EVENTS]),
    "stream_prediction_rounds": (models.live_rounds, [EVENTS]),
    "stream_live_audience": (dashboards.live_audience, [EVENTS]),
    "stream_daily_leaderboard": (dashboards.daily_leaderboard, [EVENTS]),
    "stream_delivery_monitor": (dashboards.delivery_health, [INCOMING_EVENTS]),
    "stream_stalled_deals": (alerts.stalled_deals, [EVENTS]),
    "stream_deal_hands": (alerts.deal_hands, [INCOMING_EVENTS, INCOMING_HANDS]),
    "stream_merge_events": (ingest.latest_events, [INCOMING_EVENTS]),
}
DAY_S = 86400


def make_shuffled_batches(data_dir: str, table: Table):
    """Randomize the table's row order and split it into two batches of 90% and 10%."""
    arrow_table = pq.read_table(table_path(data_dir, table))
    indices = Random(5).sample(range(len(arrow_table)), len(arrow_table))
    split_index = len(arrow_table) * 9 // 10
    return arrow_table.take(indices[:split_index]), arrow_table.take(
        indices[split_index:]
    )


def run_batches(build_job, warehouse, folder: Path, *batches: list[dict]):
    """Process the event batches one at a time, yielding the job's output table after each."""
    for batch_id, batch in enumerate(batches):
        pq.write_table(make_arrow_table(EVENTS, batch), folder / f"{batch_id}.parquet")
        yield build_job(
            read_file_stream(warehouse.spark, EVENTS, str(folder), 1), warehouse
        ).catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_out_of_order_data_and_mid_batch_crash(
    spark, awkward_dir, tmp_path, name
):
    build_job, tables = JOBS[name]
    warehouse = create_dataset_warehouse(spark, awkward_dir, GAMES, GAME_SEASONS)

    def write_batch_and_build_job(batch_id: int):
        for table in tables:
            (tmp_path / table.name).mkdir(exist_ok=True)
            batch = make_shuffled_batches(awkward_dir, table)[batch_id]
            pq.write_table(batch, tmp_path / table.name / f"{batch_id}.parquet")
        streams = [
            read_file_stream(spark, table, str(tmp_path / table.name), 1)
            for table in tables
        ]
        return build_job(*streams, warehouse)

    write_batch_and_build_job(0).catch_up()
    job = write_batch_and_build_job(1)
    with stopping_at(job.table):
        job.catch_up()

    expected = run_sql(awkward_dir, get_sql_definition(name))
    assert_same_rows(job.catch_up().select(expected.column_names), expected)
    if job.table == ingest.LATEST_EVENTS:
        invalid_receipts_sql = (
            f"FROM ({get_sql_definition('checked_receipts')}) WHERE fault IS NOT NULL"
        )
        assert_same_rows(
            warehouse.read(ingest.INVALID_RECEIPTS),
            run_sql(awkward_dir, invalid_receipts_sql),
        )


def test_landed_files_load_and_quarantine_exactly_once_after_crash(spark, awkward_dir):
    warehouse = create_dataset_warehouse(spark, awkward_dir, GAME_SEASONS)
    with restored_stage(spark, awkward_dir) as stage:
        job = ingest.landed_events(stage, warehouse)
        with stopping_at(job.table):
            job.catch_up()
        loaded_df = job.catch_up()

    assert_same_rows(
        loaded_df, run_sql(awkward_dir, get_sql_definition("stream_load_events"))
    )
    expected_quarantine = run_sql(awkward_dir, get_sql_definition("quarantined_events"))
    assert_same_rows(
        warehouse.read(get_quarantine_table(job.table)), expected_quarantine
    )


def test_alert_fires_when_event_time_advances_and_is_retracted_by_late_outcome(
    warehouse, tmp_path
):
    snapshots = run_batches(
        alerts.stalled_deals,
        warehouse,
        tmp_path,
        [make_event(1, 0), make_event(2, 600, 7, user_id=2)],
        [make_event(3, 30 * DAY_S, 7, user_id=3)],
        [make_event(4, 600, 2)],
    )
    assert [collect_sorted(df, "event_id") for df in snapshots] == [[], [(1,)], []]


def test_late_event_merges_two_stored_sessions(warehouse, tmp_path):
    batches = (
        [make_event(1, 0), make_event(2, 3000)],
        [make_event(3, None)],
        [make_event(4, 1500)],
    )
    snapshots = run_batches(models.live_sessions, warehouse, tmp_path, *batches)
    assert [collect_sorted(df, "duration_s") for df in snapshots] == [
        [(0,), (0,)]
    ] * 2 + [[(3000,)]]


def test_late_outcome_with_low_id_merges_stored_rounds_across_days(warehouse, tmp_path):
    daily_rounds = [
        make_event(10 * day + message_type, day * DAY_S + message_type, message_type)
        for day in range(5)
        for message_type in (0, 2)
    ]
    snapshots = run_batches(
        models.live_rounds,
        warehouse,
        tmp_path,
        daily_rounds,
        [make_event(5, 3 * DAY_S + 9, 2)],
    )
    _, updated_rows = [
        collect_sorted(df, "start_event_id", "end_event_id") for df in snapshots
    ]
    assert updated_rows == [(0, 2), (10, 5), (40, 42)]


def test_late_event_extends_session_ending_weeks_later(warehouse, tmp_path):
    batches = [make_event(i, i * 1500) for i in range(1500)], [make_event(-1, -1799)]
    snapshots = run_batches(models.live_sessions, warehouse, tmp_path, *batches)
    assert [collect_sorted(df, "event_count") for df in snapshots] == [
        [(1500,)],
        [(1501,)],
    ]


@pytest.mark.parametrize("job_of", [models.live_sessions, models.live_rounds])
def test_small_batch_reads_and_rewrites_only_affected_week_partitions(
    warehouse, tmp_path, job_of
):
    history = [
        make_event(10 * day + k, day * DAY_S + 9 * k, k)
        for day in range(70)
        for k in (0, 2)
    ]
    late_events = [
        make_event(1000 + day, day * DAY_S + 5, 1, selected_card_id=7)
        for day in (9, 51)
    ]
    snapshots = run_batches(job_of, warehouse, tmp_path, history, late_events)
    original_files = set(next(snapshots).inputFiles())
    original_scan, scanned_paths = warehouse._scan, []
    warehouse._scan = lambda table, paths: scanned_paths.extend(paths) or original_scan(
        table, paths
    )
    updated_df = next(snapshots)

    def extract_weeks(paths) -> set[str]:
        return set(re.findall(r"week=([\d-]+)", " ".join(paths)))

    # Exclude the last scan, which is this test's own full-table read.
    del scanned_paths[-len(extract_weeks(original_files)) :]
    rewritten_files = original_files - set(updated_df.inputFiles())
    assert (
        extract_weeks(scanned_paths)
        == extract_weeks(rewritten_files)
        == {"2025-03-10", "2025-04-21"}
    )
    assert updated_df.count() == 70


def test_long_running_stream_compacts_small_loads(warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "LOADS_PER_MERGE", 2)
    batches = [[make_event(hour, hour * 3600)] for hour in range(3)]
    *_, sessions_df = run_batches(models.live_sessions, warehouse, tmp_path, *batches)
    assert sessions_df.count() == 3
    assert len(warehouse.revision(models.LIVE_SESSIONS).partitions) == 2
