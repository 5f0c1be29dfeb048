"""Named queries that replay a dataset through a streaming job and return the final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spectadeck.plans.deliveries import RECEIPT_ORDER
from spectadeck.schema import (
    EVENTS,
    GAME_SEASONS,
    GAMES,
    HANDS,
    INCOMING_EVENTS,
    INCOMING_HANDS,
    Table,
)
from spectadeck.sources.dataset import (
    read_table,
    create_scratch_warehouse,
    stage_in_batches,
    create_dataset_warehouse,
)
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import EVENT_FILES
from spectadeck.sources.warehouse import Warehouse
from spectadeck.streaming import alerts, dashboards, ingest, models
from spectadeck.streaming.feeds import replay_as_stream
from spectadeck.streaming.runner import StreamingJob

# Sort columns that reproduce each table's original arrival order.
_ARRIVAL_ORDER = {
    EVENTS.name: EVENTS.key,
    INCOMING_EVENTS.name: RECEIPT_ORDER,
    INCOMING_HANDS.name: ("received_at", *HANDS.key),
}


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events from files staged in three batches, restarting the stream for each."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    for stage in stage_in_batches(spark, data_dir, EVENT_FILES, waves=3):
        ingest.landed_events(stage, warehouse).catch_up()
    return warehouse.read(ingest.LANDED_EVENTS)


def stream_merge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each event in the receipt stream."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    return _run_job_on_replay(
        ingest.latest_events, warehouse, data_dir, INCOMING_EVENTS
    )


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics on redeliveries, invalid receipts and late events."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    return _run_job_on_replay(
        dashboards.delivery_health, warehouse, data_dir, INCOMING_EVENTS
    )


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corrected sessions incrementally."""
    return _run_job_on_replay(
        models.live_sessions, create_scratch_warehouse(spark), data_dir, EVENTS
    )


def stream_prediction_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rounds table incrementally."""
    return _run_job_on_replay(
        models.live_rounds, create_scratch_warehouse(spark), data_dir, EVENTS
    )


def stream_stalled_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for deals with no outcome within ten minutes."""
    return _run_job_on_replay(
        alerts.stalled_deals, create_scratch_warehouse(spark), data_dir, EVENTS
    )


def stream_deal_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deal receipt to the cards that arrived within ten minutes of it."""
    warehouse = create_scratch_warehouse(spark)
    joined = _run_job_on_replay(
        alerts.deal_hands, warehouse, data_dir, INCOMING_EVENTS, INCOMING_HANDS
    )
    return joined.drop("received_at")


def stream_live_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewers per game over a 30-minute window that slides every five minutes."""
    return _run_job_on_replay(
        dashboards.live_audience, create_scratch_warehouse(spark), data_dir, EVENTS
    )


def stream_daily_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten viewers by points for each game and day."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAMES)
    return _run_job_on_replay(dashboards.daily_leaderboard, warehouse, data_dir, EVENTS)


def _run_job_on_replay(
    job_factory: Callable[..., StreamingJob],
    warehouse: Warehouse,
    data_dir: str,
    *tables: Table,
) -> DataFrame:
    spark = warehouse.spark
    with ScratchDir(spark) as scratch:
        feeds = [
            replay_as_stream(
                read_table(spark, data_dir, table),
                table,
                _ARRIVAL_ORDER[table.name],
                scratch,
            )
            for table in tables
        ]
        return job_factory(*feeds, warehouse).catch_up()
