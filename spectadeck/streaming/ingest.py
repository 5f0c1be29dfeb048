"""Streaming ingestion of incoming CSV files and of a feed with replays and corrections."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct

from spectadeck.operators.integrity import (
    filter_accepted,
    mark_invalid_rows,
    filter_rejected,
)
from spectadeck.operators.joins import semi_join, build_range_filter
from spectadeck.plans.deliveries import (
    RECEIPT_ORDER,
    REJECTED_RECEIPTS,
    get_latest_receipts,
)
from spectadeck.plans.loading import load_lines, get_quarantine_table
from spectadeck.schema import EVENTS, RECEIPT_COLUMNS
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.stage import Stage
from spectadeck.sources.warehouse import Progress, Warehouse
from spectadeck.streaming.runner import StreamingJob

LANDED_EVENTS = replace(
    EVENTS, name="landed_events", columns={**EVENTS.columns, "file_path": "string"}
)
LATEST_EVENTS = replace(
    EVENTS, name="latest_events", columns={**EVENTS.columns, **RECEIPT_COLUMNS}
)
INVALID_RECEIPTS = replace(REJECTED_RECEIPTS, name="latest_events_quarantine")


def landed_events(
    stage: Stage, warehouse: Warehouse, files_per_batch: int | None = None
) -> StreamingJob:
    """Build a job that loads incoming event files with the batch load's validation and quarantine.

    Keys are checked against the target table, so duplicates are detected however late they arrive.
    """
    export = stage.export_of(EVENTS)

    def process_batch(lines_df: DataFrame, progress: Progress) -> None:
        load_lines(lines_df, export, warehouse, LANDED_EVENTS, progress)

    stream_df = stage.stream_lines(export, files_per_batch)
    return StreamingJob(
        warehouse,
        LANDED_EVENTS,
        stream_df,
        process_batch,
        (get_quarantine_table(LANDED_EVENTS),),
    )


def latest_events(receipts: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that upserts the latest valid receipt for each event.

    Invalid receipts are deduplicated and quarantined.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            batch_df = scratch.save(batch_df)
            validated_df = mark_invalid_rows(batch_df, EVENTS, warehouse.read)
            quarantined_df = warehouse.read(INVALID_RECEIPTS).where(
                build_range_filter(batch_df, ["receipt_id"])
            )
            new_invalid_df = (
                filter_rejected(validated_df)
                .distinct()
                .join(quarantined_df, "receipt_id", "left_anti")
            )
            warehouse.append(INVALID_RECEIPTS, new_invalid_df, progress)

            version = struct(*RECEIPT_ORDER)
            in_key_range = build_range_filter(batch_df, EVENTS.key)
            existing_df = semi_join(
                warehouse.read(LATEST_EVENTS).where(in_key_range), batch_df, EVENTS.key
            )
            upserts_df = scratch.save(
                get_latest_receipts(filter_accepted(validated_df))
                .join(
                    existing_df.select("event_id", version.alias("held")),
                    "event_id",
                    "left",
                )
                .where(isnull("held") | (version > col("held")))
            )
            stale_keys = upserts_df.where("held IS NOT NULL").select("event_id")
            warehouse.upsert(
                LATEST_EVENTS, upserts_df, [stale_keys], progress, where=in_key_range
            )

    return StreamingJob(
        warehouse, LATEST_EVENTS, receipts, process_batch, (INVALID_RECEIPTS,)
    )
