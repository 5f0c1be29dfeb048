"""Checks for event log anomalies that pass all constraints but distort sessions and rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from spectadeck.functions.events import all_not_null
from spectadeck.functions.time import seconds_between
from spectadeck.functions.totals import max_aggregate
from spectadeck.operators.joins import join_null_safe
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import EVENT_TIME, EVENTS, VIEWER_KEY
from spectadeck.sources.scratch import ScratchDir


def find_late_events(events: DataFrame) -> DataFrame:
    """Find events timestamped before a previously recorded event with the same viewer key."""
    timestamped_events = events.where(all_not_null([EVENT_TIME]))
    return (
        Timeline.of(timestamped_events, VIEWER_KEY, ["event_id"])
        .before(latest_before=max_aggregate(EVENT_TIME))
        .rows.where(col("latest_before") > col(EVENT_TIME))
        .select(
            "event_id",
            "user_id",
            "latest_before",
            seconds_between(EVENT_TIME, "latest_before").alias("late_by_s"),
        )
    )


def find_resent_events(events: DataFrame) -> DataFrame:
    """Find timestamped events duplicated under a new id, along with the original event's id."""
    value_columns = EVENTS.value_columns
    hashed_events = events.where(all_not_null([EVENT_TIME])).withColumn(
        "digest", xxhash64(*value_columns)
    )
    # Counting 8-byte hashes filters out almost every event. The remaining candidates are compared
    # on all value columns, so a hash collision cannot change the result.
    scratch = ScratchDir(events.sparkSession)
    duplicate_hashes = scratch.save(
        hashed_events.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = scratch.save(
        hashed_events.join(duplicate_hashes, "digest", "left_semi")
    )
    originals = candidates.groupBy(*value_columns).agg(
        F.min("event_id").alias("original_event_id"), count("*").alias("copies")
    )
    return (
        join_null_safe(candidates, originals, value_columns)
        .where("event_id > original_event_id")
        .select("event_id", "user_id", "message_type_id", "original_event_id", "copies")
    )
