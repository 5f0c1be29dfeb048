"""Per-viewer event sequence metrics: time gaps, subsequent events and session assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    expr,
    lit,
    struct,
    unix_seconds,
    when,
)

from spectadeck.functions.events import all_not_null
from spectadeck.functions.time import seconds_between
from spectadeck.functions.totals import count_aggregate, max_aggregate, min_aggregate
from spectadeck.operators.as_of import join_as_of
from spectadeck.operators.joins import join_null_safe
from spectadeck.operators.sessions import SESSION_GAP_S
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import EVENT_TIME, VIEWER_KEY
from spectadeck.sources.scratch import saved


def next_event_gap(
    events: DataFrame, keys: Sequence[str] = VIEWER_KEY, time: str = EVENT_TIME
) -> DataFrame:
    """Compute `gap_s` from each distinct (key, time, type) to the key's next distinct timestamp.

    The gap is null for a key's last timestamp, and when the timestamp or any key column is null.
    """
    dedup_key = struct(time, "message_type_id")
    order_by = [time, "message_type_id", "event_id"]
    # Deduplicate by keeping the last of consecutive equal rows, which avoids an extra shuffle.
    deduplicated = (
        Timeline.of(events.select(*keys, *order_by), keys, order_by)
        .for_chaining()
        .after(following=min_aggregate(dedup_key))
        .where(~dedup_key.eqNullSafe(col("following")))
    )
    next_time = col(f"following.{time}")
    gaps = deduplicated.onward(
        later_at=min_aggregate(when(next_time > col(time), next_time))
    )
    gap = when(all_not_null(keys), seconds_between(time, "later_at"))
    return gaps.rows.select(*keys, time, "message_type_id", gap.alias("gap_s"))


def later_events(
    events: DataFrame, keys: Sequence[str] = VIEWER_KEY, time: str = EVENT_TIME
) -> DataFrame:
    """For each event, count the strictly later events with the same key and find the earliest."""
    matched = join_as_of(
        events.select(*keys, "event_id", time),
        events,
        keys,
        when=(time, ">", time),
        later_events=count_aggregate(),
        nearest=min_aggregate(struct(time, "event_id")),
    )
    return matched.selectExpr(
        "event_id",
        "later_events",
        "nearest.event_id AS next_event_id",
        f"nearest.{time} AS next_at",
    )


def later_higher_types(
    events: DataFrame, keys: Sequence[str] = VIEWER_KEY, time: str = EVENT_TIME
) -> DataFrame:
    """Return the count and minimum id of events with a higher type code at or after each event.

    Type codes increase as a round progresses, so these events could advance the round. Each event
    is exploded into one lookup row per higher type code present for its key.
    """
    candidates = events.withColumnRenamed("message_type_id", "higher_type")
    types_by_key = candidates.groupBy(*keys).agg(
        collect_set("higher_type").alias("types")
    )
    higher_type = explode_outer(expr("filter(types, code -> code > message_type_id)"))
    lookups = join_null_safe(events, types_by_key, keys).select(
        *keys, "event_id", time, higher_type.alias("higher_type")
    )
    matched = join_as_of(
        saved(lookups),
        candidates,
        [*keys, "higher_type"],
        when=(time, ">=", time),
        found=count_aggregate(),
        lowest=min_aggregate("event_id"),
    )
    return matched.groupBy("event_id").agg(
        F.sum("found").alias("higher_events"), F.min("lowest").alias("first_higher_id")
    )


def distant_successors(
    events: DataFrame,
    threshold_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
) -> DataFrame:
    """For each event, count the events over `threshold_s` seconds later and find the earliest.

    Events with no such successor are omitted.
    """
    epoch_s = unix_seconds(time)
    matched = join_as_of(
        events.select(*keys, "event_id", time),
        events,
        keys,
        when=(epoch_s, ">", epoch_s + threshold_s),
        distant_events=count_aggregate(),
        nearest=min_aggregate(struct(time, "event_id")),
    )
    return matched.where("distant_events > 0").select(
        "event_id",
        "distant_events",
        col("nearest.event_id").alias("first_distant_id"),
        col(f"nearest.{time}").alias("first_distant_at"),
    )


def event_session_tags(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
) -> DataFrame:
    """Tag each event with its `session_no`, `session_start` and `event_no` within the session.

    All three are null for events with a null timestamp.
    """
    has_timestamp = all_not_null([time])
    timeline = Timeline.of(
        events.select(*keys, time, "event_id"), keys, [time, "event_id"]
    )
    with_previous = timeline.for_chaining().before(
        previous_at=max_aggregate(time), earlier_events=count_aggregate()
    )
    is_session_start = has_timestamp & coalesce(
        seconds_between("previous_at", time) >= gap_s, lit(True)
    )
    tagged = with_previous.up_to(
        session_no=count_aggregate(is_session_start),
        session_start=max_aggregate(when(is_session_start, col(time))),
        events_before_session=max_aggregate(
            when(is_session_start, col("earlier_events"))
        ),
    )
    return tagged.rows.select(
        "event_id",
        when(has_timestamp, col("session_no")).alias("session_no"),
        "session_start",
        expr("earlier_events - events_before_session + 1").alias("event_no"),
    )
