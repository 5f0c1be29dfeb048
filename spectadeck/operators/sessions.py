"""Sessionize each viewer's events, splitting on inactivity gaps of at least `gap_s` seconds.

Window functions here never run on raw events. A time bucket of width `gap_s` cannot contain a
session break, so events are first pre-aggregated map-side into one span per key and bucket. At
the default gap, this leaves at most 48 rows per key per day, regardless of event volume.

`viewing_sessions_corrected` returns the true sessions. `viewing_sessions` returns the published
table, which preserves legacy behaviour that consumers rely on; see the README for details.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lead,
    least,
    sequence,
    unix_seconds,
    when,
)

from spectadeck.functions.events import all_not_null
from spectadeck.functions.time import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    time_bucket,
)
from spectadeck.functions.totals import MergeableAggregate, min_aggregate
from spectadeck.schema import EVENT_TIME, VIEWER_KEY

SESSION_GAP_S = 30 * 60


def activity_spans(
    events: DataFrame,
    width_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Compute the first and last timestamps, event count and `totals` per key and time bucket.

    A key's events with null timestamps form one span with null bounds.
    """
    if width_s < 1:
        raise ValueError(f"The session gap must be at least one second, not {width_s}")
    return events.groupBy(*keys, time_bucket(time, width_s).alias("slot")).agg(
        F.min(time).alias("session_start"),
        F.max(time).alias("session_end"),
        count("*").alias("event_count"),
        *(agg.of_rows().alias(name) for name, agg in totals.items()),
    )


def merge_spans(
    spans: DataFrame,
    gap_s: Column | int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Merge spans less than `gap_s` seconds apart into sessions.

    Spans may overlap. Sessions are also valid spans, so stored sessions can be merged
    incrementally with the spans of new events.
    """
    window = Window.partitionBy(*keys).orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = seconds_between(max_previous_end, "session_start") < gap_s
    return (
        spans.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(window))
        .groupBy(*keys, "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            *(
                agg.finish(agg.aggregate(name)).alias(name)
                for name, agg in totals.items()
            ),
        )
        .withColumn("duration_s", seconds_between("session_start", "session_end"))
        .drop("session_no")
    )


def viewing_sessions_corrected(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
    **totals: MergeableAggregate,
) -> DataFrame:
    """Return one row per session with its true bounds, duration, event count and any `totals`.

    Nulls in key columns are grouped like any other value. Events with null timestamps are dropped.
    """
    valid_events = events.where(all_not_null([time]))
    return merge_spans(
        activity_spans(valid_events, gap_s, keys, time, **totals), gap_s, keys, **totals
    )


def viewing_sessions(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
) -> DataFrame:
    """Build the published sessions table: keys, `session_start`, `session_end` and `duration_s`."""
    published = match_published_to_true_sessions(events, gap_s, keys, time)
    return published.select(*keys, "session_start", "session_end", "duration_s")


def match_published_to_true_sessions(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
) -> DataFrame:
    """Return each published session with its true bounds as `first_seen` and `last_seen`."""
    return (
        session_markers(events, gap_s, keys, time)
        .transform(pair_markers, keys)
        .transform(with_published_start)
        .transform(with_published_end)
        .transform(with_published_duration)
    )


def session_markers(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
) -> DataFrame:
    """Return one marker per session: the preceding break, or the key's first timestamp if none.

    For a break, the `gap_s` column is the gap in whole seconds and `resume_at` is `marker_at` plus
    that gap. A key containing a null has no breaks, so its first timestamp is its only marker.
    That marker has no matching true session, so its `first_seen` and `last_seen` are null.
    """
    raw_time = col(time)
    masked_events = events.withColumns(
        {"given_at": raw_time, time: when(all_not_null(keys), raw_time)}
    )
    min_raw_time = min_aggregate("given_at")
    spans = activity_spans(masked_events, gap_s, keys, time, first_at=min_raw_time)
    sessions = merge_spans(spans, gap_s, keys, first_at=min_raw_time)

    window = Window.partitionBy(*keys).orderBy("session_start")
    with_adjacent = sessions.withColumns(
        {
            "break_at": lag("session_end").over(window),
            "next_start": lead("session_start").over(window),
        }
    )
    inactivity_s = seconds_between("break_at", "session_start")
    return with_adjacent.where(
        "session_start IS NOT NULL OR next_start IS NULL"
    ).select(
        *keys,
        coalesce("break_at", "first_at").alias("marker_at"),
        inactivity_s.alias("gap_s"),
        add_seconds("break_at", inactivity_s).alias("resume_at"),
        col("session_start").alias("first_seen"),
        col("session_end").alias("last_seen"),
    )


def inactivity_breaks(
    events: DataFrame,
    gap_s: int = SESSION_GAP_S,
    keys: Sequence[str] = VIEWER_KEY,
    time: str = EVENT_TIME,
) -> DataFrame:
    """Return the keys, `break_at`, `gap_s` and `resume_at` of each gap of at least `gap_s`."""
    breaks = session_markers(events, gap_s, keys, time).where("gap_s IS NOT NULL")
    return breaks.select(
        *keys, col("marker_at").alias("break_at"), "gap_s", "resume_at"
    )


def pair_markers(markers: DataFrame, keys: Sequence[str] = VIEWER_KEY) -> DataFrame:
    """Add `next_marker_at`, the timestamp of the key's next strictly later marker."""
    window = Window.partitionBy(*keys).orderBy("first_seen")
    # Only the first two markers can tie, when a break starts at the key's first timestamp.
    next_marker = lead("marker_at").over(window)
    marker_after_next = lead("marker_at", 2).over(window)
    return markers.withColumn(
        "next_marker_at",
        when(next_marker > col("marker_at"), next_marker).otherwise(marker_after_next),
    )


def with_published_start(paired: DataFrame) -> DataFrame:
    """Add `session_start` and `is_open`, which flags rows with no later marker.

    `session_start` is null for a key's first row if that row is open.
    """
    is_open = col("next_marker_at").isNull()
    start = coalesce("resume_at", when(~is_open, col("marker_at")))
    return paired.withColumns({"session_start": start, "is_open": is_open})


def with_published_end(started: DataFrame) -> DataFrame:
    """Add `session_end`, the timestamp of the next marker.

    Open sessions use the later of `session_start` and `last_seen`, or null if they have no start.
    """
    open_session_end = when(
        all_not_null(["session_start"]), greatest("session_start", "last_seen")
    )
    return started.withColumn(
        "session_end", coalesce("next_marker_at", open_session_end)
    )


def with_published_duration(ended: DataFrame) -> DataFrame:
    """Add `duration_s`. A row between two breaks reports the pause before it, not its length."""
    preceding_gap = when(~col("is_open"), col("gap_s"))
    duration = seconds_between("session_start", "session_end")
    return ended.withColumn("duration_s", coalesce(preceding_gap, duration))


def split_at_midnight(sessions: DataFrame) -> DataFrame:
    """Explode each session into one row per UTC `watch_date` that it overlaps.

    `from_s` and `to_s` are the session's bounds in epoch seconds, clipped to that day.
    `day_end_s` is the midnight at the end of the day.
    """
    days = sequence(
        time_bucket("session_start", SECONDS_PER_DAY),
        time_bucket("session_end", SECONDS_PER_DAY),
    )
    day_start = col("day_no") * SECONDS_PER_DAY
    day_end = day_start + SECONDS_PER_DAY
    session_days = sessions.withColumn("day_no", explode(days)).withColumns(
        {
            "watch_date": date_from_unix_date(col("day_no").cast("int")),
            "from_s": greatest(unix_seconds("session_start"), day_start),
            "to_s": least(unix_seconds("session_end"), day_end),
            "day_end_s": day_end,
        }
    )
    return session_days.drop("day_no")
