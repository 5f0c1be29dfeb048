"""Watch time and concurrency reports based on the corrected sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
)

from spectadeck.functions.events import all_not_null
from spectadeck.functions.time import seconds_between
from spectadeck.operators.joins import union_all
from spectadeck.operators.sessions import (
    activity_spans,
    merge_spans,
    match_published_to_true_sessions,
    split_at_midnight,
    viewing_sessions_corrected,
)
from spectadeck.schema import EVENT_TIME, SEASON_KEY, VIEWER_KEY

CANDIDATE_GAPS_S = (300, 900, 1800, 3600, 28800)


def daily_watch_time(events: DataFrame) -> DataFrame:
    """Aggregate sessions, distinct viewers and seconds watched per game and UTC day."""
    return (
        split_at_midnight(viewing_sessions_corrected(events))
        .groupBy("game_id", "watch_date")
        .agg(
            count("*").alias("sessions"),
            count_distinct("user_id").alias("viewers"),
            expr("sum(to_s - from_s)").alias("watch_seconds"),
        )
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return peak session concurrency per game and UTC day, and the first second it was reached.

    Start and end deltas are pre-aggregated per second, limiting each day's sweep to 86,400 steps.
    """
    game_day_key = ("game_id", "watch_date")
    concurrency = F.sum("change").over(
        Window.partitionBy(*game_day_key).orderBy("second")
    )
    return (
        split_at_midnight(viewing_sessions_corrected(events))
        .selectExpr(
            *game_day_key, "stack(2, from_s, 1, to_s + 1, -1) AS (second, change)"
        )
        .groupBy(*game_day_key, "second")
        .agg(F.sum("change").alias("change"))
        .withColumn("live", concurrency)
        .groupBy(*game_day_key)
        .agg(
            F.max("live").alias("peak_sessions"),
            expr("timestamp_seconds(max_by(second, (live, -second)))").alias("peak_at"),
        )
    )


def viewer_net_watch_time(events: DataFrame) -> DataFrame:
    """Compute gross and net seconds watched per viewer; net counts overlapping time once."""
    preceding_sessions_window = (
        Window.partitionBy("user_id", "watch_date")
        .orderBy("from_s")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        split_at_midnight(viewing_sessions_corrected(events))
        .withColumn("covered_to_s", F.max("to_s").over(preceding_sessions_window))
        .groupBy("user_id")
        .agg(
            expr("count_if(from_s = unix_seconds(session_start))").alias("sessions"),
            expr("sum(to_s - from_s)").alias("gross_seconds"),
            expr("sum(greatest(0, to_s - greatest(from_s, covered_to_s)))").alias(
                "net_seconds"
            ),
        )
        .withColumn("overlap_seconds", expr("gross_seconds - net_seconds"))
    )


def session_gap_sensitivity(
    events: DataFrame, gaps_s: Sequence[int] = CANDIDATE_GAPS_S
) -> DataFrame:
    """Compute session counts and durations per game and inactivity timeout in a single scan."""
    spans = (
        activity_spans(events.where(all_not_null([EVENT_TIME])), min(gaps_s))
        # Repartition before the explode so that all timeouts share one shuffle.
        .repartition(*VIEWER_KEY).withColumn("gap_s", explode(lit(sorted(set(gaps_s)))))
    )
    return (
        merge_spans(spans, col("gap_s"), [*VIEWER_KEY, "gap_s"])
        .groupBy("gap_s", "game_id")
        .agg(
            count("*").alias("sessions"),
            expr("count_if(event_count = 1)").alias("single_event_sessions"),
            F.sum("duration_s").alias("total_seconds"),
            F.max("duration_s").alias("longest_s"),
        )
    )


def session_mode_comparison(events: DataFrame) -> DataFrame:
    """Reconcile published sessions against corrected sessions, per season and game."""
    published = match_published_to_true_sessions(events).withColumns(
        {
            "is_published": lit(True),
            "true_s": seconds_between("first_seen", "last_seen"),
        }
    )
    # Sessions with a null in the viewer key have no counterpart in the published table.
    unpublished = viewing_sessions_corrected(
        events.where(~all_not_null(VIEWER_KEY))
    ).selectExpr(*SEASON_KEY, "duration_s AS true_s")
    match_condition = (
        "session_start = first_seen AND session_end = last_seen AND duration_s = true_s"
    )
    return (
        union_all([published, unpublished])
        .groupBy(*SEASON_KEY)
        .agg(
            count("is_published").alias("published_rows"),
            expr("count_if(is_published AND session_start IS NULL)").alias("null_rows"),
            F.sum("duration_s").alias("published_seconds"),
            count("true_s").alias("corrected_rows"),
            F.sum("true_s").alias("corrected_seconds"),
            count_if(expr(match_condition)).alias("agreeing_rows"),
        )
        .fillna(0, subset=["published_seconds", "corrected_seconds"])
    )
