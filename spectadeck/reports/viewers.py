"""Reports on individual viewers: points, streaks, bursts and overall profiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from spectadeck.functions.events import all_not_null, has_type, points_won
from spectadeck.functions.time import (
    SECONDS_PER_MINUTE,
    add_seconds,
    time_bucket,
    utc_date,
)
from spectadeck.functions.totals import count_aggregate, sum_aggregate
from spectadeck.operators.joins import union_all
from spectadeck.operators.rounds import round_facts
from spectadeck.operators.sessions import viewing_sessions_corrected
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import EVENT_TIME, FAILURE, SEASON_KEY, SUCCESS, VIEWER_KEY
from spectadeck.sources.scratch import saved

_EVENT_ORDER = (EVENT_TIME, "event_id")


def season_leaderboard(events: DataFrame, max_rank: int = 100) -> DataFrame:
    """Return viewers ranked `max_rank` or better by points in each season; ties share a rank."""
    scores = (
        events.where(has_type(SUCCESS) & all_not_null(SEASON_KEY))
        .groupBy(*SEASON_KEY, "user_id")
        .agg(F.sum(points_won()).alias("points"), count("*").alias("successes"))
    )
    # Rank distinct scores rather than viewers to keep the window small even with many ties.
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(desc("points"))
    top_scores = (
        scores.groupBy(*SEASON_KEY, "points")
        .agg(count("successes").alias("viewers"))
        .withColumn("score_no", row_number().over(rank_window))
        .where(col("score_no") <= max_rank)
        .withColumn(
            "points_rank", F.sum("viewers").over(rank_window) - col("viewers") + 1
        )
        .where(col("points_rank") <= max_rank)
    )
    return scores.join(top_scores, [*SEASON_KEY, "points"]).select(
        *SEASON_KEY, "user_id", "points", "successes", "points_rank"
    )


def running_points(events: DataFrame) -> DataFrame:
    """Return each timestamped win with the viewer's cumulative season wins and points."""
    wins = events.where(has_type(SUCCESS) & all_not_null([EVENT_TIME]))
    return (
        Timeline.of(wins.withColumn("points", points_won()), VIEWER_KEY, _EVENT_ORDER)
        .up_to(win_no=count_aggregate(), total_points=sum_aggregate("points"))
        .rows.select(
            "event_id", *SEASON_KEY, "user_id", "win_no", "points", "total_points"
        )
    )


def winning_streaks(events: DataFrame) -> DataFrame:
    """Return the longest winning streak (earliest on ties) and current streak per viewer key."""
    outcomes = events.where(has_type(SUCCESS, FAILURE) & all_not_null([EVENT_TIME]))
    won_at = when(has_type(SUCCESS), col(EVENT_TIME))
    # Gaps and islands: all successes in a streak share the same cumulative failure count.
    streaks = (
        Timeline.of(outcomes, VIEWER_KEY, _EVENT_ORDER)
        .up_to(failures=count_aggregate(has_type(FAILURE)))
        .rows.groupBy(*VIEWER_KEY, "failures")
        .agg(
            count(won_at).alias("wins"),
            F.min(won_at).alias("began"),
            F.max(won_at).alias("ended"),
        )
    )
    return streaks.groupBy(*SEASON_KEY, "user_id").agg(
        F.max("wins").alias("longest_streak"),
        expr("max_by(began, (wins, -failures))").alias("streak_start"),
        expr("max_by(ended, (wins, -failures))").alias("streak_end"),
        max_by("wins", "failures").alias("current_streak"),
    )


def burst_viewers(
    events: DataFrame, min_events: int = 30, window_s: int = SECONDS_PER_MINUTE
) -> DataFrame:
    """Find viewers with at least `min_events` events in a trailing window of `window_s` seconds."""
    bucketed_events = events.where(all_not_null([EVENT_TIME])).select(
        "user_id", EVENT_TIME, time_bucket(EVENT_TIME, window_s).alias("slot")
    )
    # A burst spans at most two adjacent time buckets, so one contains at least half its events.
    # Only those buckets and their neighbours need an exact count.
    candidate_buckets = (
        bucketed_events.groupBy("user_id", "slot")
        .count()
        .where(col("count") >= math.ceil(min_events / 2))
        .selectExpr("user_id", "explode(sequence(slot - 1, slot + 1)) AS slot")
    )
    increments = saved(
        bucketed_events.join(candidate_buckets, ["user_id", "slot"], "left_semi")
        .groupBy("user_id", EVENT_TIME)
        .agg(count("*").alias("change"))
    )
    decrements = increments.withColumns(
        {EVENT_TIME: add_seconds(EVENT_TIME, window_s), "change": -col("change")}
    )
    return (
        Timeline.of(
            union_all([increments, decrements]), ["user_id"], [EVENT_TIME, "change"]
        )
        .up_to(burst=sum_aggregate("change"))
        .rows.where(f"change > 0 AND burst >= {min_events}")
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_events"),
            min_by(EVENT_TIME, struct(-col("burst"), EVENT_TIME)).alias("peak_at"),
            F.sum("change").alias("burst_events"),
        )
    )


def viewer_profiles(events: DataFrame) -> DataFrame:
    """Return one summary row per viewer, across all games and seasons."""
    daily_game_stats = events.groupBy(
        "user_id", "game_id", utc_date(EVENT_TIME).alias("day")
    ).agg(
        count("*").alias("events"),
        F.min(EVENT_TIME).alias("first_seen"),
        F.max(EVENT_TIME).alias("last_seen"),
        F.sum(points_won()).alias("points"),
    )
    activity_stats = (
        daily_game_stats.repartition("user_id")
        .withColumn(
            "game_events",
            F.sum("events").over(Window.partitionBy("user_id", "game_id")),
        )
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            count_distinct("day").alias("active_days"),
            F.sum("points").alias("points"),
            expr(
                "min_by(game_id, (-game_events, game_id)) FILTER (WHERE game_id IS NOT NULL)"
            ).alias("main_game_id"),
        )
    )
    session_stats = (
        viewing_sessions_corrected(events)
        .groupBy("user_id")
        .agg(count("*").alias("sessions"), F.sum("duration_s").alias("watch_seconds"))
    )
    round_counts = (
        round_facts(events).groupBy("user_id").agg(count("*").alias("rounds"))
    )
    return (
        activity_stats.join(session_stats, "user_id", "left")
        .join(round_counts, "user_id", "left")
        .fillna(0, subset=["sessions", "watch_seconds", "rounds"])
        .select(
            "user_id",
            "event_count",
            "first_seen",
            "last_seen",
            "active_days",
            "sessions",
            "watch_seconds",
            "rounds",
            "points",
            "main_game_id",
        )
    )
