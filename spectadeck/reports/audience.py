"""Audience reports: retention, active viewers, season overlap and conversion funnels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lead,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.time import (
    SECONDS_PER_DAY,
    add_seconds,
    utc_date,
    utc_week_start,
)
from spectadeck.functions.totals import min_aggregate
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import DEAL, EVENT_TIME, SEASON_KEY, SELECTION, SUCCESS

_GAME_VIEWER_KEY = ("user_id", "game_id")


def filter_dated_game_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null event time and `game_id`."""
    return events.where(all_not_null([EVENT_TIME, "game_id"]))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention per game, with cohorts defined by viewers' first active week."""
    cohort_window = Window.partitionBy("game_id", "cohort_week")
    return (
        filter_dated_game_events(events)
        .select(*_GAME_VIEWER_KEY, utc_week_start(EVENT_TIME).alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*_GAME_VIEWER_KEY))
        )
        .withColumn("week_no", expr("int(date_diff(week, cohort_week) div 7)"))
        .groupBy("game_id", "cohort_week", "week_no")
        .agg(count("*").alias("viewers"))
        # Every member is active in week 0, so the maximum weekly count is the cohort size.
        .withColumn("cohort_size", F.max("viewers").over(cohort_window))
        .withColumn("retention", expr("viewers / cohort_size"))
    )


def rolling_active_viewers(events: DataFrame) -> DataFrame:
    """Compute exact new, daily, 7-day and 28-day viewer counts per game and active day.

    Each active day adds 1 to the rolling counts, which is subtracted on the viewer's next active
    day or when the window expires, whichever comes first. A cumulative sum of these deltas avoids
    one distinct count per window.
    """
    viewer_window = Window.partitionBy(*_GAME_VIEWER_KEY).orderBy("day")
    deltas_expr = """
        stack(3,
              day,                      int(is_first), 1,  1,  1,
              least(day + 7, next_day),  0,            0, -1,  0,
              least(day + 28, next_day), 0,            0,  0, -1)
        AS (activity_date, new_viewers, viewers_1d, viewers_7d, viewers_28d)
    """
    count_columns = ("new_viewers", "viewers_1d", "viewers_7d", "viewers_28d")
    cumulative_window = Window.partitionBy("game_id").orderBy("activity_date")
    return (
        filter_dated_game_events(events)
        .select(*_GAME_VIEWER_KEY, utc_date(EVENT_TIME).alias("day"))
        .distinct()
        .withColumn("is_first", row_number().over(viewer_window) == 1)
        .withColumn("next_day", lead("day").over(viewer_window))
        .selectExpr("game_id", deltas_expr)
        .groupBy("game_id", "activity_date")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("viewers_7d", "viewers_28d")
            }
        )
        .where("viewers_1d > 0")
    )


def season_audience_overlap(events: DataFrame) -> DataFrame:
    """Compute shared viewers and Jaccard similarity for each overlapping pair of game seasons."""
    viewer_seasons = (
        events.where(all_not_null(SEASON_KEY)).select("user_id", *SEASON_KEY).distinct()
    )
    season = struct("game_id", "season_id")
    audience_sizes = viewer_seasons.groupBy(season.alias("audience")).agg(
        count("*").alias("viewers")
    )
    # Pre-aggregate viewers by the set of seasons they watched. Pairs are generated once per
    # distinct set, so their number scales with the seasons rather than with the audience size.
    overlap_counts = (
        viewer_seasons.groupBy("user_id")
        .agg(sort_array(collect_list(season)).alias("watched"))
        .where("size(watched) > 1")
        .groupBy("watched")
        .count()
        .select("*", posexplode("watched").alias("place", "a"))
        .withColumn("b", expr("explode(slice(watched, place + 2, size(watched)))"))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("shared_viewers"))
    )
    return (
        overlap_counts.join(audience_sizes.toDF("a", "viewers_a"), "a")
        .join(audience_sizes.toDF("b", "viewers_b"), "b")
        .selectExpr(
            "a.game_id AS game_id_a",
            "a.season_id AS season_id_a",
            "b.game_id AS game_id_b",
            "b.season_id AS season_id_b",
            "viewers_a",
            "viewers_b",
            "shared_viewers",
            "shared_viewers / (viewers_a + viewers_b - shared_viewers) AS jaccard",
        )
    )


def viewer_funnel(events: DataFrame) -> DataFrame:
    """Count the viewers reaching each funnel step, per game and week of first deal.

    The steps are deal, selection, win, and a return at least one day after the win.
    """
    event_time = col(EVENT_TIME)
    # Type codes break timestamp ties in funnel order: deal, selection, success.
    order_by = [EVENT_TIME, "message_type_id", "event_id"]
    game_events = filter_dated_game_events(events).select(*_GAME_VIEWER_KEY, *order_by)
    step_times = (
        Timeline.of(game_events, _GAME_VIEWER_KEY, order_by)
        .for_chaining()
        .up_to(dealt_at=min_aggregate(when(has_type(DEAL), event_time)))
        .where("dealt_at IS NOT NULL")
        .up_to(selected_at=min_aggregate(when(has_type(SELECTION), event_time)))
        .rows.groupBy(*_GAME_VIEWER_KEY, "dealt_at")
        .agg(
            F.min("selected_at").alias("selected_at"),
            F.min(
                when(has_type(SUCCESS) & all_not_null(["selected_at"]), event_time)
            ).alias("won_at"),
            F.max(event_time).alias("last_seen"),
        )
    )
    return step_times.groupBy(
        "game_id", utc_week_start("dealt_at").alias("cohort_week")
    ).agg(
        count("*").alias("dealt_viewers"),
        count("selected_at").alias("selecting_viewers"),
        count("won_at").alias("winning_viewers"),
        count_if(col("last_seen") >= add_seconds("won_at", SECONDS_PER_DAY)).alias(
            "returning_viewers"
        ),
    )
