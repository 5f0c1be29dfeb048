"""Reports on prediction rounds: outcomes, timing and abandonment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    lit,
    sequence,
    struct,
    when,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.text import normalize_label
from spectadeck.functions.time import seconds_between, time_bucket, utc_week_start
from spectadeck.functions.totals import (
    count_aggregate,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)
from spectadeck.operators.joins import join_null_safe, union_all
from spectadeck.operators.rounds import round_facts
from spectadeck.operators.sessions import SESSION_GAP_S, viewing_sessions_corrected
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import (
    DEAL,
    EVENT_TIME,
    FAILURE,
    OUTCOMES,
    SEASON_KEY,
    SELECTION,
    SESSIONS,
    SUCCESS,
    VIEWER_KEY,
)


def rounds_per_session(events: DataFrame) -> DataFrame:
    """Count the rounds started in each session and how many of them ended after the session."""
    # A round's start time matches an existing event, so it can be sessionized as an extra event
    # without changing any session boundary.
    rounds = round_facts(events).selectExpr(
        *VIEWER_KEY,
        f"round_start AS {EVENT_TIME}",
        "round_end",
        "outcome_type",
        "redeal_count",
    )
    sessions = viewing_sessions_corrected(
        union_all([events.select(*VIEWER_KEY, EVENT_TIME), rounds]),
        rounds=count_aggregate(all_not_null(["round_end"])),
        won_rounds=count_aggregate(col("outcome_type") == SUCCESS),
        redeals=sum_aggregate("redeal_count"),
        last_round_end=max_aggregate("round_end"),
    )
    return sessions.selectExpr(
        *SESSIONS.key,
        "session_end",
        "rounds",
        "won_rounds",
        "redeals",
        # A viewer's rounds never overlap, so only the last round can end after the session.
        "if(last_round_end > session_end, 1L, 0L) AS spilled_rounds",
    )


def abandoned_rounds(events: DataFrame) -> DataFrame:
    """Return sessions that end with open deals, which have no later outcome in that session."""

    def event_time_if_type(*event_types: int) -> Column:
        return when(has_type(*event_types), col(EVENT_TIME))

    def to_bucket(time_col: Column | str) -> Column:
        return time_bucket(time_col, SESSION_GAP_S)

    is_open_deal = coalesce(col("dealt_at") > col("last_outcome_at"), lit(True))
    candidate_buckets = sequence(
        to_bucket(coalesce("last_outcome_at", "session_start")), to_bucket("dealt_at")
    )
    abandoned_session_buckets = (
        viewing_sessions_corrected(
            events,
            dealt_at=max_aggregate(event_time_if_type(DEAL)),
            last_selection_at=max_aggregate(event_time_if_type(SELECTION)),
            last_outcome_at=max_aggregate(event_time_if_type(*OUTCOMES)),
        )
        .where(all_not_null(["dealt_at"]) & is_open_deal)
        .withColumn("slot", explode(candidate_buckets))
        .drop("dealt_at")
    )
    deals = events.where(has_type(DEAL) & all_not_null([EVENT_TIME])).select(
        *VIEWER_KEY,
        to_bucket(EVENT_TIME).alias("slot"),
        "event_id",
        col(EVENT_TIME).alias("dealt_at"),
    )
    return (
        join_null_safe(deals, abandoned_session_buckets, [*VIEWER_KEY, "slot"])
        .where(is_open_deal)
        .groupBy(*SESSIONS.key)
        .agg(
            count("*").alias("open_deals"),
            expr("min_by(event_id, (dealt_at, event_id))").alias("first_open_id"),
            F.min("dealt_at").alias("first_open_at"),
            expr("count_if(last_selection_at >= dealt_at) > 0").alias("had_selection"),
        )
    )


def round_outcome_rollup(events: DataFrame) -> DataFrame:
    """Roll up rounds by game, season and outcome, from `group_level` 3 (detail) to 0 (total)."""
    rollup_cols = ("game_id", "season_id", "outcome")
    viewer_totals = (
        round_facts(events)
        .groupBy(*rollup_cols, "user_id")
        .agg(
            count("*").alias("played"),
            F.sum("duration_s").alias("seconds"),
            F.sum("redeal_count").alias("redeals"),
        )
    )
    rolled_up = viewer_totals.rollup(*rollup_cols).agg(
        (len(rollup_cols) - bit_count(grouping_id())).alias("group_level"),
        F.sum("played").alias("rounds"),
        count_distinct("user_id").alias("viewers"),
        expr("sum(seconds) / sum(played)").alias("avg_duration_s"),
        expr("sum(redeals) / sum(played)").alias("avg_redeals"),
    )
    return rolled_up.select(
        "group_level",
        *rollup_cols,
        "rounds",
        "viewers",
        "avg_duration_s",
        "avg_redeals",
    )


def redeal_success_rates(events: DataFrame) -> DataFrame:
    """Compute the round success rate per game and re-deal count."""
    return (
        round_facts(events)
        .groupBy("game_id", "redeal_count")
        .agg(
            count("*").alias("rounds"),
            count_if(col("selection_count") > 0).alias("with_selection"),
            count_if(col("outcome_type") == SUCCESS).alias("won_rounds"),
            count_if(col("outcome_type") == FAILURE).alias("lost_rounds"),
        )
        .withColumn(
            "success_rate", expr("try_divide(won_rounds, won_rounds + lost_rounds)")
        )
    )


def time_to_selection(events: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of the time to a round's first selection.

    Wait times are whole seconds, so ranks come from a histogram, which avoids sorting all the
    rounds in a season.
    """
    season_window = Window.partitionBy(*SEASON_KEY)
    histogram = (
        round_facts(events)
        .withColumn("wait_s", seconds_between("round_start", "first_selection_at"))
        .groupBy(*SEASON_KEY, "wait_s")
        .agg(count("*").alias("rounds"), count("wait_s").alias("waits"))
        .withColumns(
            {
                "waits_so_far": F.sum("waits").over(season_window.orderBy("wait_s")),
                "all_waits": F.sum("waits").over(season_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return expr(
            f"min(wait_s) FILTER (WHERE 100 * waits_so_far >= {percent} * all_waits)"
        )

    return histogram.groupBy(*SEASON_KEY).agg(
        F.sum("rounds").alias("rounds"),
        F.sum("waits").alias("with_selection"),
        percentile(50).alias("median_s"),
        percentile(90).alias("p90_s"),
    )


def event_type_transitions(events: DataFrame) -> DataFrame:
    """Compute in-session event type transition probabilities per game, including session ends."""
    events_with_next = (
        Timeline.of(
            events.where(all_not_null([EVENT_TIME])),
            VIEWER_KEY,
            [EVENT_TIME, "event_id"],
        )
        .after(
            following=min_aggregate(struct(EVENT_TIME, "event_id", "message_type_id"))
        )
        .rows.withColumn(
            "gap_s", seconds_between(EVENT_TIME, f"following.{EVENT_TIME}")
        )
    )
    is_same_session = coalesce(col("gap_s") < SESSION_GAP_S, lit(False))
    transitions = events_with_next.groupBy(
        "game_id",
        col("message_type_id").alias("from_type"),
        when(is_same_session, col("following.message_type_id")).alias("to_type"),
        (~is_same_session).alias("ends_session"),
    ).agg(
        count("*").alias("transitions"),
        avg(when(is_same_session, col("gap_s"))).alias("avg_gap_s"),
    )
    from_type_total = F.sum("transitions").over(
        Window.partitionBy("game_id", "from_type")
    )
    return transitions.select(
        "game_id",
        "from_type",
        "to_type",
        "ends_session",
        "transitions",
        (col("transitions") / from_type_total).alias("probability"),
        "avg_gap_s",
    )


def outcome_reasons(events: DataFrame) -> DataFrame:
    """Count outcome events per game, week and reason, with one column per outcome type."""
    return (
        events.where(has_type(*OUTCOMES) & all_not_null([EVENT_TIME]))
        .groupBy(
            "game_id",
            utc_week_start(EVENT_TIME).alias("week_start"),
            normalize_label("reason").alias("reason"),
        )
        .agg(
            *(
                count_if(has_type(type_id)).alias(f"type_{type_id}")
                for type_id in OUTCOMES
            ),
            count_distinct("user_id").alias("viewers"),
        )
    )
