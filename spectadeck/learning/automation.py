"""Score accounts for moderator review on signs of automation or account sharing.

There are no labelled accounts to train on, so each signal is an interpretable metric that a
moderator can verify, scaled to [0, 1]. Proportions use the lower bound of their confidence
interval, so that a few unusual picks do not cause a false positive.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_micros,
    when,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.time import SECONDS_PER_HOUR, MICROS_PER_SECOND, time_bucket
from spectadeck.functions.totals import max_aggregate
from spectadeck.operators.timeline import Timeline
from spectadeck.reports.watch_time import viewer_net_watch_time
from spectadeck.schema import DEAL, EVENT_TIME, SELECTION, VIEWER_KEY

REVIEW_THRESHOLD = 0.5

# A human cannot consistently read a hand and pick a card in under a second.
HUMAN_REACTION_S = 1.0
# Prior for the standard deviation of human log reaction time, and its weight in picks.
HUMAN_SPREAD = 0.6
PRIOR_PICKS = 2
# Non-overlapping watch time added to each account to smooth its overlap ratio.
PRIOR_WATCH_S = SECONDS_PER_HOUR
CONFIDENCE_Z = 2.5

_SCRIPTED_SIGNALS = ("too_fast", "too_regular", "same_slot")
_SHARED_ACCOUNT_SIGNALS = ("round_the_clock", "simultaneous")


def detect_automated_viewers(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Return each viewer's features, `scripted_score`, `shared_score` and review `reasons`."""
    features = (
        _compute_activity_features(events)
        .join(_compute_selection_features(events, hands), "user_id", "left")
        .join(viewer_net_watch_time(events), "user_id", "left")
        .fillna(0, subset=["picks", "sessions"])
    )
    picks = col("picks")
    smoothed_stddev = (picks * col("reaction_spread") + PRIOR_PICKS * HUMAN_SPREAD) / (
        picks + PRIOR_PICKS
    )
    overlap_ratio = col("overlap_seconds") / (col("gross_seconds") + PRIOR_WATCH_S)
    signals = {
        "too_fast": _linear_ramp(
            _wilson_lower_bound(col("fast_picks"), picks), 0.1, 0.7
        ),
        "too_regular": _linear_ramp(smoothed_stddev, 0.2, 0.02),
        "same_slot": _linear_ramp(
            _wilson_lower_bound(col("same_slot_picks"), picks), 0.5, 0.9
        ),
        "round_the_clock": _linear_ramp(col("busiest_day_hours"), 8, 16),
        "simultaneous": _linear_ramp(overlap_ratio, 0.1, 0.4),
    }
    reasons = array_compact(array(*(when(col(name) > 0, name) for name in signals)))
    return (
        features.withColumns(signals)
        .withColumns(
            {
                "scripted_score": _noisy_or(_SCRIPTED_SIGNALS),
                "shared_score": _noisy_or(_SHARED_ACCOUNT_SIGNALS),
            }
        )
        .select(
            "user_id",
            "event_count",
            "sessions",
            "picks",
            "typical_reaction_s",
            "reaction_spread",
            try_divide("same_slot_picks", "picks").alias("same_slot_share"),
            "busiest_day_hours",
            try_divide("overlap_seconds", "gross_seconds").alias("overlap_share"),
            "scripted_score",
            "shared_score",
            (greatest("scripted_score", "shared_score") >= REVIEW_THRESHOLD).alias(
                "needs_review"
            ),
            array_join(reasons, ",").alias("reasons"),
        )
    )


def _compute_activity_features(events: DataFrame) -> DataFrame:
    """Return each viewer's event count and maximum number of active clock hours in a UTC day."""
    return (
        events.groupBy(
            "user_id", time_bucket(EVENT_TIME, SECONDS_PER_HOUR).alias("hour")
        )
        .count()
        .groupBy("user_id", floor(col("hour") / 24))
        .agg(F.sum("count").alias("events"), count("hour").alias("hours"))
        .groupBy("user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.max("hours").alias("busiest_day_hours"),
        )
    )


def _compute_selection_features(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Compute per-viewer reaction time and slot statistics for picks directly after a deal."""
    play_events = events.where(has_type(DEAL, SELECTION) & all_not_null([EVENT_TIME]))
    # Zero reaction times are an artifact of whole-second timestamps, so they are excluded.
    elapsed = unix_micros(EVENT_TIME) - unix_micros(f"before.{EVENT_TIME}")
    reactions = (
        Timeline.of(play_events, VIEWER_KEY, [EVENT_TIME, "event_id"])
        .before(before=max_aggregate(struct(EVENT_TIME, "event_id", "message_type_id")))
        .rows.where(
            has_type(SELECTION)
            & (col("before.message_type_id") == DEAL)
            & (elapsed > 0)
        )
        .select(
            "user_id",
            col("before.event_id").alias("event_id"),
            col("selected_card_id").alias("card_id"),
            (elapsed / MICROS_PER_SECOND).alias("reaction_s"),
        )
    )
    slots = hands.groupBy("event_id", "card_id").agg(
        expr("min(if(match_end_card, -card_position, card_position))").alias("slot")
    )
    return (
        reactions.join(slots, ["event_id", "card_id"], "left")
        .groupBy("user_id", "slot")
        .agg(
            count("*").alias("n"),
            count_if(col("reaction_s") < HUMAN_REACTION_S).alias("fast"),
            expr("sum(ln(reaction_s))").alias("logs"),
            expr("sum(pow(ln(reaction_s), 2))").alias("squares"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("n").alias("picks"),
            F.sum("fast").alias("fast_picks"),
            expr("max(n) FILTER (WHERE slot IS NOT NULL)").alias("same_slot_picks"),
            expr("exp(sum(logs) / sum(n))").alias("typical_reaction_s"),
            expr(
                "sqrt(greatest(0, sum(squares) / sum(n) - pow(sum(logs) / sum(n), 2)))"
            ).alias("reaction_spread"),
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval for `successes` out of `trials`."""
    z = CONFIDENCE_Z
    margin = z * sqrt(try_divide(successes, trials) * (trials - successes) + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _linear_ramp(value: Column, zero_at: float, one_at: float) -> Column:
    """Scale `value` linearly from 0 at `zero_at` to 1 at `one_at` and clamp it. Null maps to 0."""
    return least(greatest((value - zero_at) / (one_at - zero_at), lit(0.0)), lit(1.0))


def _noisy_or(signals: Iterable[str]) -> Column:
    return 1 - reduce(mul, (1 - col(name) for name in signals))
