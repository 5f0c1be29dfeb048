"""Forecast daily viewers per game as an exponentially weighted level times weekday seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, date_add, date_diff, expr, lit, pmod

from spectadeck.functions.time import utc_date
from spectadeck.reports.audience import filter_dated_game_events
from spectadeck.schema import EVENT_TIME

# The level tracks roughly the last two weeks; seasonality is more stable and uses a longer window.
LEVEL_DECAY_PER_WEEK = 0.4
SEASONALITY_WEEKS = 8


def count_daily_viewers(events: DataFrame) -> DataFrame:
    """Count distinct viewers per game and UTC `day`, omitting days with no viewers."""
    return (
        filter_dated_game_events(events)
        .groupBy("game_id", utc_date(EVENT_TIME).alias("day"))
        .agg(count_distinct("user_id").alias("viewers"))
    )


def forecast(
    daily_viewers: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Predict `forecast_viewers` per game and `forecast_date` from the days before `first_day`."""
    # Weekdays are numbered relative to `first_day`. Days with no viewers have no row, so they
    # correctly contribute zero to the sums.
    by_weekday = (
        daily_viewers.withColumn("offset", date_diff("day", lit(first_day)))
        .where("offset < 0")
        .withColumn("weeks_ago", expr("(-offset - 1) div 7"))
        .groupBy("game_id", expr("pmod(offset, 7)").alias("weekday"))
        .agg(
            expr(f"sum(if(weeks_ago < {SEASONALITY_WEEKS}, viewers, 0))").alias(
                "usual"
            ),
            expr(f"sum(viewers * pow({LEVEL_DECAY_PER_WEEK}, weeks_ago))").alias(
                "recent"
            ),
            F.max("weeks_ago").alias("oldest_week"),
        )
    )
    total_weight = (1 - F.pow(LEVEL_DECAY_PER_WEEK, F.max("oldest_week") + 1)) / (
        1 - LEVEL_DECAY_PER_WEEK
    )
    horizon = (
        by_weekday.groupBy("game_id")
        .agg(
            (F.sum("recent") / total_weight).alias("per_week"),
            F.sum("usual").alias("all_usual"),
        )
        .withColumn("ahead", expr(f"explode(sequence(0, {horizon_days - 1}))"))
        .withColumn("weekday", expr("pmod(ahead, 7)"))
    )
    return horizon.join(by_weekday, ["game_id", "weekday"], "left").select(
        "game_id",
        date_add(lit(first_day), "ahead").alias("forecast_date"),
        expr("per_week * (coalesce(usual, 0) + 1) / (all_usual + 7)").alias(
            "forecast_viewers"
        ),
    )


def backtest(
    daily_viewers: DataFrame, first_day: date, horizon_days: int = 14
) -> DataFrame:
    """Join the forecast to actuals and a seasonal naive baseline from the last training week."""
    start = lit(first_day)
    baseline_date = date_add(start, pmod(date_diff("forecast_date", start), 7) - 7)
    actual = daily_viewers.toDF("game_id", "forecast_date", "actual_viewers")
    baseline = daily_viewers.toDF("game_id", "baseline_date", "baseline_viewers")
    return (
        forecast(daily_viewers, first_day, horizon_days)
        .withColumn("baseline_date", baseline_date)
        .join(actual, ["game_id", "forecast_date"], "left")
        .join(baseline, ["game_id", "baseline_date"], "left")
        .fillna(0, subset=["actual_viewers", "baseline_viewers"])
        .select(*actual.columns, "baseline_viewers", "forecast_viewers")
    )
