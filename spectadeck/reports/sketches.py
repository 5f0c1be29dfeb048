"""Approximate aggregations using fixed-size sketches, for when exact results are not required."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from spectadeck.functions.time import utc_date
from spectadeck.operators.joins import union_all
from spectadeck.operators.rounds import round_facts
from spectadeck.operators.sessions import viewing_sessions_corrected
from spectadeck.reports.audience import filter_dated_game_events
from spectadeck.schema import EVENT_TIME, Table

DAILY_SKETCHES = Table(
    "daily_viewer_sketches",
    {"game_id": "bigint", "day": "date", "event_count": "bigint", "viewers": "binary"},
    key=("game_id", "day"),
)

# 2**15 registers: at most 32 KiB per sketch, with a standard error of 0.6 percent.
SKETCH_BITS = 15

# Quantile estimates have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# With this many counters, the error in a key's estimated count is under 0.04 percent of all rows.
TRACKED_KEYS = 10_000
MAX_COUNT_ERROR = 0.0004
MERGE_GROUPS = 1024


def daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of viewers and an exact event count per game and UTC day."""
    return (
        filter_dated_game_events(events)
        .groupBy("game_id", utc_date(EVENT_TIME).alias("day"))
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("viewers"),
        )
    )


def unique_viewers_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct viewers per game by day, week and all time."""
    periods_sql = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL)"
    return (
        daily_sketches.selectExpr("*", f"{periods_sql} AS (grain, period_start)")
        .groupBy("game_id", "grain", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("viewers")).alias("viewers_estimate"),
        )
    )


def duration_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of session and round durations per game."""
    dfs_by_measure = {
        "session": viewing_sessions_corrected(events),
        "round": round_facts(events),
    }
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        union_all(
            df.select(lit(measure).alias("measure"), "game_id", "duration_s")
            for measure, df in dfs_by_measure.items()
        )
        .groupBy("measure", "game_id")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("duration_s", quantiles, RANK_ACCURACY).alias(
                "estimates"
            ),
        )
        .withColumn("by_percent", map_from_arrays(lit(list(percentiles)), "estimates"))
        .select("*", explode("by_percent").alias("pct", "estimate_s"))
        .select("measure", "game_id", "pct", "value_count", "estimate_s")
    )


def find_heavy_hitters(
    df: DataFrame, key_col: str, min_share: float = 0.005
) -> DataFrame:
    """Return the `key_col` values found in at least `min_share` of rows, with estimated counts.

    There are no false negatives, but values up to 2 * MAX_COUNT_ERROR below the threshold may
    also be returned.
    """
    if min_share <= 2 * MAX_COUNT_ERROR:
        raise ValueError(
            f"Shares up to {2 * MAX_COUNT_ERROR} are lost in the estimation error"
        )
    top_k = min(TRACKED_KEYS, int(1 / (min_share - 2 * MAX_COUNT_ERROR)))
    # Merge in two stages so that no single task receives the sketch of every input partition.
    return (
        df.groupBy(pmod(spark_partition_id(), MERGE_GROUPS))
        .agg(
            expr(f"approx_top_k_accumulate(`{key_col}`, {TRACKED_KEYS})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant because a global approx_top_k_combine fails on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {TRACKED_KEYS})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .withColumn("top", expr(f"approx_top_k_estimate(sketch, {top_k})"))
        .select(inline("top").alias("key_id", "rows_estimate"), "total_rows")
        .where(
            col("rows_estimate") >= (min_share - MAX_COUNT_ERROR) * col("total_rows")
        )
    )
