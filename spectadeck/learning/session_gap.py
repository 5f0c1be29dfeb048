"""Estimate each game's session inactivity threshold from the gaps between a viewer's events.

On a log scale the gap distribution is bimodal: seconds to minutes within a session, and hours to
days between sessions. Otsu's method separates the modes, and the threshold is set at the density
minimum between them, where changing it affects the fewest viewers. The density counts viewers
rather than gaps so that one very active account cannot skew the threshold for a whole game.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    floor,
    lead,
    log2,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from spectadeck.functions.time import seconds_between
from spectadeck.functions.totals import max_aggregate
from spectadeck.operators.sessions import SESSION_GAP_S
from spectadeck.operators.timeline import Timeline
from spectadeck.reports.audience import filter_dated_game_events
from spectadeck.schema import EVENT_TIME, VIEWER_KEY

BINS_PER_DOUBLING = 4
# Half-width, in bins, of the rolling sum used to find the density minimum.
SMOOTHING_BINS = 3


def learn_session_gap(events: DataFrame) -> DataFrame:
    """Return the inactivity threshold and gap statistics for each game that has gaps.

    `typical_step_s` is the geometric mean of gaps below `threshold_s`. `typical_absence_s` is the
    geometric mean of the remaining gaps, and `breaks` is their count. All four are null if the
    gaps are too similar to split. `standard_breaks` counts gaps of at least `SESSION_GAP_S`.
    """
    game_window = Window.partitionBy("game_id")
    preceding_window = game_window.orderBy("bin").rowsBetween(
        Window.unboundedPreceding, -1
    )
    smoothing_window = game_window.orderBy("bin").rowsBetween(
        -SMOOTHING_BINS, SMOOTHING_BINS - 1
    )
    weighted_midpoint = col("gaps") * (col("bin") + 0.5)

    # Each bin's lower edge is a candidate threshold that splits the gaps into two classes.
    candidates = (
        _build_gap_histogram(events)
        .withColumns(
            {
                "below": F.sum("gaps").over(preceding_window),
                "mass_below": F.sum(weighted_midpoint).over(preceding_window),
                "density": F.sum("viewers").over(smoothing_window),
            }
        )
        .withColumn("above", F.sum("gaps").over(game_window) - col("below"))
        .withColumns(
            {
                "low": try_divide("mass_below", "below"),
                "high": try_divide(
                    F.sum(weighted_midpoint).over(game_window) - col("mass_below"),
                    "above",
                ),
            }
        )
    )
    between_class_variance = expr("pow(high - low, 2) * below * above")
    valley_sort_key = when(
        expr("bin BETWEEN humps.low AND humps.high"),
        expr("(density, abs(bin - humps.bin), bin)"),
    )
    with_threshold = candidates.withColumn(
        "humps",
        max_by(struct("bin", "low", "high"), between_class_variance).over(game_window),
    ).withColumn("valley", min_by("bin", valley_sort_key).over(game_window))

    is_break = expr("bin >= valley")

    def geometric_mean_gap(condition: Column) -> Column:
        return _bin_edge_s(
            try_divide(
                F.sum(when(condition, weighted_midpoint)),
                F.sum(when(condition, col("gaps"))),
            )
        )

    per_game = with_threshold.groupBy("game_id", "valley").agg(
        ceil(_bin_edge_s(col("valley"))).alias("threshold_s"),
        geometric_mean_gap(~is_break).alias("typical_step_s"),
        geometric_mean_gap(is_break).alias("typical_absence_s"),
        F.sum(when(is_break, col("gaps"))).alias("breaks"),
        expr("sum(if(bin >= 0, gaps, 0))").alias("standard_breaks"),
        F.sum("gaps").alias("gap_count"),
    )
    return per_game.drop("valley")


def _build_gap_histogram(events: DataFrame) -> DataFrame:
    """Count gaps and viewers per game and log-scale `bin`, including empty bins.

    Bin 0 starts at `SESSION_GAP_S`.
    """
    counts = (
        Timeline.of(
            filter_dated_game_events(events), VIEWER_KEY, [EVENT_TIME, "event_id"]
        )
        .before(previous_at=max_aggregate(EVENT_TIME))
        .rows.withColumn("gap_s", seconds_between("previous_at", EVENT_TIME))
        .where("gap_s > 0")
        .withColumn(
            "bin", floor(log2(col("gap_s") / SESSION_GAP_S) * BINS_PER_DOUBLING)
        )
        .groupBy("game_id", "bin")
        .agg(count("*").alias("gaps"), count_distinct("user_id").alias("viewers"))
    )
    next_nonempty_bin = lead("bin").over(Window.partitionBy("game_id").orderBy("bin"))
    return (
        counts.withColumn("last_bin", coalesce(next_nonempty_bin - 1, "bin"))
        .selectExpr("*", "explode(sequence(bin, last_bin)) AS filled_bin")
        .selectExpr(
            "game_id",
            "filled_bin AS bin",
            "if(filled_bin = bin, gaps, 0) AS gaps",
            "if(filled_bin = bin, viewers, 0) AS viewers",
        )
    )


def _bin_edge_s(bin_index: Column) -> Column:
    return SESSION_GAP_S * F.pow(2, bin_index / BINS_PER_DOUBLING)
