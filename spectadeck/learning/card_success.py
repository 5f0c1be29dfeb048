"""Predict the probability that a viewer's selected card succeeds.

Most cards and viewers have few trials, and a new season's cards have none. The model therefore
uses hierarchical shrinkage: each card's success rate is smoothed toward the rate for its type and
level, which is smoothed toward the global rate. A regularized per-viewer effect is then added to
the log-odds. Each component is fitted with a single aggregation.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, expr, greatest, least, lit

from spectadeck.functions.time import utc_midnight
from spectadeck.learning.ratings import sum_trials, count_trials
from spectadeck.schema import EVENT_TIME, Table
from spectadeck.sources.scratch import cached
from spectadeck.sources.warehouse import Warehouse

BASE_LOG_ODDS = Table("success_model_base", {"log_odds": "double"})
CARD_LOG_ODDS = Table(
    "success_model_cards", {"card_id": "bigint", "log_odds": "double"}
)
VIEWER_EFFECTS = Table(
    "success_model_viewers", {"user_id": "bigint", "shift": "double"}
)

# Weight of the prior rate, as a pseudo-count of trials.
PRIOR_TRIALS = 20
# Precision of the normal prior on the viewer effect.
VIEWER_PRECISION = 5.0
# Keeps probabilities strictly between 0 and 1.
MAX_LOG_ODDS = 15.0


def train(
    events: DataFrame, cards: DataFrame, cutoff: date, warehouse: Warehouse
) -> None:
    """Fit the model to the trials before `cutoff`, and store it as three tables."""
    with cached(
        count_trials(events.where(col(EVENT_TIME) < utc_midnight(cutoff)))
    ) as counts:
        trials, successes = sum_trials(counts).fillna(0).first()
        base_rate = (successes + 1) / (trials + 2)
        base_log_odds = lit(math.log(base_rate / (1 - base_rate))).alias("log_odds")
        warehouse.replace(
            BASE_LOG_ODDS,
            warehouse.spark.range(1, numPartitions=1).select(base_log_odds),
        )

        group_window = Window.partitionBy("card_type", "card_level")
        group_rate = _smoothed_rate(
            F.sum("successes").over(group_window),
            F.sum("trials").over(group_window),
            base_rate,
        )
        card_log_odds = (
            cards.join(sum_trials(counts, "card_id"), "card_id", "full")
            .fillna(0, subset=["trials", "successes"])
            .withColumn(
                "rate", _smoothed_rate(col("successes"), col("trials"), group_rate)
            )
            .withColumn("log_odds", expr("ln(rate / (1 - rate))"))
        )
        warehouse.replace(CARD_LOG_ODDS, card_log_odds)

        # Take one Newton step of an L2-regularized logistic regression for each viewer.
        residual_sum = expr("sum(successes - trials * chance)")
        fisher_information = expr("sum(trials * chance * (1 - chance))")
        viewer_effects = (
            counts.join(warehouse.read(CARD_LOG_ODDS), "card_id")
            .withColumn("chance", _sigmoid(col("log_odds")))
            .groupBy("user_id")
            .agg(
                (residual_sum / (fisher_information + VIEWER_PRECISION)).alias("shift")
            )
        )
        warehouse.replace(VIEWER_EFFECTS, viewer_effects)


def score(selections: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the stored model's `probability` to rows with a `user_id` and a `card_id`."""
    base_log_odds = warehouse.read(BASE_LOG_ODDS).first().log_odds
    log_odds = coalesce("log_odds", lit(base_log_odds)) + coalesce("shift", lit(0.0))
    return (
        selections.join(warehouse.read(CARD_LOG_ODDS), "card_id", "left")
        .join(warehouse.read(VIEWER_EFFECTS), "user_id", "left")
        .select(*selections.columns, _sigmoid(log_odds).alias("probability"))
    )


def _smoothed_rate(
    successes: Column, trials: Column, prior_rate: Column | float
) -> Column:
    return (successes + PRIOR_TRIALS * prior_rate) / (trials + PRIOR_TRIALS)


def _sigmoid(log_odds: Column) -> Column:
    clamped = greatest(least(log_odds, lit(MAX_LOG_ODDS)), lit(-MAX_LOG_ODDS))
    return 1 / (1 + exp(-clamped))
