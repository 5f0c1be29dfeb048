"""Viewer and card ratings, fitted jointly to control for card difficulty and competing cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
)

from spectadeck.functions.events import has_type, played_card
from spectadeck.learning.solver import minimize
from spectadeck.operators.joins import union_all
from spectadeck.operators.rounds import get_final_deal_picks
from spectadeck.schema import FAILURE, SUCCESS
from spectadeck.sources.scratch import cached, saved


def extract_card_trials(events: DataFrame) -> DataFrame:
    """Return success and failure events that reference a card, adding `card_id` and `succeeded`."""
    return (
        events.where(has_type(SUCCESS, FAILURE))
        .withColumns({"card_id": played_card(), "succeeded": has_type(SUCCESS)})
        .where("card_id IS NOT NULL")
    )


def count_trials(events: DataFrame) -> DataFrame:
    """Count `trials` and `successes` per viewer and card."""
    counts = (count("*").alias("trials"), count_if("succeeded").alias("successes"))
    return extract_card_trials(events).groupBy("user_id", "card_id").agg(*counts)


def sum_trials(counts: DataFrame, *group_by: str) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("trials", "successes"))
    return counts.groupBy(*group_by).agg(*totals)


def viewer_skill_ratings(events: DataFrame, reg_param: float = 10.0) -> DataFrame:
    """Rate each viewer and card as 1 plus its effect on the success probability.

    This is a ridge regression with one effect per viewer and one per card. Given the card effects,
    the viewer effects have a closed-form solution, so only card effects are optimized numerically.
    """
    counts = saved(count_trials(events))
    trials, successes = sum_trials(counts).first()
    base_rate = successes / trials if trials else 0.0

    viewer_window = Window.partitionBy("user_id")
    residual = col("successes") - col("trials") * (col("value") + base_rate)
    viewer_effect = F.sum(residual).over(viewer_window) / (
        F.sum("trials").over(viewer_window) + reg_param
    )
    loss_gradient = (col("trials") * viewer_effect - residual).alias("slope")
    penalty_gradient = (col("value") * reg_param).alias("slope")

    cards = sum_trials(counts, "card_id").withColumn(
        "curvature", col("trials") + reg_param
    )
    # Each viewer has at most one row per card. Partition by viewer once to avoid shuffling these
    # rows on every iteration.
    with cached(
        counts.repartition("user_id").sortWithinPartitions("user_id")
    ) as by_viewer:

        def gradient_terms(effects: DataFrame) -> DataFrame:
            loss_terms = by_viewer.join(effects, "card_id").select(
                "card_id", loss_gradient
            )
            return loss_terms.union(effects.select("card_id", penalty_gradient))

        card_effects = minimize(cards, gradient_terms)

    viewer_effects = counts.join(card_effects, "card_id").withColumn(
        "value", viewer_effect
    )
    entity_effects = [
        ("viewer", "user_id", sum_trials(viewer_effects, "user_id", "value")),
        ("card", "card_id", cards.join(card_effects, "card_id")),
    ]
    return union_all(
        df.selectExpr(
            f"'{entity}' AS entity",
            f"{id_column} AS entity_id",
            "trials",
            "successes",
            "1 + value AS rating",
        )
        for entity, id_column, df in entity_effects
    )


def card_preference_strength(
    events: DataFrame, hands: DataFrame, prior_wins: int = 10
) -> DataFrame:
    """Fit each card's Bradley-Terry strength from pairwise comparisons within final hands.

    As a prior, every card gets `prior_wins` wins and as many losses against a reference card of
    strength 1. This fixes the scale and keeps estimates finite for cards that always win or lose.
    """
    pairwise_wins = saved(count_pairwise_wins(events, hands))
    card_totals = (
        pairwise_wins.selectExpr(
            "stack(2, winner, duels, 0L, loser, 0L, duels) AS (card_id, won, lost)"
        )
        .groupBy("card_id")
        .agg(F.sum("won").alias("wins"), F.sum("lost").alias("losses"))
    )
    log_strengths = _fit_bradley_terry(pairwise_wins, card_totals, prior_wins)
    return card_totals.join(
        log_strengths.selectExpr("card_id", "exp(value) AS strength"), "card_id"
    )


def count_pairwise_wins(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Count the final hands in which `winner` was picked and `loser` was offered but not picked."""
    offers = hands.groupBy("event_id").agg(collect_set("card_id").alias("offered"))
    return (
        get_final_deal_picks(events)
        .join(offers, "event_id")
        .select(
            explode(array_intersect("offered", "picked_cards")).alias("winner"),
            array_except("offered", "picked_cards").alias("passed_over"),
        )
        .select("winner", explode("passed_over").alias("loser"))
        .groupBy("winner", "loser")
        .agg(count("*").alias("duels"))
    )


def _fit_bradley_terry(
    pairwise_wins: DataFrame, card_totals: DataFrame, prior_wins: int
) -> DataFrame:
    def gradient_terms(log_strengths: DataFrame) -> DataFrame:
        return (
            pairwise_wins.join(log_strengths.toDF("winner", "winner_level"), "winner")
            .join(log_strengths.toDF("loser", "loser_level"), "loser")
            .withColumn(
                "surprise", expr("duels / (1 + exp(winner_level - loser_level))")
            )
            .selectExpr(
                "stack(2, loser, surprise, winner, -surprise) AS (card_id, slope)"
            )
            .union(
                log_strengths.selectExpr("card_id", f"{prior_wins} * tanh(value / 2)")
            )
        )

    wins = col("wins") + prior_wins
    losses = col("losses") + prior_wins
    return minimize(
        card_totals.withColumn("curvature", wins / (wins + losses) * losses),
        gradient_terms,
    )
