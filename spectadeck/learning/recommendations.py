"""Recommend cards that a viewer is likely to pick but has not picked yet.

Decks change each season, so most all-time popular cards are no longer dealt. A card's score is
the product of its recent share of picks in a game, the viewer's recent activity in that game, and
the viewer's affinity for its type. Global popularity is the fallback for any remaining slots.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    expr,
    flatten,
    inline,
    least,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
)

from spectadeck.functions.events import has_type
from spectadeck.functions.time import SECONDS_PER_DAY, seconds_between, utc_midnight
from spectadeck.operators.joins import union_all
from spectadeck.schema import EVENT_TIME, SELECTION, Table
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.warehouse import Warehouse

RECOMMENDATIONS = Table(
    "card_recommendations",
    {"user_id": "bigint", "place": "int", "card_id": "bigint"},
    key=("user_id", "place"),
)

# Cards can be retired overnight, so a pick's weight in card trends decays to zero after a week.
# Viewers stay with a game much longer, so game activity decays more slowly.
ACTIVE_CARD_WINDOW_DAYS = 7
GAME_HALF_LIFE_DAYS = 21
# Pseudo-count that smooths a viewer's card type affinity toward the average pick rate.
PRIOR_PICKS = 2


def publish_recommendations(
    events: DataFrame,
    cards: DataFrame,
    cutoff: date,
    warehouse: Warehouse,
    top_k: int = 5,
) -> None:
    """Write the `top_k` recommended cards for each viewer, based on picks before `cutoff`.

    The candidates are all cards that another viewer has picked.
    """
    with ScratchDir(warehouse.spark) as scratch:
        picks = scratch.save(_aggregate_picks(events, cards, cutoff))
        preferences = scratch.save(_build_viewer_preferences(picks))
        # Join each viewer to a single row per game and explode only their top candidates.
        personalized = (
            preferences.select("*", inline("games"))
            .join(
                scratch.save(_rank_cards_by_game(_compute_card_trends(picks))),
                "game_id",
            )
            .select("user_id", inline(_top_unpicked_cards(top_k)))
            .selectExpr("user_id", "card_id", "-falling_score AS score")
        )
        # Over-fetch popular cards so that enough remain after excluding those already picked.
        fallback = (
            preferences.withColumn(
                "rank", expr(f"explode(sequence(1, size(picked) + {top_k}))")
            )
            .join(scratch.save(_rank_cards_by_popularity(picks)), "rank")
            .where("NOT array_contains(picked, card_id)")
            .selectExpr("user_id", "card_id", "-rank AS score")
        )
        candidates = (
            union_all([personalized, fallback])
            .groupBy("user_id", "card_id")
            .agg(F.max("score").alias("score"))
        )
        warehouse.replace(RECOMMENDATIONS, _select_top_k(candidates, top_k))


def _rank_cards_by_game(trends: DataFrame) -> DataFrame:
    """Return one row per game with its active cards by type, sorted by descending recent share."""
    ranked = sort_array(
        collect_list(expr("struct(-recent_share AS falling_share, card_id)"))
    )
    by_type = trends.groupBy("game_id", "card_type", "type_share").agg(
        ranked.alias("cards")
    )
    deck = collect_list(struct("card_type", "type_share", "cards"))
    return by_type.groupBy("game_id").agg(deck.alias("deck"))


def _top_unpicked_cards(top_k: int) -> Column:
    """Return a viewer's `top_k` unpicked cards in a deck.

    The ranking within a card type is the same for all viewers.
    """

    def score_candidates(type_group: Column) -> Column:
        type_picks = coalesce(
            try_element_at("type_picks", type_group["card_type"]), lit(0)
        )
        affinity = (type_picks + PRIOR_PICKS) / (
            col("all_picks") * type_group["type_share"] + PRIOR_PICKS
        )
        max_excluded = least(type_picks, size("picked")).cast("int")
        candidates = F.slice(type_group["cards"], 1, max_excluded + top_k)
        return transform(
            F.filter(
                candidates, lambda card: ~array_contains("picked", card["card_id"])
            ),
            lambda card: struct(
                (card["falling_share"] * col("activity") * affinity).alias(
                    "falling_score"
                ),
                card["card_id"].alias("card_id"),
            ),
        )

    return F.slice(sort_array(flatten(transform("deck", score_candidates))), 1, top_k)


def _select_top_k(candidates: DataFrame, top_k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "card_id")
    )
    return candidates.withColumn("place", rank).where(col("place") <= top_k)


def _aggregate_picks(events: DataFrame, cards: DataFrame, cutoff: date) -> DataFrame:
    """Return pick count and days since the last pick per viewer, game and card, as of `cutoff`."""
    card_types = cards.selectExpr("card_id", "coalesce(card_type, '') AS card_type")
    age_days = (
        seconds_between(F.max(EVENT_TIME), utc_midnight(cutoff)) / SECONDS_PER_DAY
    )
    return (
        events.where(has_type(SELECTION) & (col(EVENT_TIME) < utc_midnight(cutoff)))
        .groupBy("user_id", "game_id", col("selected_card_id").alias("card_id"))
        .agg(count("*").alias("picks"), age_days.alias("age_days"))
        .join(card_types, "card_id")
    )


def _build_viewer_preferences(picks: DataFrame) -> DataFrame:
    """Build one preference row per viewer. Collection sizes are bounded by the catalogue size."""
    by_type = (
        picks.groupBy("user_id", "card_type")
        .agg(F.sum("picks").alias("picks"), collect_set("card_id").alias("picked"))
        .groupBy("user_id")
        .agg(
            F.sum("picks").alias("all_picks"),
            expr("map_from_entries(collect_list((card_type, picks)))").alias(
                "type_picks"
            ),
            flatten(collect_list("picked")).alias("picked"),
        )
    )
    by_game = (
        picks.groupBy("user_id", "game_id")
        .agg(
            expr(f"sum(picks * pow(0.5, age_days / {GAME_HALF_LIFE_DAYS}))").alias(
                "activity"
            )
        )
        .groupBy("user_id")
        .agg(collect_list(struct("game_id", "activity")).alias("games"))
    )
    return by_type.join(by_game, "user_id")


def _compute_card_trends(picks: DataFrame) -> DataFrame:
    """Compute each active card's share of recent pickers and its type's share of picks, by game."""
    game_window = Window.partitionBy("game_id")
    type_window = Window.partitionBy("game_id", "card_type")
    return (
        picks.groupBy("game_id", "card_id", "card_type")
        .agg(
            F.sum("picks").alias("picks"),
            expr(f"sum(greatest(0, 1 - age_days / {ACTIVE_CARD_WINDOW_DAYS}))").alias(
                "recent"
            ),
        )
        .select(
            "game_id",
            "card_id",
            "card_type",
            try_divide("recent", F.sum("recent").over(game_window)).alias(
                "recent_share"
            ),
            (F.sum("picks").over(type_window) / F.sum("picks").over(game_window)).alias(
                "type_share"
            ),
        )
        .where("recent_share > 0")
    )


def _rank_cards_by_popularity(picks: DataFrame) -> DataFrame:
    """Rank the catalogue's picked cards by the number of distinct viewers who picked them."""
    picker_counts = picks.groupBy("card_id").agg(
        count_distinct("user_id").alias("pickers")
    )
    rank = row_number().over(Window.orderBy(desc("pickers"), "card_id"))
    return picker_counts.select("card_id", rank.alias("rank"))
