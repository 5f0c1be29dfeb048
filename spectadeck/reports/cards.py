"""Reports on card deals, pick rates and payouts, used for deck balancing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    product,
    size,
    sort_array,
    try_divide,
)

from spectadeck.functions.events import has_type, played_card, points_missed, points_won
from spectadeck.operators.joins import join_null_safe, union_all
from spectadeck.operators.rounds import get_final_deal_picks
from spectadeck.schema import FAILURE, SUCCESS
from spectadeck.sources.scratch import ScratchDir


def card_pick_rates(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Compute each card's pick rate over the rounds whose final hand contains it."""
    hand_cards = hands.select("event_id", "card_id").distinct()
    offers = join_null_safe(hand_cards, get_final_deal_picks(events), ["event_id"])
    return _compute_pick_rates(offers, "card_id")


def hand_position_bias(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Compute the pick rate for each position in a round's final hand, by hand size."""
    hand_sizes = hands.groupBy("event_id").agg(count("*").alias("hand_size"))
    final_hands = get_final_deal_picks(events).join(hand_sizes, "event_id")
    offers = join_null_safe(hands, final_hands, ["event_id"])
    return _compute_pick_rates(offers, "hand_size", "match_end_card", "card_position")


def card_success_rates(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each card's success rate and point totals, including unplayed and unknown cards."""
    results = (
        events.where(has_type(SUCCESS, FAILURE))
        .withColumn("card_id", played_card())
        .where("card_id IS NOT NULL")
        .groupBy("card_id")
        .agg(
            count_if(has_type(SUCCESS)).alias("successes"),
            count_if(has_type(FAILURE)).alias("failures"),
            F.sum(points_won()).alias("points_won"),
            F.sum(points_missed()).alias("points_missed"),
        )
    )
    return (
        cards.select("card_id", "card_type", "card_level")
        .join(results, "card_id", "full")
        .fillna(0, subset=["successes", "failures", "points_won", "points_missed"])
        .withColumn("success_rate", expr("try_divide(successes, successes + failures)"))
    )


def frequent_card_sets(
    hands: DataFrame, min_hands: int = 5, support_denominator: int = 1000
) -> DataFrame:
    """Find frequent itemsets of two or more cards.

    A set must appear in at least `min_hands` hands and at least 1 / `support_denominator` of all
    hands. `lift` is the ratio of its observed support to that expected under independence.
    """
    scratch = ScratchDir(hands.sparkSession)
    # Baskets contain distinct cards, so their size is bounded by the catalogue size.
    basket = sort_array(collect_set("card_id")).alias("held")
    baskets = scratch.save(hands.groupBy("event_id").agg(basket).select("held"))
    hand_count = baskets.count()
    itemsets = _find_frequent_itemsets(
        baskets, max(min_hands, math.ceil(hand_count / support_denominator)), scratch
    )

    support = try_divide("hands", lit(hand_count))
    card_support = itemsets.where("size(cards) = 1").select(
        explode("cards").alias("card_id"), support.alias("share")
    )
    return (
        itemsets.where("size(cards) > 1")
        .withColumn("card_id", explode("cards"))
        .join(card_support, "card_id")
        .groupBy("cards", "hands")
        .agg(product("share").alias("expected_share"))
        .select(
            array_join(col("cards").cast("array<string>"), ",").alias("card_ids"),
            size("cards").alias("set_size"),
            "hands",
            (support / col("expected_share")).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    baskets: DataFrame, min_hands: int, scratch: ScratchDir
) -> DataFrame:
    """Return the sorted `cards` and support count of each itemset in at least `min_hands` baskets.

    Uses an Apriori-style level-wise search: only frequent itemsets are extended, with each later
    card in the basket. Each pass is a scan with map-side aggregation. On baskets this small, that
    is several times faster than FP-growth, whose trees have few shared prefixes.
    """
    itemsets_by_size = []
    item_columns: list[str] = []
    occurrences = baskets
    while True:
        item_column = f"card_{len(item_columns)}"
        candidates = occurrences.select(
            "*", posexplode("held").alias("place", item_column)
        )
        item_columns = [*item_columns, item_column]
        counts = candidates.groupBy(*item_columns).agg(count("*").alias("hands"))
        frequent_itemsets = scratch.save(counts.where(col("hands") >= min_hands))
        itemsets_by_size.append(
            frequent_itemsets.select(array(*item_columns).alias("cards"), "hands")
        )
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if frequent_itemsets.count() <= len(item_columns):
            return union_all(itemsets_by_size)
        occurrences = candidates.join(
            frequent_itemsets, item_columns, "left_semi"
        ).selectExpr(*item_columns, "slice(held, place + 2, size(held)) AS held")


def _compute_pick_rates(offers: DataFrame, *group_by: str) -> DataFrame:
    counts = offers.groupBy(*group_by).agg(
        count("*").alias("offered"),
        expr("count_if(array_contains(picked_cards, card_id))").alias("picked"),
    )
    return counts.withColumn("pick_rate", expr("picked / offered"))
