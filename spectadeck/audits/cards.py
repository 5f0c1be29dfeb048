"""Consistency checks across the event log, the hands table and the card catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.text import parse_card_id
from spectadeck.functions.totals import max_aggregate
from spectadeck.operators.as_of import join_as_of
from spectadeck.operators.joins import join_null_safe
from spectadeck.schema import DEAL, EVENT_TIME, SEASON_KEY, SELECTION, VIEWER_KEY

_HAND_ENTRY_COLUMNS = ("event_id", "card_position", "card_id", "match_end_card")
_CARD_COLUMNS = ("selected_card_id", "failed_card_id", "succeeded_card_id")


def explode_card_lists(events: DataFrame) -> DataFrame:
    """Explode each deal's two card lists into hand rows, skipping bad items without renumbering."""
    stack_expr = "stack(2, false, hand_shuffled_card_ids, true, match_end_card_ids)"
    return (
        events.where(has_type(DEAL))
        .selectExpr("event_id", f"{stack_expr} AS (match_end_card, card_list)")
        .select("*", posexplode(split("card_list", ",")).alias("place", "item"))
        .withColumns(
            {
                "card_position": expr("bigint(place + 1)"),
                "card_id": parse_card_id("item"),
            }
        )
        .where("card_id IS NOT NULL")
        .select(*_HAND_ENTRY_COLUMNS)
    )


def reconcile_hands(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Return hand entries present on only one side, with `found_in` set to 'list' or 'table'."""
    return (
        explode_card_lists(events)
        .withColumn("in_list", lit("list"))
        .join(
            hands.withColumn("in_table", lit("table")),
            list(_HAND_ENTRY_COLUMNS),
            "full",
        )
        .where("in_list IS NULL OR in_table IS NULL")
        .select(*_HAND_ENTRY_COLUMNS, coalesce("in_list", "in_table").alias("found_in"))
    )


def find_unknown_card_references(events: DataFrame, cards: DataFrame) -> DataFrame:
    """Summarize usage of selected, failed and succeeded card ids missing from the catalogue."""
    return (
        events.unpivot(
            ["user_id", EVENT_TIME], list(_CARD_COLUMNS), "column_name", "card_id"
        )
        .where("card_id IS NOT NULL")
        .join(cards, "card_id", "left_anti")
        .groupBy("column_name", "card_id")
        .agg(
            count("*").alias("event_count"),
            count_distinct("user_id").alias("viewers"),
            F.min(EVENT_TIME).alias("first_seen"),
            F.max(EVENT_TIME).alias("last_seen"),
        )
    )


def find_selections_outside_hand(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Find selections of a card that was not in the viewer's latest deal.

    `problem` is 'no_deal', 'no_hand' if the deal has no hand rows, or else 'not_in_hand'.
    """
    selections = events.where(
        has_type(SELECTION)
        & all_not_null(["selected_card_id", EVENT_TIME, *SEASON_KEY])
    )
    selections_with_deal = join_as_of(
        selections.select(*VIEWER_KEY, "event_id", "selected_card_id", EVENT_TIME),
        events.where(has_type(DEAL)),
        VIEWER_KEY,
        when=(EVENT_TIME, "<=", EVENT_TIME),
        deal=max_aggregate(struct(EVENT_TIME, "event_id")),
    ).withColumn("deal_event_id", col("deal.event_id"))
    # collect_set deduplicates cards, so each array is bounded by the catalogue size.
    cards_by_deal = hands.groupBy(col("event_id").alias("deal_event_id")).agg(
        collect_set("card_id").alias("held")
    )
    violation_type = (
        when(isnull("deal_event_id"), "no_deal")
        .when(isnull("held"), "no_hand")
        .when(~array_contains("held", col("selected_card_id")), "not_in_hand")
    )
    return (
        join_null_safe(selections_with_deal, cards_by_deal, ["deal_event_id"], "left")
        .withColumn("problem", violation_type)
        .where("problem IS NOT NULL")
        .select("event_id", "user_id", "selected_card_id", "deal_event_id", "problem")
    )


def audit_card_catalogue(
    cards: DataFrame,
    games: DataFrame,
    seasons: DataFrame,
    events: DataFrame,
    hands: DataFrame,
) -> DataFrame:
    """Flag stale denormalized names and count deals and misdeals for each card.

    A card is misdealt when the event's game or season differs from the card's.
    """
    event_seasons = events.selectExpr(
        "event_id", "game_id AS dealt_game", "season_id AS dealt_season"
    )
    deal_counts = (
        hands.select("event_id", "card_id")
        .distinct()
        .join(event_seasons, "event_id", "left")
        .groupBy("card_id", "dealt_game", "dealt_season")
        .agg(count("*").alias("deals"))
    )
    # Wrap the name in a struct to distinguish a null name from a missing parent row.
    flagged_cards = (
        cards.join(
            games.selectExpr("game_id", "struct(name) AS game"), "game_id", "left"
        )
        .join(
            seasons.selectExpr(*SEASON_KEY, "struct(name) AS season"),
            list(SEASON_KEY),
            "left",
        )
        .selectExpr(
            "card_id",
            *SEASON_KEY,
            "game IS NOT NULL AND game.name IS DISTINCT FROM game_name AS stale_game_name",
            "season IS NOT NULL AND season.name IS DISTINCT FROM season_name AS stale_season_name",
        )
    )
    is_misdealt = expr("dealt_game != game_id OR dealt_season != season_id")
    return (
        flagged_cards.join(deal_counts, "card_id", "left")
        .groupBy("card_id", "stale_game_name", "stale_season_name")
        .agg(
            F.sum("deals").alias("times_dealt"),
            F.sum(when(is_misdealt, col("deals"))).alias("times_misdealt"),
        )
        .fillna(0, subset=["times_dealt", "times_misdealt"])
    )
