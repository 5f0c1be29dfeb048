"""Build a denormalized event table that reporting tools can query without joins."""

from __future__ import annotations

from pyspark.sql.functions import count

from spectadeck.functions.events import played_card
from spectadeck.functions.time import utc_date
from spectadeck.schema import (
    CARDS,
    EVENT_TIME,
    EVENTS,
    GAME_SEASONS,
    GAMES,
    HANDS,
    SEASON_KEY,
    Table,
)
from spectadeck.sources.warehouse import Warehouse

ENRICHED_EVENTS = Table(
    "events_enriched",
    {
        "event_id": "bigint",
        "user_id": "bigint",
        "message_type_id": "int",
        "event_date": "date",
        "game_name": "string",
        "season_name": "string",
        "card_id": "bigint",
        "card_type": "string",
        "card_level": "int",
        "hand_size": "bigint",
    },
    key=EVENTS.key,
)


def publish_enriched_events(warehouse: Warehouse) -> None:
    """Rebuild the table with one row per event, including its game, season, card and hand size.

    Events with unmatched ids are kept, with nulls in the corresponding dimension columns.
    """
    games = warehouse.read(GAMES).withColumnRenamed("name", "game_name")
    seasons = warehouse.read(GAME_SEASONS).withColumnRenamed("name", "season_name")
    cards = warehouse.read(CARDS).select("card_id", "card_type", "card_level")
    hand_sizes = (
        warehouse.read(HANDS).groupBy("event_id").agg(count("*").alias("hand_size"))
    )
    # Run the only large join first to keep the name columns out of its shuffle.
    enriched_df = (
        warehouse.read(EVENTS)
        .withColumns({"event_date": utc_date(EVENT_TIME), "card_id": played_card()})
        .join(hand_sizes, "event_id", "left")
        .fillna(0, subset=["hand_size"])
        .join(games, "game_id", "left")
        .join(seasons, list(SEASON_KEY), "left")
        .join(cards, "card_id", "left")
    )
    warehouse.replace(ENRICHED_EVENTS, enriched_df)
