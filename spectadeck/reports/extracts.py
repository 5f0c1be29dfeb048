"""Simple extracts for analysts, exposed as named queries. Each uses a few built-in operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    when,
)

from spectadeck.functions.events import has_type
from spectadeck.functions.time import (
    SECONDS_PER_MINUTE,
    add_seconds,
    seconds_between,
    utc_date,
)
from spectadeck.operators.joins import union_all
from spectadeck.operators.sequences import next_event_gap
from spectadeck.operators.sessions import (
    SESSION_GAP_S,
    inactivity_breaks,
    split_at_midnight,
    viewing_sessions_corrected,
)
from spectadeck.schema import (
    BASE_TABLES,
    CARDS,
    DEAL,
    EVENT_TIME,
    EVENTS,
    HANDS,
    INCOMING_EVENTS,
    OUTCOMES,
    SEASON_KEY,
    SELECTION,
    VIEWER_KEY,
)
from spectadeck.sources.dataset import read_events, read_table, read_tables

_READABLE_NAMES = {
    "message_type": "label",
    "message_type_id": "event_type",
    "timestamp_utc": "event_time",
    "hand_shuffled_card_ids": "hand",
    "match_end_card_ids": "special_hand",
    "active_card_failed_card_id_points": "points_missed",
    "active_card_id_succeeded_points": "points_won",
}


def readable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with columns renamed for readability."""
    return read_events(spark, data_dir).withColumnsRenamed(_READABLE_NAMES)


def viewer_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the event log for export by season, game, viewer and timestamp, with nulls last."""
    sort_cols = (*SEASON_KEY, "user_id", EVENT_TIME, "event_id")
    return read_events(spark, data_dir).orderBy(*map(asc_nulls_last, sort_cols))


def event_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event by type as deal, selection, outcome or other."""
    category = (
        when(has_type(DEAL), "deal")
        .when(has_type(SELECTION), "selection")
        .when(has_type(*OUTCOMES), "outcome")
        .otherwise("other")
    )
    return read_events(spark, data_dir).select(
        "event_id", "message_type_id", category.alias("part")
    )


def event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct type, label and reason combinations, as the codes have no lookup table."""
    labels = read_events(spark, data_dir).select(
        "message_type_id", "message_type", "reason"
    )
    return labels.distinct()


def outcome_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose type can end a round."""
    return read_events(spark, data_dir).where(has_type(*OUTCOMES))


def empty_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deal events with an empty list of regular cards."""
    is_empty = col("hand_shuffled_card_ids") == ""
    return read_events(spark, data_dir).where(has_type(DEAL) & is_empty)


def unplaceable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events with a null timestamp, season or game, with a not-null flag for each field.

    Both published tables ignore these events.
    """
    return (
        read_events(spark, data_dir)
        .where(f"{EVENT_TIME} IS NULL OR season_id IS NULL OR game_id IS NULL")
        .selectExpr(
            "event_id",
            f"{EVENT_TIME} IS NOT NULL AS has_time",
            "season_id IS NOT NULL AS has_season",
            "game_id IS NOT NULL AS has_game",
        )
    )


def moves_before_a_pause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last event before each inactivity gap that ends a session."""
    return next_event_gap(read_events(spark, data_dir)).where(
        col("gap_s") >= SESSION_GAP_S
    )


def pause_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each inactivity gap between sessions, in minutes."""
    minutes = (col("gap_s") / SECONDS_PER_MINUTE).alias("gap_minutes")
    return inactivity_breaks(read_events(spark, data_dir)).select(
        *VIEWER_KEY, "break_at", minutes
    )


def session_expiries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each session reached the inactivity timeout."""
    expiry = add_seconds("session_end", SESSION_GAP_S).alias("expired_at")
    sessions = viewing_sessions_corrected(read_events(spark, data_dir))
    return sessions.select(*VIEWER_KEY, "session_start", expiry)


def overnight_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds watched per day for sessions that cross midnight UTC."""
    return (
        read_events(spark, data_dir)
        .transform(viewing_sessions_corrected)
        .where(utc_date("session_start") < utc_date("session_end"))
        .transform(split_at_midnight)
        .selectExpr(
            *VIEWER_KEY, "session_start", "watch_date", "to_s - from_s AS watch_seconds"
        )
    )


def season_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum event ID and earliest timestamp per season and game."""
    min_aggs = (
        F.min("event_id").alias("first_event_id"),
        F.min(EVENT_TIME).alias("first_at"),
    )
    return read_events(spark, data_dir).groupBy(*SEASON_KEY).agg(*min_aggs)


def last_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum event ID and latest timestamp per viewer key."""
    max_aggs = (
        F.max("event_id").alias("last_event_id"),
        F.max(EVENT_TIME).alias("last_at"),
    )
    return read_events(spark, data_dir).groupBy(*VIEWER_KEY).agg(*max_aggs)


def viewer_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds between each viewer's first and last events."""
    tenure = seconds_between(F.min(EVENT_TIME), F.max(EVENT_TIME))
    return read_events(spark, data_dir).groupBy("user_id").agg(tenure.alias("tenure_s"))


def known_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct viewer keys across stored and incoming events."""
    event_dfs = read_tables(spark, data_dir, EVENTS, INCOMING_EVENTS)
    return union_all(df.select(*VIEWER_KEY) for df in event_dfs).distinct()


def typed_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich hand rows with their card type."""
    hands, cards = read_tables(spark, data_dir, HANDS, CARDS)
    return hands.join(cards, "card_id", "left").select(hands["*"], "card_type")


def deal_hand_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hand rows per deal, returning 0 for deals with no hand."""
    events, hands = read_tables(spark, data_dir, EVENTS, HANDS)
    deals = events.where(has_type(DEAL)).select("event_id", lit(True).alias("is_deal"))
    return (
        union_all([deals, hands])
        .groupBy("event_id")
        .agg(count("card_id").alias("hand_size"), bool_or("is_deal").alias("is_deal"))
        .where("is_deal")
        .drop("is_deal")
    )


def card_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for each time a card was dealt or selected; selections have a null position."""
    events, hands = read_tables(spark, data_dir, EVENTS, HANDS)
    dealt_cards = hands.selectExpr(
        "card_id", "event_id", "'dealt' AS appearance", "card_position"
    )
    selected_cards = events.where(has_type(SELECTION)).selectExpr(
        "selected_card_id AS card_id", "event_id", "'selected' AS appearance"
    )
    return union_all([dealt_cards, selected_cards]).where("card_id IS NOT NULL")


def receipt_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's ingestion lag and flag negative lags (client clock running ahead)."""
    lags = read_table(spark, data_dir, INCOMING_EVENTS).select(
        "receipt_id",
        seconds_between(EVENT_TIME, "received_at").alias("lag_s"),
        expr("lag_s < 0").alias("clock_ahead"),
    )
    return lags.distinct()


def receipt_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's event time, falling back to `received_at` when it is null."""
    best_time = coalesce(EVENT_TIME, "received_at").alias("best_time")
    receipts = read_table(spark, data_dir, INCOMING_EVENTS)
    return receipts.select("receipt_id", "event_id", best_time).distinct()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each base table."""
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
        for table, df in zip(BASE_TABLES, read_tables(spark, data_dir, *BASE_TABLES))
    )
