"""Named queries that apply the event-sequence operators to a dataset's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spectadeck.operators import rounds, sequences, sessions
from spectadeck.sources.dataset import read_events

_KEY = ("season_id", "game_id", "user_id")


def next_event_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in seconds from each event to the viewer's next strictly later event."""
    gaps = sequences.next_event_gap(read_events(spark, data_dir))
    return gaps.select(*_KEY, "timestamp_utc", "message_type_id", "gap_s")


def later_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count the viewer's strictly later events and find the first."""
    return sequences.later_events(read_events(spark, data_dir))


def later_higher_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, find the viewer's events of a higher type at the same time or later."""
    return sequences.later_higher_types(read_events(spark, data_dir))


def distant_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event, count the viewer's events over 30 minutes later and find the first."""
    return sequences.distant_successors(read_events(spark, data_dir))


def event_session_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its viewing session and its position in that session."""
    return sequences.event_session_tags(read_events(spark, data_dir))


def inactivity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity gaps of at least 30 minutes, with the time that activity resumed."""
    breaks = sessions.inactivity_breaks(read_events(spark, data_dir))
    return breaks.select(*_KEY, "break_at", "gap_s", "resume_at")


def match_next_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each deal to the outcome that settles it, if any."""
    return rounds.match_next_outcome(read_events(spark, data_dir))


def event_round_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each event with its prediction round and its role in that round."""
    return rounds.event_round_tags(read_events(spark, data_dir))
