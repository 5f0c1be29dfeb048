"""Named queries that expose the intermediate steps behind the published sessions and rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from spectadeck.functions.events import has_type, points_won
from spectadeck.functions.totals import count_aggregate, max_aggregate
from spectadeck.operators import rounds, sessions
from spectadeck.operators.as_of import join_as_of, join_interval
from spectadeck.schema import DEAL, EVENT_TIME, SELECTION, VIEWER_KEY
from spectadeck.sources.dataset import read_events
from spectadeck.sources.scratch import saved

_ROUND_SPAN = ("round_start", EVENT_TIME, "round_end")
_IS_NOT_OPENING = "event_id != start_event_id"


def first_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer key's earliest timestamp, which starts its first session."""
    events = read_events(spark, data_dir)
    return events.groupBy(*VIEWER_KEY).agg(F.min(EVENT_TIME).alias("first_at"))


def session_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the markers behind the published sessions: each key's first timestamp and breaks."""
    markers = sessions.session_markers(read_events(spark, data_dir))
    return markers.select(*VIEWER_KEY, "marker_at", "gap_s", "resume_at")


def paired_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each marker with the next strictly later marker, which ends its session."""
    return _select_session_steps(
        spark, data_dir, "marker_at", "gap_s", "next_marker_at"
    )


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each marker's session start and whether the session is open (has no later marker)."""
    return _select_session_steps(
        spark, data_dir, "marker_at", "session_start", "is_open"
    )


def assembled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published sessions with their `is_open` flag, without storing them."""
    return _select_session_steps(
        spark, data_dir, "session_start", "session_end", "duration_s", "is_open"
    )


def open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions with no later marker, using the key's last timestamp as their end."""
    return assembled_sessions(spark, data_dir).where("is_open").drop("is_open")


def open_session_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open session with the count and latest timestamp of events after its start."""
    return join_as_of(
        saved(open_sessions(spark, data_dir).select(*VIEWER_KEY, "session_start")),
        read_events(spark, data_dir),
        VIEWER_KEY,
        when=(EVENT_TIME, ">", "session_start"),
        later_events=count_aggregate(),
        last_event_at=max_aggregate(EVENT_TIME),
    )


def round_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's opening deal id (its smallest deal id) and closing outcome id."""
    return _select_round_steps(spark, data_dir, "end_event_id")


def round_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's start and end timestamps, duration, outcome and opening hands."""
    time_columns = ("round_start", "round_end", "duration_s")
    return _select_round_steps(
        spark, data_dir, *time_columns, "outcome", "first_hand", "first_special_hand"
    )


def round_redeals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's re-deal count, and the id and hands of its last re-deal, if any."""
    return _select_round_steps(
        spark,
        data_dir,
        "redeal_count",
        "last_redeal_event_id",
        "if(redeal_count > 0, final_hand, NULL) AS redealt_hand",
        "if(redeal_count > 0, final_special_hand, NULL) AS redealt_special_hand",
    )


def round_final_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's final hand and final special hand."""
    return _select_round_steps(spark, data_dir, "final_hand", "final_special_hand")


def round_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card of each selection in a round, or one null card if it has no selections."""
    published_rounds = rounds.prediction_rounds(read_events(spark, data_dir))
    return published_rounds.select("start_event_id", "selected_card_id")


def round_selection_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round with the id and timestamp of every selection within its bounds."""
    events = read_events(spark, data_dir)
    return _join_events_to_rounds(_materialize_round_spans(events), events, SELECTION)


def round_redeal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round with the id and timestamp of every non-opening deal within its bounds."""
    events = read_events(spark, data_dir)
    return _join_events_to_rounds(
        _materialize_round_spans(events), events, DEAL, _IS_NOT_OPENING
    )


def round_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's opening label, closing reason and points, which the rounds table omits."""
    events = read_events(spark, data_dir)
    start_events = events.selectExpr(
        "event_id AS start_event_id", "message_type AS opening_label"
    )
    end_events = events.select(
        col("event_id").alias("end_event_id"), "reason", points_won().alias("points")
    )
    return (
        rounds.round_facts(events)
        .join(start_events, "start_event_id")
        .join(end_events, "end_event_id")
        .select("start_event_id", "end_event_id", "opening_label", "reason", "points")
    )


def last_redeal_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round with the timestamp of its last re-deal, or null if it has none."""
    events = read_events(spark, data_dir)
    event_times = events.selectExpr("event_id AS final_deal_id", EVENT_TIME)
    # Most rounds have no re-deal. Fall back to the opening deal id to avoid skew, since a null
    # join key would send them all to one task.
    return (
        rounds.round_facts(events)
        .withColumn("final_deal_id", coalesce("last_redeal_event_id", "start_event_id"))
        .join(event_times, "final_deal_id", "left")
        .selectExpr(
            "start_event_id",
            "last_redeal_event_id",
            f"if(redeal_count > 0, {EVENT_TIME}, NULL) AS redealt_at",
        )
    )


def overtaken_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round with its selections, flagging those followed by a re-deal."""
    events = read_events(spark, data_dir)
    spans = _materialize_round_spans(events)
    redeal_stats = (
        _join_events_to_rounds(spans, events, DEAL, _IS_NOT_OPENING)
        .groupBy("start_event_id")
        .agg(
            count("event_id").alias("redeal_count"),
            F.max(EVENT_TIME).alias("redealt_at"),
        )
    )
    return (
        spans.join(redeal_stats, "start_event_id")
        .transform(saved)
        .join(_join_events_to_rounds(spans, events, SELECTION), "start_event_id")
        .selectExpr(
            "user_id",
            "start_event_id",
            "redeal_count",
            "event_id AS selection_event_id",
            f"coalesce(redealt_at > {EVENT_TIME}, false) AS is_overtaken",
        )
    )


def _select_session_steps(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    session_details = sessions.match_published_to_true_sessions(
        read_events(spark, data_dir)
    )
    return session_details.select(*VIEWER_KEY, *columns)


def _select_round_steps(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    facts = rounds.round_facts(read_events(spark, data_dir), with_hands=True)
    return facts.selectExpr("start_event_id", *columns)


def _materialize_round_spans(events: DataFrame) -> DataFrame:
    facts = rounds.round_facts(events)
    return saved(
        facts.select(*VIEWER_KEY, "start_event_id", "round_start", "round_end")
    )


def _join_events_to_rounds(
    spans: DataFrame, events: DataFrame, event_type: int, condition: str = "true"
) -> DataFrame:
    filtered_events = events.where(has_type(event_type)).select(
        *VIEWER_KEY, "event_id", EVENT_TIME
    )
    joined = join_interval(spans, filtered_events, VIEWER_KEY, _ROUND_SPAN, condition)
    return joined.select("start_event_id", "event_id", EVENT_TIME)
