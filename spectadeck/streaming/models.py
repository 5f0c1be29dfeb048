"""Incrementally maintained sessions and rounds, with no limit on event lateness.

Each micro-batch reads only the week partitions it can affect, joins to stored rows on viewer key
and day, and rewrites only the partitions whose rows change.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.time import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    utc_date,
)
from spectadeck.operators.joins import semi_join, join_null_safe, diff_rows, union_all
from spectadeck.operators.rounds import STANDARD_RULES, prediction_rounds
from spectadeck.operators.sessions import SESSION_GAP_S, activity_spans, merge_spans
from spectadeck.plans.publishing import ROUNDS_MODEL
from spectadeck.schema import (
    CORRECTED_SESSIONS,
    EVENT_TIME,
    EVENTS,
    OUTCOMES,
    ROUNDS,
    UNDATED_WEEK,
    VIEWER_KEY,
    Table,
    partition_by_timestamp_week,
)
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.warehouse import Progress, Warehouse
from spectadeck.streaming.history import append_history
from spectadeck.streaming.runner import StreamingJob

# Sessions of a day or longer go in the undated partition. All others end within a day of any event
# that could merge into them, so the week partitions to scan can be derived from the batch alone.
LIVE_SESSIONS = replace(
    CORRECTED_SESSIONS,
    name="live_sessions",
    partition_by=partition_by_timestamp_week(
        f"if(duration_s < {SECONDS_PER_DAY}, session_end, NULL)"
    ),
)
LIVE_ROUNDS = replace(ROUNDS, name="live_rounds")
LIVE_ROUNDS_HISTORY = Table(
    "live_rounds_history",
    EVENTS.pick(*ROUNDS_MODEL.reads),
    partition_by=EVENTS.partition_by,
)
# Play statistics per viewer, day and batch, used to prune the history table's week partitions.
_PLAY_DAYS = Table(
    "live_rounds_days",
    {
        **EVENTS.pick(*VIEWER_KEY),
        "day": "date",
        "batch": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
        "lowest_outcome_id": "bigint",
        "last_outcome": "struct<at: timestamp, falling_id: bigint>",
    },
)


def live_sessions(
    events: DataFrame, warehouse: Warehouse, gap_s: int = SESSION_GAP_S
) -> StreamingJob:
    """Build a job that upserts corrected sessions; late events may extend or merge stored ones.

    The sessions table is the only state: new activity is merged into it and events are not stored.
    """
    start = add_seconds("session_start", -gap_s)
    end = add_seconds("session_end", gap_s)
    is_within_gap = (seconds_between("session_end", "new_from") < gap_s) & (
        seconds_between("new_until", "session_start") < gap_s
    )

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            spans = scratch.save(activity_spans(batch, gap_s))
            weeks = {
                UNDATED_WEEK,
                *_collect_weeks(
                    spans.select(
                        _explode_days(start, add_seconds(end, SECONDS_PER_DAY))
                    )
                ),
            }
            spans_by_day = spans.select(
                *VIEWER_KEY,
                _explode_days(start, end),
                col("session_start").alias("new_from"),
                col("session_end").alias("new_until"),
            )
            stored = warehouse.read(LIVE_SESSIONS, week=weeks)
            stored = stored.select("*", _explode_days("session_start", "session_end"))
            matched = join_null_safe(stored, spans_by_day, [*VIEWER_KEY, "day"]).where(
                is_within_gap
            )
            affected_sessions = scratch.save(
                matched.select(*LIVE_SESSIONS.columns).distinct()
            )
            merged = merge_spans(union_all([affected_sessions, spans]), gap_s)
            stale_keys = affected_sessions.select(*LIVE_SESSIONS.key)
            warehouse.upsert(LIVE_SESSIONS, merged, [stale_keys], progress, week=weeks)

    feed = events.where(all_not_null([EVENT_TIME])).select(*VIEWER_KEY, EVENT_TIME)
    return StreamingJob(warehouse, LIVE_SESSIONS, feed, process_batch)


def live_rounds(events: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that maintains the rounds table from events arriving in any order.

    Only the intervals of a viewer's history around new events are recomputed, so a late event for
    a high-volume account reprocesses about one day of plays rather than its full history.
    """

    def process_batch(batch: DataFrame, progress: Progress) -> None:
        (batch_id,) = progress.values()
        new_plays = append_history(
            warehouse, LIVE_ROUNDS_HISTORY, batch, progress, saved=True
        ).rows
        warehouse.append(
            _PLAY_DAYS, _aggregate_play_days(new_plays, batch_id), progress
        )
        play_days = semi_join(warehouse.read(_PLAY_DAYS), new_plays, VIEWER_KEY)
        with ScratchDir(warehouse.spark) as scratch:
            intervals = scratch.save(_find_intervals_to_recompute(play_days, batch_id))
            weeks = _collect_weeks(intervals)
            plays = _filter_to_intervals(
                warehouse.read(LIVE_ROUNDS_HISTORY, week=weeks), EVENT_TIME, intervals
            )
            plays = scratch.save(plays, compact=True)
            stored = _filter_to_intervals(
                warehouse.read(LIVE_ROUNDS, week=weeks), "round_end", intervals
            )
            changes = scratch.save(
                diff_rows(stored, prediction_rounds(plays)), compact=True
            )
            warehouse.apply_differences(LIVE_ROUNDS, changes, progress, week=weeks)

    feed = events.where(STANDARD_RULES.is_play()).select(*LIVE_ROUNDS_HISTORY.columns)
    return StreamingJob(
        warehouse, LIVE_ROUNDS, feed, process_batch, (LIVE_ROUNDS_HISTORY, _PLAY_DAYS)
    )


def _aggregate_play_days(plays: DataFrame, batch_id: int) -> DataFrame:
    is_outcome = has_type(*OUTCOMES)
    outcome = struct(
        col(EVENT_TIME).alias("at"), bitwise_not("event_id").alias("falling_id")
    )
    return plays.groupBy(*VIEWER_KEY, utc_date(EVENT_TIME).alias("day")).agg(
        lit(batch_id).alias("batch"),
        F.min(EVENT_TIME).alias("first_at"),
        F.max(EVENT_TIME).alias("last_at"),
        F.min(when(is_outcome, col("event_id"))).alias("lowest_outcome_id"),
        F.max(when(is_outcome, outcome)).alias("last_outcome"),
    )


def _find_intervals_to_recompute(play_days: DataFrame, batch_id: int) -> DataFrame:
    """Return the (`since`, `until`] intervals of each `day` whose rounds the batch may change.

    An outcome splits a history into independent intervals if no outcome with a lower id has an
    equal or later timestamp. Each day's last outcome from earlier batches is a candidate boundary,
    and everything between the two boundaries around a new event is recomputed. A null bound means
    the interval is unbounded on that side.
    """
    is_new = col("batch") == batch_id
    daily_stats = play_days.groupBy(*VIEWER_KEY, "day").agg(
        F.max("last_at").alias("last_at"),
        F.min("lowest_outcome_id").alias("lowest_id"),
        F.max(when(~is_new, col("last_outcome"))).alias("tried"),
        F.min(when(is_new, col("lowest_outcome_id"))).alias("lowest_new_id"),
        F.min(when(is_new, col("first_at"))).alias("first_new"),
        F.max(when(is_new, col("last_at"))).alias("last_new"),
    )
    preceding_window = Window.partitionBy(*VIEWER_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    min_new_or_later_id = least(
        "lowest_new_id", F.min("lowest_id").over(preceding_window.orderBy(desc("day")))
    )
    is_boundary = coalesce(
        bitwise_not("tried.falling_id") < min_new_or_later_id, lit(True)
    )
    split_day_expr = """stack(2,
        fences, timestamp(NULL), fence, first_new <= coalesce(fence, first_new), true,
        fences + 1, fence, timestamp(NULL), last_new > fence, last_at > fence
    ) AS (stretch, since, until, has_news, has_plays)"""
    return (
        daily_stats.withColumn("fence", when(is_boundary, col("tried.at")))
        .withColumn("fences", count("fence").over(preceding_window.orderBy("day")))
        .selectExpr(*VIEWER_KEY, "day", split_day_expr)
        .where("has_plays")
        .withColumn(
            "replayed",
            F.max("has_news").over(Window.partitionBy(*VIEWER_KEY, "stretch")),
        )
        .where("replayed")
        .select(*VIEWER_KEY, "day", "since", "until")
    )


def _filter_to_intervals(
    df: DataFrame, time_col: str, intervals: DataFrame
) -> DataFrame:
    in_interval = f"(since IS NULL OR {time_col} > since) AND (until IS NULL OR {time_col} <= until)"
    joined = df.withColumn("day", utc_date(time_col)).join(
        intervals, [*VIEWER_KEY, "day"]
    )
    return joined.where(in_interval).select(*df.columns)


def _explode_days(start: Column | str, end: Column | str) -> Column:
    """Generate one row per UTC `day` from `start` to `end`, inclusive."""
    epoch_days = sequence(unix_date(utc_date(start)), unix_date(utc_date(end)))
    return explode(transform(epoch_days, lambda day: date_from_unix_date(day))).alias(
        "day"
    )


def _collect_weeks(days: DataFrame) -> set[str]:
    return {
        week
        for (week,) in days.selectExpr("string(trunc(day, 'week'))")
        .distinct()
        .collect()
    }
