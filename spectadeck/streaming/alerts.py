"""Streaming alerts for deals with a missing outcome or missing hand data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
)

from spectadeck.functions.events import all_not_null, has_type
from spectadeck.functions.time import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    add_seconds,
    time_bucket,
)
from spectadeck.functions.totals import max_aggregate, sum_aggregate
from spectadeck.operators.as_of import join_as_of
from spectadeck.operators.joins import join_null_safe, union_all
from spectadeck.operators.rounds import STANDARD_RULES
from spectadeck.schema import (
    DEAL,
    EVENT_TIME,
    EVENTS,
    OUTCOMES,
    VIEWER_KEY,
    Table,
    partition_by_timestamp_week,
)
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.warehouse import Progress, Warehouse
from spectadeck.streaming.history import append_history, week_of, with_adjacent_weeks
from spectadeck.streaming.runner import StreamingJob

TIMEOUT_S = 600

STALLED_DEALS = Table(
    "stalled_deals",
    {
        "event_id": "bigint",
        "season_id": "bigint",
        "game_id": "bigint",
        "user_id": "bigint",
        "dealt_at": "timestamp",
        "deadline_at": "timestamp",
    },
    key=("event_id",),
    partition_by=partition_by_timestamp_week("dealt_at"),
)
_STALLED_DEALS_HISTORY = Table(
    "stalled_deals_history",
    EVENTS.pick(*VIEWER_KEY, EVENT_TIME, "event_id", "message_type_id"),
    partition_by=EVENTS.partition_by,
)
_MAX_EVENT_TIME_KEY = "latest event time in microseconds"

DEAL_HANDS = Table(
    "deal_hands",
    {
        "receipt_id": "bigint",
        "event_id": "bigint",
        "hand_cards": "bigint",
        "last_card_at": "timestamp",
        "received_at": "timestamp",
    },
    key=("receipt_id",),
    partition_by=partition_by_timestamp_week("received_at"),
)
# Deal receipts populate receipt_id; hand rows populate card_position and card_id.
_DEAL_HANDS_HISTORY = Table(
    "deal_hands_history",
    {
        "event_id": "bigint",
        "received_at": "timestamp",
        "receipt_id": "bigint",
        "card_position": "bigint",
        "card_id": "bigint",
    },
    partition_by=partition_by_timestamp_week("received_at"),
)


def stalled_deals(
    events: DataFrame, warehouse: Warehouse, patience_s: int = TIMEOUT_S
) -> StreamingJob:
    """Build a job that alerts on deals with no outcome within `patience_s` seconds.

    A deal times out once the maximum event time across all viewers passes its deadline. A
    late-arriving outcome retracts the alert if its event time is within the deadline.
    """

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        appended = append_history(warehouse, _STALLED_DEALS_HISTORY, batch_df, progress)
        if not appended.weeks:
            return
        changed_df = appended.rows
        weeks = set(appended.weeks)
        max_event_micros = changed_df.agg(F.max(unix_micros(EVENT_TIME))).first()[0]
        prev_max_micros = warehouse.revision(STALLED_DEALS).progress.get(
            _MAX_EVENT_TIME_KEY
        )
        if prev_max_micros is not None:
            # Re-evaluate deals that had not yet timed out, even if they have no new events.
            pending_since = timestamp_micros(
                lit(prev_max_micros - patience_s * MICROS_PER_SECOND)
            )
            recent_df = warehouse.read(
                _STALLED_DEALS_HISTORY,
                week=with_adjacent_weeks([week_of(prev_max_micros)]),
            )
            changed_df = union_all(
                [changed_df, recent_df.where(col(EVENT_TIME) >= pending_since)]
            )
            weeks.add(week_of(prev_max_micros))
            max_event_micros = max(max_event_micros, prev_max_micros)

        weeks = with_adjacent_weeks(weeks)
        history_df = warehouse.read(_STALLED_DEALS_HISTORY, week=weeks)
        affected_df = _find_affected_rows(
            history_df.where(has_type(DEAL, *OUTCOMES)),
            changed_df,
            VIEWER_KEY,
            EVENT_TIME,
            patience_s,
        )
        with ScratchDir(warehouse.spark) as scratch:
            affected_df = scratch.save(affected_df)
            deals = affected_df.where(has_type(DEAL) & col("in_reach"))
            unmatched_deals = _find_deals_without_outcome(
                deals, affected_df.where(has_type(*OUTCOMES)), patience_s
            )
            warehouse.upsert(
                STALLED_DEALS,
                unmatched_deals.where(unix_micros("deadline_at") < max_event_micros),
                replacing=[deals.select("event_id")],
                progress={**progress, _MAX_EVENT_TIME_KEY: max_event_micros},
                week=weeks,
            )

    stream_df = events.where(STANDARD_RULES.is_placed()).select(
        *_STALLED_DEALS_HISTORY.columns
    )
    return StreamingJob(
        warehouse, STALLED_DEALS, stream_df, process_batch, (_STALLED_DEALS_HISTORY,)
    )


def deal_hands(
    receipts: DataFrame,
    hand_rows: DataFrame,
    warehouse: Warehouse,
    patience_s: int = TIMEOUT_S,
) -> StreamingJob:
    """Build a job that counts cards received within +/- `patience_s` seconds of a deal receipt."""

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        appended = append_history(warehouse, _DEAL_HANDS_HISTORY, batch_df, progress)
        weeks = with_adjacent_weeks(appended.weeks)
        history_df = warehouse.read(_DEAL_HANDS_HISTORY, week=weeks)
        with ScratchDir(warehouse.spark) as scratch:
            affected_df = _find_affected_rows(
                history_df, appended.rows, ["event_id"], "received_at", patience_s
            )
            affected_df = scratch.save(affected_df)
            deals = (
                affected_df.where("in_reach AND receipt_id IS NOT NULL")
                .select("receipt_id", "event_id", "received_at")
                .distinct()
            )
            deltas_df = scratch.save(
                _compute_card_count_deltas(
                    affected_df.where("receipt_id IS NULL"), patience_s
                )
            )
            joined_df = join_as_of(
                deals,
                deltas_df,
                ["event_id"],
                when=("at_micros", "<=", unix_micros("received_at")),
                hand_cards=sum_aggregate("change"),
                last_card_at=max_aggregate("card_at"),
            ).withColumn("last_card_at", expr("if(hand_cards > 0, last_card_at, NULL)"))
            warehouse.upsert(
                DEAL_HANDS,
                joined_df,
                [deals.select("receipt_id")],
                progress,
                week=weeks,
            )

    stream_df = union_all(
        [
            receipts.where(has_type(DEAL)).select(
                "event_id", "received_at", "receipt_id"
            ),
            hand_rows.where(all_not_null(["card_position", "card_id"])).drop(
                "match_end_card"
            ),
        ]
    ).where("event_id IS NOT NULL")
    return StreamingJob(
        warehouse, DEAL_HANDS, stream_df, process_batch, (_DEAL_HANDS_HISTORY,)
    )


def _find_affected_rows(
    history_df: DataFrame,
    changed_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_s: int,
) -> DataFrame:
    """Return the history rows that `changed_df` may affect, flagged `in_reach`, plus context rows.

    A row can only affect rows in the same or an adjacent time bucket of `bucket_s` seconds.
    Re-evaluating those requires one more bucket on each side.
    """
    if not 0 < bucket_s <= SECONDS_PER_DAY:
        raise ValueError(
            f"The patience must be between a second and a day, not {bucket_s} seconds"
        )
    bucket = time_bucket(time_col, bucket_s)
    required_buckets = (
        changed_df.withColumn("step", expr("explode(sequence(-2, 2))"))
        .groupBy(*keys, (bucket + col("step")).alias("slot"))
        .agg(expr("any(abs(step) <= 1)").alias("in_reach"))
    )
    return join_null_safe(
        history_df.withColumn("slot", bucket), required_buckets, [*keys, "slot"]
    )


def _find_deals_without_outcome(
    deals: DataFrame, outcomes: DataFrame, patience_s: int
) -> DataFrame:
    """Return deals with no outcome between `dealt_at` and `deadline_at`.

    The deadline falls in the time bucket after the deal's, so only the last outcome in the deal's
    bucket and the first in the next one need to be checked.
    """
    stack_expr = f"stack(2, slot, {EVENT_TIME}, NULL, slot - 1, NULL, {EVENT_TIME}) AS (slot, own, next)"
    outcome_bounds = (
        outcomes.selectExpr(*VIEWER_KEY, stack_expr)
        .groupBy(*VIEWER_KEY, "slot")
        .agg(F.max("own").alias("last_own"), F.min("next").alias("first_next"))
    )
    return (
        join_null_safe(deals, outcome_bounds, [*VIEWER_KEY, "slot"], "left")
        .withColumnRenamed(EVENT_TIME, "dealt_at")
        .withColumn("deadline_at", add_seconds("dealt_at", patience_s))
        .where("(last_own >= dealt_at OR first_next <= deadline_at) IS NOT TRUE")
    )


def _compute_card_count_deltas(cards: DataFrame, patience_s: int) -> DataFrame:
    """Emit +1 and -1 at the times each card of an event starts and stops matching deal receipts.

    A running sum gives the distinct card count for any receipt without a pairwise join of receipts
    and hand rows. Additional rows record when each `card_at` enters the tolerance window.
    """
    card_key = ("event_id", "card_position", "card_id")
    tolerance_micros = patience_s * MICROS_PER_SECOND
    received_micros = unix_micros("received_at")
    prev_interval_end = lag("stops").over(Window.partitionBy(*card_key).orderBy("slot"))
    deltas_df = (
        cards.groupBy(*card_key, "slot")
        .agg(
            F.min(received_micros - tolerance_micros).alias("starts"),
            F.max(received_micros + tolerance_micros + 1).alias("stops"),
        )
        .withColumn("starts", greatest("starts", prev_interval_end))
        .selectExpr("event_id", "stack(2, starts, 1, stops, -1) AS (at_micros, change)")
    )
    card_times_df = cards.select(
        "event_id",
        (received_micros - tolerance_micros).alias("at_micros"),
        col("received_at").alias("card_at"),
    )
    return union_all([deltas_df, card_times_df])
