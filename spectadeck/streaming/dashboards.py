"""Streaming dashboard metrics: audience per game, daily leaderboards and delivery health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    row_number,
)

from spectadeck.functions.events import all_not_null, has_type, points_won
from spectadeck.functions.time import (
    SECONDS_PER_HOUR,
    add_seconds,
    seconds_between,
    time_bucket_start,
    utc_date,
)
from spectadeck.operators.integrity import FAULT, mark_invalid_rows
from spectadeck.operators.joins import semi_join, join_null_safe
from spectadeck.schema import (
    EVENT_TIME,
    EVENTS,
    GAMES,
    SELECTION,
    SUCCESS,
    Table,
    partition_by_date_week,
    partition_by_timestamp_week,
)
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.warehouse import Progress, Warehouse
from spectadeck.streaming.history import append_history, with_adjacent_weeks
from spectadeck.streaming.runner import StreamingJob

AUDIENCE_WINDOW_S = 30 * 60
AUDIENCE_SLIDE_S = 5 * 60
LATE_AFTER_S = 30 * 60

LIVE_AUDIENCE = Table(
    "live_audience",
    {
        "game_id": "bigint",
        "window_start": "timestamp",
        "viewers": "bigint",
        "event_count": "bigint",
        "selections": "bigint",
    },
    key=("game_id", "window_start"),
    partition_by=partition_by_timestamp_week("window_start"),
)
_LIVE_AUDIENCE_HISTORY = Table(
    "live_audience_history",
    {
        "game_id": "bigint",
        "step_start": "timestamp",
        "user_id": "bigint",
        "event_count": "bigint",
        "selections": "bigint",
    },
    partition_by=partition_by_timestamp_week("step_start"),
)

DELIVERY_HEALTH = Table(
    "delivery_health",
    {
        "hour_start": "timestamp",
        "row_count": "bigint",
        "receipts": "bigint",
        "replays": "bigint",
        "invalid_receipts": "bigint",
        "late_receipts": "bigint",
        "max_lag_s": "bigint",
    },
    key=("hour_start",),
)
_DELIVERY_HEALTH_HISTORY = Table(
    "delivery_health_history",
    {
        "hour_start": "timestamp",
        "receipt_id": "bigint",
        "lag_s": "bigint",
        "is_valid": "boolean",
        "copies": "bigint",
    },
    partition_by=partition_by_timestamp_week("hour_start"),
)

DAILY_LEADERBOARD = Table(
    "daily_leaderboard",
    {
        "game_id": "bigint",
        "play_date": "date",
        "place": "int",
        "game_name": "string",
        "user_id": "bigint",
        "points": "bigint",
    },
    key=("game_id", "play_date", "place"),
)
_DAILY_LEADERBOARD_HISTORY = Table(
    "daily_leaderboard_history",
    {"game_id": "bigint", "play_date": "date", "user_id": "bigint", "points": "bigint"},
    partition_by=partition_by_date_week("play_date"),
)


def live_audience(events: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that counts each game's exact audience in 30-minute windows sliding by 5 minutes.

    Each batch is pre-aggregated to one row per viewer and five-minute bucket, and the windows that
    contain those buckets are recomputed.
    """
    offsets = explode(lit(list(range(0, AUDIENCE_WINDOW_S, AUDIENCE_SLIDE_S))))

    def explode_offsets(
        df: DataFrame, time_col: str, sign: int, output_col: str
    ) -> DataFrame:
        shifted_time = add_seconds(time_col, sign * col("offset"))
        return (
            df.withColumn("offset", offsets)
            .withColumn(output_col, shifted_time)
            .drop("offset")
        )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        bucket_counts = batch_df.groupBy("game_id", "step_start", "user_id").agg(
            count("*").alias("event_count"),
            count_if(has_type(SELECTION)).alias("selections"),
        )
        appended = append_history(
            warehouse, _LIVE_AUDIENCE_HISTORY, bucket_counts, progress
        )
        weeks = with_adjacent_weeks(appended.weeks)
        history_df = warehouse.read(_LIVE_AUDIENCE_HISTORY, week=weeks)
        new_buckets = appended.rows.select("game_id", "step_start").distinct()
        windows = explode_offsets(new_buckets, "step_start", -1, "window_start").select(
            *LIVE_AUDIENCE.key
        )
        with ScratchDir(warehouse.spark) as scratch:
            affected_windows = scratch.save(windows.distinct())
            window_buckets = explode_offsets(
                affected_windows, "window_start", 1, "step_start"
            )
            metrics_df = (
                join_null_safe(history_df, window_buckets, ["step_start", "game_id"])
                .groupBy(*LIVE_AUDIENCE.key)
                .agg(
                    count_distinct("user_id").alias("viewers"),
                    F.sum("event_count").alias("event_count"),
                    F.sum("selections").alias("selections"),
                )
            )
            warehouse.upsert(
                LIVE_AUDIENCE, metrics_df, [affected_windows], progress, week=weeks
            )

    bucket_start = time_bucket_start(EVENT_TIME, AUDIENCE_SLIDE_S)
    stream_df = events.where(all_not_null([EVENT_TIME])).select(
        "game_id", bucket_start.alias("step_start"), "user_id", "message_type_id"
    )
    return StreamingJob(
        warehouse, LIVE_AUDIENCE, stream_df, process_batch, (_LIVE_AUDIENCE_HISTORY,)
    )


def delivery_health(receipts: DataFrame, warehouse: Warehouse) -> StreamingJob:
    """Build a job that maintains hourly counts of replayed, invalid and late receipts.

    Each batch is pre-aggregated to one row per receipt, which keeps bursts of replays cheap, and
    the affected hours are recomputed.
    """
    receipt_key = ("hour_start", "receipt_id", "lag_s")

    def aggregate_by_receipt(df: DataFrame) -> DataFrame:
        return df.groupBy(*receipt_key).agg(
            F.sum("copies").alias("copies"), bool_or("is_valid").alias("is_valid")
        )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        validated_df = mark_invalid_rows(batch_df, EVENTS, warehouse.read).select(
            time_bucket_start("received_at", SECONDS_PER_HOUR).alias("hour_start"),
            "receipt_id",
            seconds_between(EVENT_TIME, "received_at").alias("lag_s"),
            isnull(FAULT).alias("is_valid"),
            lit(1).alias("copies"),
        )
        appended = append_history(
            warehouse,
            _DELIVERY_HEALTH_HISTORY,
            aggregate_by_receipt(validated_df),
            progress,
        )
        affected_hours = appended.rows.select("hour_start").distinct()
        history_df = warehouse.read(_DELIVERY_HEALTH_HISTORY, week=appended.weeks)
        metrics_df = (
            aggregate_by_receipt(semi_join(history_df, affected_hours, ["hour_start"]))
            .groupBy("hour_start")
            .agg(
                F.sum("copies").alias("row_count"),
                count("*").alias("receipts"),
                expr("sum(copies - 1)").alias("replays"),
                count_if(~col("is_valid")).alias("invalid_receipts"),
                count_if(col("lag_s") >= LATE_AFTER_S).alias("late_receipts"),
                F.max("lag_s").alias("max_lag_s"),
            )
        )
        warehouse.upsert(DELIVERY_HEALTH, metrics_df, [affected_hours], progress)

    return StreamingJob(
        warehouse, DELIVERY_HEALTH, receipts, process_batch, (_DELIVERY_HEALTH_HISTORY,)
    )


def daily_leaderboard(
    events: DataFrame, warehouse: Warehouse, places: int = 10
) -> StreamingJob:
    """Build a job that ranks the top viewers by points for each game and UTC day.

    Negative points can drop a leader below a viewer outside the top N, so points are stored for all
    viewers, and the days affected by a batch are re-ranked.
    """
    leaderboard_key = ["game_id", "play_date"]
    rank_window = Window.partitionBy(*leaderboard_key).orderBy(
        desc("points"), "user_id"
    )

    def sum_points(df: DataFrame) -> DataFrame:
        return df.groupBy(*leaderboard_key, "user_id").agg(
            F.sum("points").alias("points")
        )

    def process_batch(batch_df: DataFrame, progress: Progress) -> None:
        appended = append_history(
            warehouse, _DAILY_LEADERBOARD_HISTORY, sum_points(batch_df), progress
        )
        affected_keys = appended.rows.select(*leaderboard_key).distinct()
        history_df = warehouse.read(_DAILY_LEADERBOARD_HISTORY, week=appended.weeks)
        leaderboard_df = (
            sum_points(history_df)
            .withColumn("place", row_number().over(rank_window))
            .where(col("place") <= places)
            .join(affected_keys, leaderboard_key, "left_semi")
            .join(
                warehouse.read(GAMES).withColumnRenamed("name", "game_name"),
                "game_id",
                "left",
            )
        )
        warehouse.upsert(DAILY_LEADERBOARD, leaderboard_df, [affected_keys], progress)

    stream_df = events.where(
        has_type(SUCCESS) & all_not_null([EVENT_TIME, "game_id"])
    ).select(
        "game_id",
        utc_date(EVENT_TIME).alias("play_date"),
        "user_id",
        points_won().alias("points"),
    )
    return StreamingJob(
        warehouse,
        DAILY_LEADERBOARD,
        stream_df,
        process_batch,
        (_DAILY_LEADERBOARD_HISTORY,),
    )
