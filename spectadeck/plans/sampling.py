"""Build development copies from a sample of viewers, keeping each viewer's full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from spectadeck.schema import EVENTS, HANDS
from spectadeck.sources.warehouse import Warehouse


def is_sampled(fraction: float, seed: int = 0) -> Column:
    """Return a deterministic sampling predicate that depends only on `user_id` and the seed."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "user_id"), 11) / 2**53
    return normalized_hash < fraction


def sample_viewers(
    source: Warehouse, target: Warehouse, fraction: float, seed: int = 0
) -> None:
    """Overwrite the events and hands in `target` with those of a `fraction` of source viewers."""
    target.replace(EVENTS, source.read(EVENTS).where(is_sampled(fraction, seed)))
    target.replace(
        HANDS, source.read(HANDS).join(target.read(EVENTS), "event_id", "left_semi")
    )


def count_rows_per_viewer(events: DataFrame, hands: DataFrame) -> DataFrame:
    """Count the event rows and hand rows for each viewer."""
    return (
        events.join(hands.groupBy("event_id").count(), "event_id", "left")
        .groupBy("user_id")
        .agg(count("*").alias("event_rows"), F.sum("count").alias("hand_rows"))
        .fillna(0, subset=["hand_rows"])
    )
