"""Synchronize the stored card catalogue with a staged snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, struct, when

from spectadeck.operators.integrity import filter_accepted
from spectadeck.plans.deliveries import INSERTED, UNCHANGED, UPDATED
from spectadeck.plans.loading import (
    checked_records,
    get_quarantine_table,
    filter_rejected_lines,
)
from spectadeck.plans.lookups import refresh_copies
from spectadeck.schema import CARDS, HANDS
from spectadeck.sources.scratch import saved
from spectadeck.sources.stage import Stage
from spectadeck.sources.warehouse import Warehouse

RETAINED = "retained"
DELETED = "deleted"


def sync_card_catalogue(stage: Stage, warehouse: Warehouse) -> DataFrame:
    """Insert, update and delete cards in a single write to match the staged snapshot.

    Cards missing from the snapshot are retained while a hand references them. The snapshot's
    rejected lines overwrite the quarantine table. Returns each card's `change_kind` and `hand_rows`.
    """
    export = stage.export_of(CARDS)
    value_struct = struct(*CARDS.value_columns)
    stored_cards = warehouse.read(CARDS).select("card_id", value_struct.alias("stored"))
    reference_counts = (
        warehouse.read(HANDS).groupBy("card_id").agg(count("*").alias("hand_rows"))
    )
    change_kind = (
        when(isnull("stored"), INSERTED)
        .when(
            isnull("edition"), when(col("hand_rows") > 0, RETAINED).otherwise(DELETED)
        )
        .when(col("stored") == col("edition"), UNCHANGED)
        .otherwise(UPDATED)
    )
    with checked_records(stage.lines(export), export, warehouse) as records:
        warehouse.replace(get_quarantine_table(CARDS), filter_rejected_lines(records))
        changes = saved(
            filter_accepted(records)
            .select("card_id", value_struct.alias("edition"))
            .join(stored_cards, "card_id", "full")
            .join(reference_counts, "card_id", "left")
            .fillna(0, ["hand_rows"])
            .withColumn("change_kind", change_kind)
        )

    def filter_changes(*kinds: str) -> DataFrame:
        return changes.where(col("change_kind").isin(*kinds))

    if not filter_changes(INSERTED, UPDATED, DELETED).isEmpty():
        upsert_rows = filter_changes(INSERTED, UPDATED).select("card_id", "edition.*")
        warehouse.upsert(
            CARDS, upsert_rows, [filter_changes(UPDATED, DELETED).select("card_id")]
        )
    refresh_copies(warehouse, CARDS)
    return changes.select("card_id", "change_kind", "hand_rows")
