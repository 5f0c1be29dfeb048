"""Delete seasons from the warehouse, cascading to all dependent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from spectadeck.operators.joins import union_all
from spectadeck.plans.lookups import upsert_with_copies
from spectadeck.plans.publishing import MODELS
from spectadeck.schema import CARDS, EVENTS, GAME_SEASONS, HANDS, SEASON_KEY, Table
from spectadeck.sources.warehouse import Warehouse

_PURGED_TABLES = (GAME_SEASONS, CARDS, EVENTS, HANDS)


def purge_season(warehouse: Warehouse, season_name: str) -> DataFrame:
    """Delete the seasons named `season_name` and their cards, events, hands, sessions and rounds.

    Child rows are deleted before their parents, so no row is ever orphaned and an interrupted
    purge can resume from the remaining parent rows. Returns each base table's row counts.
    """
    snapshots = {table.name: warehouse.read(table) for table in _PURGED_TABLES}
    season_keys = (
        snapshots[GAME_SEASONS.name]
        .where(col("name") == season_name)
        .select(*SEASON_KEY)
    )

    def get_keys_to_delete(table: Table) -> DataFrame:
        df = snapshots[table.name].join(
            broadcast(season_keys), list(SEASON_KEY), "left_semi"
        )
        return df.select(*table.key)

    upsert_with_copies(
        warehouse, HANDS, None, [get_keys_to_delete(CARDS), get_keys_to_delete(EVENTS)]
    )
    published_tables = [
        model.table for model in MODELS if warehouse.revision(model.table).number
    ]
    for table in (*published_tables, EVENTS, CARDS, GAME_SEASONS):
        upsert_with_copies(warehouse, table, None, [season_keys])

    counts = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", f"count(*) AS {count_alias}")
        for table in _PURGED_TABLES
        for count_alias, df in (
            ("earlier", snapshots[table.name]),
            ("later", warehouse.read(table)),
        )
    )
    return counts.groupBy("table_name").agg(
        F.sum("earlier").alias("rows_before"),
        (F.sum("earlier") - F.sum("later")).alias("deleted_rows"),
        F.sum("later").alias("rows_after"),
    )
