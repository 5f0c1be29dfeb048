"""Validate and load the manually maintained seed data for games and seasons."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from spectadeck.functions.events import all_not_null
from spectadeck.operators.joins import flag_present, union_all
from spectadeck.schema import GAME_SEASONS, GAMES, Table
from spectadeck.sources.scratch import saved
from spectadeck.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Seeds:
    games: DataFrame
    game_seasons: DataFrame

    def tables(self) -> list[tuple[Table, DataFrame]]:
        """Return (table, DataFrame) pairs, parent tables first."""
        return [(GAMES, self.games), (GAME_SEASONS, self.game_seasons)]


def count_seed_violations(seeds: Seeds) -> DataFrame:
    """Count input rows (`offered_rows`) and rows violating each constraint, per `table_name`."""
    game_keys = seeds.games.select(*GAMES.key).distinct()

    def count_violations(table: Table, df: DataFrame) -> DataFrame:
        is_too_long = length("name") > table.max_lengths["name"]
        key_counts = df.groupBy(*table.key).agg(
            F.count("*").alias("copies"), count_if(is_too_long).alias("long_names")
        )
        row_count = col("copies")
        has_non_null_key = all_not_null(table.key)
        counts = {
            "offered_rows": row_count,
            "null_keys": when(~has_non_null_key, row_count),
            "repeated_keys": when(has_non_null_key & (row_count > 1), row_count),
            "long_names": col("long_names"),
            "unknown_games": when(
                all_not_null(GAMES.key) & ~col("is_known"), row_count
            ),
        }
        return flag_present(key_counts, game_keys, GAMES.key, "is_known").select(
            lit(table.name).alias("table_name"),
            *(
                coalesce(F.sum(count), lit(0)).alias(name)
                for name, count in counts.items()
            ),
        )

    return union_all(count_violations(table, df) for table, df in seeds.tables())


def validate_seed_keys(seeds: Seeds) -> None:
    """Raise on null or duplicate keys, since foreign key checks depend on valid parent keys."""
    keys = union_all(
        df.select(lit(table.name).alias("table"), *table.key).withColumn(
            "is_whole", all_not_null(table.key)
        )
        for table, df in seeds.tables()
    )
    invalid_key = (
        keys.groupBy(*keys.columns).count().where("count > 1 OR NOT is_whole").first()
    )
    if invalid_key:
        raise ValueError(
            f"The seeds have a null or repeated key: {invalid_key.asDict()}"
        )


def load_seeds(warehouse: Warehouse, seeds: Seeds) -> DataFrame:
    """Overwrite both tables if the seeds satisfy all constraints; otherwise leave both unchanged.

    Returns the output of `count_seed_violations` with each table's final `stored_rows` count.
    """
    violations = saved(count_seed_violations(seeds))
    warehouse.create(GAMES, GAME_SEASONS)
    if violations.where(
        "null_keys + repeated_keys + long_names + unknown_games > 0"
    ).isEmpty():
        for table, df in seeds.tables():
            warehouse.replace(table, df)
    stored_counts = union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS stored_rows"
        )
        for table, _ in seeds.tables()
    )
    return violations.join(stored_counts, "table_name")
