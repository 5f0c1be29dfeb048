"""Full rebuilds, from the staged files to every published table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from spectadeck.operators.joins import union_all
from spectadeck.plans.loading import get_quarantine_table, reload_table
from spectadeck.plans.publishing import (
    ROUNDS_MODEL,
    SESSIONS_MODEL,
    copy_table,
    publish,
)
from spectadeck.plans.seeding import Seeds, validate_seed_keys
from spectadeck.schema import (
    BASE_TABLES,
    CARDS,
    EVENTS,
    HANDS,
    ROUNDS,
    SEASON_KEY,
    SESSIONS,
    STAGED_TABLES,
    Table,
)
from spectadeck.session import run_concurrently
from spectadeck.sources.stage import Stage
from spectadeck.sources.warehouse import Progress, Warehouse


def ingest_all(
    stage: Stage, warehouse: Warehouse, seeds: Seeds, run_id: str | None = None
) -> None:
    """Overwrite the five base tables in dependency order: two from seeds, three from the stage.

    The job is idempotent. With a `run_id`, a restart under the same id skips the tables that
    were already completed. Seeds with a null or duplicate key are rejected before anything is
    written; all other seeds are written unchanged.
    """
    validate_seed_keys(seeds)
    progress = _idempotency_marker(run_id)

    def seed_table(table: Table, df: DataFrame) -> None:
        if not warehouse.have_reached(progress, table):
            warehouse.replace(table, df, progress)

    # Each level depends only on the levels before it.
    dependency_levels = [
        [partial(seed_table, table, df) for table, df in seeds.tables()]
        + [partial(warehouse.create, table) for table in STAGED_TABLES],
        [
            partial(reload_table, stage, warehouse, table, progress)
            for table in (CARDS, EVENTS)
        ],
        [partial(reload_table, stage, warehouse, HANDS, progress)],
    ]
    for steps in dependency_levels:
        run_concurrently(warehouse.spark, steps)


def rebuild_warehouse(
    stage: Stage,
    warehouse: Warehouse,
    staging: Warehouse,
    seeds: Seeds,
    run_id: str | None = None,
) -> None:
    """Ingest all base tables, publish sessions and rounds, and copy the rounds to `staging`."""
    progress = _idempotency_marker(run_id)
    ingest_all(stage, warehouse, seeds, run_id)
    publish_steps = (
        partial(publish, warehouse, model, progress)
        for model in (SESSIONS_MODEL, ROUNDS_MODEL)
        if not warehouse.have_reached(progress, model.table)
    )
    run_concurrently(warehouse.spark, publish_steps)
    copy_table(ROUNDS, warehouse, staging)


def summarize_ingest(warehouse: Warehouse) -> DataFrame:
    """Return the input, loaded and rejected row counts for each base table."""

    def read_labeled_rows(source_table: Table, table: Table) -> DataFrame:
        labels = (
            f"'{table.name}' AS table_name",
            f"{source_table is table} AS is_loaded",
        )
        return warehouse.read(source_table).selectExpr(*labels)

    # Placeholder rows with a null `is_loaded` keep empty tables in the summary.
    placeholders = warehouse.spark.range(1, numPartitions=1).select(
        explode(lit([table.name for table in BASE_TABLES])).alias("table_name")
    )
    loaded = [read_labeled_rows(table, table) for table in BASE_TABLES]
    rejected = [
        read_labeled_rows(get_quarantine_table(table), table) for table in STAGED_TABLES
    ]
    return (
        union_all([placeholders, *loaded, *rejected])
        .groupBy("table_name")
        .agg(
            count("is_loaded").alias("offered_rows"),
            count_if("is_loaded").alias("loaded_rows"),
            count_if(~col("is_loaded")).alias("rejected_rows"),
        )
    )


def summarize_tables(
    warehouse: Warehouse,
    staging: Warehouse,
    keys: Sequence[str] = SEASON_KEY,
    **extra_dfs: DataFrame,
) -> DataFrame:
    """Aggregate table row counts and durations by `keys`, for reconciling runs.

    Each DataFrame in `extra_dfs` adds a row count column named after its keyword.
    """

    def summarize(
        count_alias: str, df: DataFrame, duration_alias: str | None = None
    ) -> DataFrame:
        duration_aggs = (
            [F.sum("duration_s").alias(duration_alias)] if duration_alias else []
        )
        return df.groupBy(*keys).agg(count("*").alias(count_alias), *duration_aggs)

    events = warehouse.read(EVENTS)
    hand_sizes = warehouse.read(HANDS).groupBy("event_id").count()
    summaries = union_all(
        [
            events.join(hand_sizes, "event_id", "left")
            .groupBy(*keys)
            .agg(count("*").alias("event_rows"), F.sum("count").alias("hand_rows")),
            summarize("session_rows", warehouse.read(SESSIONS), "session_seconds"),
            summarize("round_rows", warehouse.read(ROUNDS), "round_seconds"),
            *(summarize(name, df) for name, df in extra_dfs.items()),
            summarize("staging_rows", staging.read(ROUNDS)),
        ]
    )
    metric_columns = [name for name in summaries.columns if name not in keys]
    sums = (expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns)
    return summaries.groupBy(*keys).agg(*sums)


def _idempotency_marker(run_id: str | None) -> Progress | None:
    return {f"rebuild {run_id}": 1} if run_id else None
