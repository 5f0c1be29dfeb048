"""Warehouse jobs exposed as named queries, each run on a dataset in a scratch warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx

from spectadeck.operators.joins import flag_present, union_all
from spectadeck.plans import (
    catalogue,
    deliveries,
    enrichment,
    exporting,
    loading,
    lookups,
    publishing,
    purge,
    rebuild,
    replay,
    sampling,
    seeding,
    strict_loading,
    update,
)
from spectadeck.reports.watch_time import daily_watch_time
from spectadeck.schema import (
    BASE_TABLES,
    CARDS,
    EVENT_TIME,
    EVENTS,
    GAME_SEASONS,
    GAMES,
    HANDS,
    INCOMING_EVENTS,
    INCOMING_HANDS,
    ROUNDS,
    SEASON_KEY,
    SEEDED_TABLES,
    STAGED_TABLES,
    Table,
)
from spectadeck.session import run_concurrently
from spectadeck.sources.dataset import (
    copy_tables,
    read_events,
    read_table,
    read_tables,
    restored_stage,
    create_scratch_warehouse,
    stage_in_batches,
    create_dataset_warehouse,
)
from spectadeck.sources.scratch import ScratchDir, saved
from spectadeck.sources.stage import (
    CARD_FILES,
    EVENT_FILES,
    HAND_FILES,
    STANDARD_EXPORTS,
    Export,
    Stage,
    read_records,
)
from spectadeck.sources.warehouse import Warehouse

_DELIVERY = "incoming"
_TRIAL_SEASON = "warmup"
_EVENT_LOOKUP_VALUES = {"message_type": "card_voided", "reason": "disconnect"}
_LOOKUP_CARD_TYPE = "photo_finish"


def stage_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged files with their sizes and target tables."""
    with restored_stage(spark, data_dir) as stage:
        return saved(stage.listing())


def stage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged event record with its row-level error, if any, without loading it."""
    read_parent = partial(read_table, spark, data_dir)
    with restored_stage(spark, data_dir, EVENT_FILES) as stage:
        records = read_records(
            stage.lines(EVENT_FILES), EVENT_FILES, read_parent, ScratchDir(spark)
        )
    is_record = col("line_no") > EVENT_FILES.header_lines
    return records.where(is_record).select("file_path", "line_no", "line_text", "fault")


def load_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged card files and return the card catalogue."""
    return _load_in_order(spark, data_dir, CARD_FILES).read(CARDS)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged event files and return the event log."""
    return _load_in_order(spark, data_dir, EVENT_FILES).read(EVENTS)


def quarantined_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines quarantined by the event load, with their rejection reasons."""
    return _load_in_order(spark, data_dir, EVENT_FILES).read(
        loading.get_quarantine_table(EVENTS)
    )


def load_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the staged hands, after loading the cards and events they reference."""
    return _load_in_order(spark, data_dir, CARD_FILES, EVENT_FILES, HAND_FILES).read(
        HANDS
    )


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict load and return the status of each staged event file."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    with restored_stage(spark, data_dir, EVENT_FILES) as stage:
        return strict_loading.load_all_or_nothing(stage, warehouse, EVENTS)


def load_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event files in two batches, each with a no-op rerun, and return the load history."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    for stage in stage_in_batches(spark, data_dir, EVENT_FILES, waves=2):
        loading.load_new_files(stage, warehouse, EVENTS)
        loading.load_new_files(stage, warehouse, EVENTS)
    return loading.get_load_history(warehouse, EVENTS)


def ingest_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full ingest and return the input, loaded and rejected row counts per table."""
    return rebuild.summarize_ingest(_build_ingested_warehouse(spark, data_dir))


def rebuild_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the stage and summarize its tables by season."""
    warehouse = create_scratch_warehouse(spark)
    staging = create_scratch_warehouse(spark)
    with restored_stage(spark, data_dir) as stage:
        rebuild.rebuild_warehouse(
            stage, warehouse, staging, _read_seeds(spark, data_dir)
        )
    return rebuild.summarize_tables(warehouse, staging)


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a populated warehouse from the stage and summarize its tables by viewer key."""
    warehouse = create_dataset_warehouse(spark, data_dir, *SEEDED_TABLES, CARDS)
    staging = create_scratch_warehouse(spark)
    copy_tables(warehouse, data_dir, EVENTS, HANDS)
    models = (publishing.SESSIONS_MODEL, publishing.ROUNDS_MODEL)
    run_concurrently(
        spark, (partial(publishing.publish, warehouse, model) for model in models)
    )
    publishing.copy_table(ROUNDS, warehouse, staging)

    baseline_revision = warehouse.revision(EVENTS).number
    with restored_stage(spark, data_dir, EVENT_FILES, HAND_FILES) as stage:
        update.update_warehouse(stage, warehouse, staging)
    leading_columns = [*SEASON_KEY, "user_id", "event_rows", "new_events"]
    summary = rebuild.summarize_tables(
        warehouse,
        staging,
        keys=leading_columns[:3],
        new_events=warehouse.read(EVENTS, after=baseline_revision),
        view_rows=spark.table(warehouse.full_name(publishing.ROUND_DURATIONS_VIEW)),
    )
    return summary.select(*dict.fromkeys([*leading_columns, *summary.columns]))


def load_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return load results for the dataset's seeds and for seeds derived from the card catalogue."""
    cards = read_table(spark, data_dir, CARDS)
    catalogue_seeds = seeding.Seeds(
        cards.selectExpr("game_id", "game_name AS name").distinct(),
        cards.selectExpr("season_id", "season_name AS name", "game_id").distinct(),
    )
    return union_all(
        seeding.load_seeds(create_scratch_warehouse(spark), seeds).selectExpr(
            f"'{name}' AS seed_set", "*"
        )
        for name, seeds in (
            ("given", _read_seeds(spark, data_dir)),
            ("catalogue", catalogue_seeds),
        )
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register missing seasons, replay the quarantine and flag whether each line was released."""
    warehouse = _build_ingested_warehouse(spark, data_dir)

    def read_quarantined_lines() -> DataFrame:
        return union_all(
            warehouse.read(loading.get_quarantine_table(table)).select(
                lit(table.name).alias("target_table"), "file_path", "line_no"
            )
            for table in STAGED_TABLES
        )

    before = read_quarantined_lines()
    replay.register_missing_seasons(warehouse)
    replay.replay_quarantine(warehouse)
    flagged = flag_present(before, read_quarantined_lines(), before.columns, "is_held")
    return flagged.selectExpr(*before.columns, "NOT is_held AS released")


def sync_card_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the catalogue with the staged version and return each card with its change type."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS, HANDS)
    copy_tables(warehouse, data_dir, CARDS)
    with restored_stage(spark, data_dir, CARD_FILES) as stage:
        changes = catalogue.sync_card_catalogue(stage, warehouse)
    return warehouse.read(CARDS).join(changes, "card_id", "right")


def export_warehouse(
    spark: SparkSession, data_dir: str, delimiters: str = "|;\t"
) -> DataFrame:
    """Export tables, load them into a second warehouse and return its events with hand sizes."""
    source = create_dataset_warehouse(spark, data_dir, *STAGED_TABLES)
    target = create_scratch_warehouse(spark)
    exports = map(Export.delimited_by, STANDARD_EXPORTS, delimiters)
    with ScratchDir(spark) as scratch:
        stage = Stage(spark, str(scratch), [export.compressed() for export in exports])
        exporting.export_tables(source, stage)
        rebuild.ingest_all(stage, target, _read_seeds(spark, data_dir))
    hand_sizes = (
        target.read(HANDS).groupBy("event_id").agg(count("*").alias("hand_rows"))
    )
    return (
        target.read(EVENTS)
        .join(hand_sizes, "event_id", "left")
        .fillna(0, ["hand_rows"])
    )


def events_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from the catalog by its qualified name, as SQL users do."""
    return spark.table(
        create_dataset_warehouse(spark, data_dir, EVENTS).full_name(EVENTS.name)
    )


def refilled_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset hands to an empty table with its declared schema, then reload and return it."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.reset(HANDS)
    warehouse.append(HANDS, read_table(spark, data_dir, HANDS))
    return warehouse.read(HANDS)


def stored_daily_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily watch time report as a table for dashboards and read it back."""
    warehouse = create_scratch_warehouse(spark)
    report = daily_watch_time(read_events(spark, data_dir))
    table = Table("daily_watch_time", dict(report.dtypes))
    warehouse.replace(table, report)
    return warehouse.read(table)


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sessions table."""
    return _publish(spark, data_dir, publishing.SESSIONS_MODEL)


def viewing_sessions_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the sessions table with corrected boundaries and durations."""
    return _publish(spark, data_dir, publishing.CORRECTED_SESSIONS_MODEL)


def prediction_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the rounds table."""
    return _publish(spark, data_dir, publishing.ROUNDS_MODEL)


def staging_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the rounds table to a separate staging database and return the copy."""
    warehouse = create_dataset_warehouse(spark, data_dir, EVENTS)
    staging = create_scratch_warehouse(spark)
    publishing.publish(warehouse, publishing.ROUNDS_MODEL)
    publishing.copy_table(ROUNDS, warehouse, staging)
    return staging.read(ROUNDS)


def round_durations_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the round durations view over half the events, append the rest and read the view."""
    warehouse = create_scratch_warehouse(spark)
    events = read_events(spark, data_dir)
    median_id = events.agg(percentile_approx("event_id", 0.5, 100)).first()[0]
    is_first_half = col("event_id") <= median_id
    warehouse.append(EVENTS, events.where(is_first_half))
    publishing.publish_round_durations(warehouse)
    warehouse.append(EVENTS, events.where(~is_first_half))
    return spark.table(warehouse.full_name(publishing.ROUND_DURATIONS_VIEW))


def events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized event table with game, season, card and hand details."""
    warehouse = create_dataset_warehouse(spark, data_dir, *BASE_TABLES)
    enrichment.publish_enriched_events(warehouse)
    return warehouse.read(enrichment.ENRICHED_EVENTS)


def clustered_event_lookup(
    spark: SparkSession, data_dir: str, wanted: Mapping[str, str] = _EVENT_LOOKUP_VALUES
) -> DataFrame:
    """Look up events by message type and, separately, by reason in a copy clustered by both."""
    warehouse = create_dataset_warehouse(spark, data_dir, EVENTS)
    matches = _find_events(
        warehouse, lookups.cluster_table(warehouse, EVENTS, *wanted), wanted
    )
    return matches.select("lookup_column", "event_id", "user_id", *wanted, EVENT_TIME)


def clustered_hand_lookup(
    spark: SparkSession, data_dir: str, card_type: str = _LOOKUP_CARD_TYPE
) -> DataFrame:
    """Look up the hand rows for one card type in a copy clustered by `card_id`."""
    warehouse = create_dataset_warehouse(spark, data_dir, HANDS)
    hand_lookup = lookups.cluster_table(warehouse, HANDS, "card_id")
    return lookups.look_up_all(
        warehouse, hand_lookup, _get_card_ids_by_type(spark, data_dir, card_type)
    )


def refresh_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event and hand lookup results after each phase: delivery, file load and purge."""
    warehouse = create_scratch_warehouse(spark)
    copy_tables(warehouse, data_dir, GAME_SEASONS, *STAGED_TABLES)
    event_lookup = lookups.cluster_table(warehouse, EVENTS, *_EVENT_LOOKUP_VALUES)
    hand_lookup = lookups.cluster_table(warehouse, HANDS, "card_id")
    card_ids = _get_card_ids_by_type(spark, data_dir, _LOOKUP_CARD_TYPE)

    def run_lookups(phase: str) -> DataFrame:
        hands = lookups.look_up_all(warehouse, hand_lookup, card_ids)
        hands = hands.withColumn("lookup_column", lit("card_id"))
        return union_all(
            [hands, _find_events(warehouse, event_lookup, _EVENT_LOOKUP_VALUES)]
        ).select(
            lit(phase).alias("phase"),
            *(
                "lookup_column",
                "event_id",
                "card_position",
                "card_id",
                "user_id",
                EVENT_TIME,
            ),
        )

    deliveries.merge_events(
        warehouse, read_table(spark, data_dir, INCOMING_EVENTS), _DELIVERY
    )
    deliveries.append_hands(
        warehouse, read_table(spark, data_dir, INCOMING_HANDS), _DELIVERY
    )
    after_delivery = run_lookups("delivery")
    with restored_stage(spark, data_dir, EVENT_FILES) as stage:
        loading.load_table(stage, warehouse, EVENTS)
    after_load = run_lookups("load")
    purge.purge_season(warehouse, _TRIAL_SEASON)
    return union_all([after_delivery, after_load, run_lookups("purge")])


def append_incoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery to the events table and return the status of each incoming record."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    copy_tables(warehouse, data_dir, EVENTS)
    incoming = read_table(spark, data_dir, INCOMING_EVENTS)
    return deliveries.append_events(warehouse, incoming, _DELIVERY)


def append_incoming_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivery's events, then its hands, and return the inserted hand rows."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS, CARDS)
    copy_tables(warehouse, data_dir, EVENTS, HANDS)
    deliveries.append_events(
        warehouse, read_table(spark, data_dir, INCOMING_EVENTS), _DELIVERY
    )
    incoming = read_table(spark, data_dir, INCOMING_HANDS)
    return deliveries.append_hands(warehouse, incoming, _DELIVERY)


def merge_incoming_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivery into the event log and return every event with its change type."""
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    copy_tables(warehouse, data_dir, EVENTS)
    incoming = read_table(spark, data_dir, INCOMING_EVENTS)
    changes = deliveries.merge_events(warehouse, incoming, _DELIVERY)
    merged = warehouse.read(EVENTS).join(changes, "event_id", "left")
    return merged.fillna(deliveries.UNCHANGED, subset=["change_kind"])


def refresh_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sessions table, merge the delivery and return the refreshed table."""
    return _refresh_after_delivery(spark, data_dir, publishing.SESSIONS_MODEL)


def refresh_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rounds table, merge the delivery and return the refreshed table."""
    return _refresh_after_delivery(spark, data_dir, publishing.ROUNDS_MODEL)


def purge_season(
    spark: SparkSession, data_dir: str, season_name: str = _TRIAL_SEASON
) -> DataFrame:
    """Delete a trial season and return each table's row counts before and after."""
    warehouse = create_scratch_warehouse(spark)
    copy_tables(warehouse, data_dir, GAME_SEASONS, CARDS, EVENTS, HANDS)
    return purge.purge_season(warehouse, season_name)


def viewer_sample(spark: SparkSession, data_dir: str, share: float = 0.1) -> DataFrame:
    """Sample viewers into a development copy and return their event and hand row counts."""
    sample = create_scratch_warehouse(spark)
    sampling.sample_viewers(
        create_dataset_warehouse(spark, data_dir, EVENTS, HANDS), sample, share
    )
    return sampling.count_rows_per_viewer(sample.read(EVENTS), sample.read(HANDS))


def _read_seeds(spark: SparkSession, data_dir: str) -> seeding.Seeds:
    return seeding.Seeds(*read_tables(spark, data_dir, GAMES, GAME_SEASONS))


def _build_ingested_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    with restored_stage(spark, data_dir) as stage:
        rebuild.ingest_all(stage, warehouse, _read_seeds(spark, data_dir))
    return warehouse


def _find_events(
    warehouse: Warehouse, lookup: lookups.Lookup, wanted: Mapping[str, str]
) -> DataFrame:
    return union_all(
        lookups.look_up(warehouse, lookup, column, value).withColumn(
            "lookup_column", lit(column)
        )
        for column, value in wanted.items()
    )


def _get_card_ids_by_type(
    spark: SparkSession, data_dir: str, card_type: str
) -> DataFrame:
    cards = read_table(spark, data_dir, CARDS)
    return cards.where(col("card_type") == card_type).select("card_id")


def _load_in_order(spark: SparkSession, data_dir: str, *exports: Export) -> Warehouse:
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    with restored_stage(spark, data_dir, *exports) as stage:
        for export in exports:
            loading.load_table(stage, warehouse, export.table)
    return warehouse


def _publish(spark: SparkSession, data_dir: str, model: publishing.Model) -> DataFrame:
    warehouse = create_dataset_warehouse(spark, data_dir, EVENTS)
    publishing.publish(warehouse, model)
    return warehouse.read(model.table)


def _refresh_after_delivery(
    spark: SparkSession, data_dir: str, model: publishing.Model
) -> DataFrame:
    warehouse = create_dataset_warehouse(spark, data_dir, GAME_SEASONS)
    copy_tables(warehouse, data_dir, EVENTS)
    publishing.publish(warehouse, model)
    deliveries.merge_events(
        warehouse, read_table(spark, data_dir, INCOMING_EVENTS), _DELIVERY
    )
    publishing.refresh(warehouse, model)
    return warehouse.read(model.table)
