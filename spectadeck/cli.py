"""Command-line interface. Run with `python -m spectadeck COMMAND` or through spark-submit."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from spectadeck.audits.stage import inspect_stage
from spectadeck.plans import (
    catalogue,
    deliveries,
    exporting,
    loading,
    lookups,
    publishing,
    purge,
    rebuild,
    replay,
    seeding,
    strict_loading,
    update,
)
from spectadeck.registry import get_named_queries
from spectadeck.schema import (
    BASE_TABLES,
    EVENTS,
    GAME_SEASONS,
    GAMES,
    INCOMING_EVENTS,
    INCOMING_HANDS,
)
from spectadeck.session import build_session
from spectadeck.sources.dataset import read_tables
from spectadeck.sources.stage import STANDARD_EXPORTS, Export, Stage
from spectadeck.sources.warehouse import Warehouse
from spectadeck.streaming import alerts, dashboards, ingest, models
from spectadeck.streaming.feeds import read_file_stream

_STAGED_TABLES = {export.table.name: export.table for export in STANDARD_EXPORTS}

# Maps each streaming job name to its builder function and source tables.
_STREAMING_TABLES = {
    "sessions": (models.live_sessions, [EVENTS]),
    "rounds": (models.live_rounds, [EVENTS]),
    "audience": (dashboards.live_audience, [EVENTS]),
    "leaderboard": (dashboards.daily_leaderboard, [EVENTS]),
    "stalled-deals": (alerts.stalled_deals, [EVENTS]),
    "deal-hands": (alerts.deal_hands, [INCOMING_EVENTS, INCOMING_HANDS]),
    "delivery-health": (dashboards.delivery_health, [INCOMING_EVENTS]),
    "latest-events": (ingest.latest_events, [INCOMING_EVENTS]),
}

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(args)


def _list(_: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:30} {inspect.getdoc(query)}")


def _query(args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = get_named_queries()[args.name](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _inspect(args: Namespace) -> None:
    """List and type-check all staged files, and detect duplicate files."""
    inspection = inspect_stage(_build_stage(args))
    inspection.files.write.parquet(f"{args.report}/files")
    inspection.errors.write.parquet(f"{args.report}/errors")
    inspection.files.orderBy("folder", "file_path").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _seed(args: Namespace) -> None:
    """Overwrite games and seasons, unless the seed data violates a constraint."""
    seeding.load_seeds(_build_warehouse(args), _read_seeds(args)).show()


def _ingest(args: Namespace) -> None:
    """Overwrite the five base tables from the stage."""
    warehouse = _build_warehouse(args)
    rebuild.ingest_all(_build_stage(args), warehouse, _read_seeds(args), args.run_id)
    rebuild.summarize_ingest(warehouse).show()


def _rebuild(args: Namespace) -> None:
    """Rebuild the base tables, sessions, rounds and the staging copy from the stage."""
    warehouse = _build_warehouse(args)
    staging = _build_warehouse(args, "_staging")
    rebuild.rebuild_warehouse(
        _build_stage(args), warehouse, staging, _read_seeds(args), args.run_id
    )
    rebuild.summarize_tables(warehouse, staging).show(_MAX_DISPLAY_ROWS)


def _update(args: Namespace) -> None:
    """Load new event and hand files, refresh both models, and publish the view and staging copy."""
    update.update_warehouse(
        _build_stage(args), _build_warehouse(args), _build_warehouse(args, "_staging")
    )


def _load_new(args: Namespace) -> None:
    """Incrementally load new staged files, parent tables first."""
    stage = _build_stage(args)
    warehouse = _build_warehouse(args)
    for table in _STAGED_TABLES.values():
        loading.load_new_files(stage, warehouse, table)


def _load_strict(args: Namespace) -> None:
    """Load one table's staged files, accepting or rejecting each file as a whole."""
    table = _STAGED_TABLES[args.table]
    load_results = strict_loading.load_all_or_nothing(
        _build_stage(args), _build_warehouse(args), table
    )
    load_results.orderBy("file_path").show(_MAX_DISPLAY_ROWS, truncate=False)


def _sync_cards(args: Namespace) -> None:
    """Sync the card catalogue with the staged version."""
    changes = catalogue.sync_card_catalogue(_build_stage(args), _build_warehouse(args))
    changes.groupBy("change_kind").count().show()


def _replay(args: Namespace) -> None:
    """Load quarantined lines that no longer violate a constraint."""
    warehouse = _build_warehouse(args)
    exports = _resolve_exports(args)
    if args.register_seasons:
        replay.register_missing_seasons(warehouse, exports[EVENTS.name])
    replay.replay_quarantine(warehouse, list(exports.values()))
    rebuild.summarize_ingest(warehouse).show()


def _export(args: Namespace) -> None:
    """Write cards, events and hands to a new stage, as delimited files."""
    exporting.export_tables(_build_warehouse(args), _build_stage(args))


def _look_up(args: Namespace) -> None:
    """Look up rows by one column, using a clustered copy that is built once and then refreshed."""
    warehouse = _build_warehouse(args)
    lookup = lookups.cluster_table(warehouse, _STAGED_TABLES[args.table], args.column)
    lookups.look_up(warehouse, lookup, args.column, *args.values).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _watch(args: Namespace) -> None:
    """Continuously load event files as they land in the stage."""
    job = ingest.landed_events(
        _build_stage(args), _build_warehouse(args), args.files_per_batch
    )
    job.start(args.every).awaitTermination()


def _deliver(args: Namespace) -> None:
    """Apply a typed delivery of events and hands."""
    warehouse = _build_warehouse(args)
    events, hands = read_tables(
        warehouse.spark, args.folder, INCOMING_EVENTS, INCOMING_HANDS
    )
    if args.merge:
        deliveries.merge_events(warehouse, events, args.name).groupBy(
            "change_kind"
        ).count().show()
    else:
        deliveries.append_events(warehouse, events, args.name).groupBy(
            "verdict"
        ).count().show()
    print(
        f"{deliveries.append_hands(warehouse, hands, args.name).count()} hand rows appended"
    )


def _publish(args: Namespace) -> None:
    """Refresh sessions, rounds, the view and the staging copy from the stored events."""
    warehouse = _build_warehouse(args)
    warehouse.create(EVENTS)
    for model in publishing.MODELS:
        (publishing.publish if args.full else publishing.refresh)(warehouse, model)
    publishing.publish_round_durations(warehouse)
    publishing.copy_table(
        publishing.ROUNDS_MODEL.table, warehouse, _build_warehouse(args, "_staging")
    )


def _purge(args: Namespace) -> None:
    """Delete all seasons with the given name, cascading to dependent rows."""
    purge.purge_season(_build_warehouse(args), args.season).show()


def _compact(args: Namespace) -> None:
    """Compact the base tables' loads and list unused partition directories."""
    warehouse = _build_warehouse(args)
    for table in BASE_TABLES:
        warehouse.compact(table)
        print(*warehouse.unused_partitions(table), sep="\n")


def _stream(args: Namespace) -> None:
    """Keep a live table up to date from Parquet files that land under FEED/<table>."""
    warehouse = _build_warehouse(args)
    build_job, tables = _STREAMING_TABLES[args.job]
    input_streams = [
        read_file_stream(
            warehouse.spark, table, f"{args.feed}/{table.name}", args.files_per_batch
        )
        for table in tables
    ]
    build_job(*input_streams, warehouse).start(args.every).awaitTermination()


def _build_warehouse(args: Namespace, suffix: str = "") -> Warehouse:
    database = args.database + suffix
    return Warehouse(build_session(), database, args.root and f"{args.root}/{database}")


def _build_stage(args: Namespace) -> Stage:
    return Stage(build_session(), args.stage, list(_resolve_exports(args).values()))


def _resolve_exports(args: Namespace) -> dict[str, Export]:
    exports = {export.table.name: export for export in STANDARD_EXPORTS}
    for table_name, delimiter in args.delimiter:
        if table_name not in exports:
            raise SystemExit(
                f"--delimiter takes one of {', '.join(exports)}, not {table_name}"
            )
        exports[table_name] = exports[table_name].delimited_by(
            delimiter.replace("\\t", "\t")
        )
    return exports


def _read_seeds(args: Namespace) -> seeding.Seeds:
    return seeding.Seeds(*read_tables(build_session(), args.seeds, GAMES, GAME_SEASONS))


def _build_parser() -> ArgumentParser:
    target_opts, delimiter_opts, seed_opts, stream_opts = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    delimiter_opts.add_argument(
        "--delimiter",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "CHARACTER"),
        help=r"what separates the fields of a table's files, if not a comma; \t is a tab",
    )
    stage_opts = ArgumentParser(add_help=False, parents=[delimiter_opts])
    target_opts.add_argument("--database", required=True)
    target_opts.add_argument(
        "--root", help="folder for the databases; by default Spark's own"
    )
    stage_opts.add_argument("--stage", required=True, help="folder with the CSV files")
    seed_opts.add_argument(
        "--seeds", required=True, help="folder with games and game_seasons"
    )
    seed_opts.add_argument(
        "--run-id", help="restart under the same id to skip finished tables"
    )
    stream_opts.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )
    stream_opts.add_argument("--files-per-batch", type=int, default=1000)

    parser = ArgumentParser(prog="spectadeck")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    inspect_parser = add_command("inspect", _inspect, stage_opts)
    inspect_parser.add_argument(
        "--report", required=True, help="new folder for the files and errors"
    )
    add_command("seed", _seed, target_opts, seed_opts)
    add_command("ingest", _ingest, target_opts, stage_opts, seed_opts)
    add_command("rebuild", _rebuild, target_opts, stage_opts, seed_opts)
    add_command("update", _update, target_opts, stage_opts)
    add_command("load-new", _load_new, target_opts, stage_opts)
    strict_parser = add_command("load-strict", _load_strict, target_opts, stage_opts)
    strict_parser.add_argument("table", choices=_STAGED_TABLES)
    add_command("sync-cards", _sync_cards, target_opts, stage_opts)
    add_command("replay", _replay, target_opts, delimiter_opts).add_argument(
        "--register-seasons",
        action="store_true",
        help="first store the seasons that events lack",
    )
    add_command("export", _export, target_opts, stage_opts)
    lookup_parser = add_command("look-up", _look_up, target_opts)
    lookup_parser.add_argument("table", choices=_STAGED_TABLES)
    lookup_parser.add_argument("column")
    lookup_parser.add_argument("values", nargs="+")
    add_command("watch", _watch, target_opts, stage_opts, stream_opts)
    deliver_parser = add_command("deliver", _deliver, target_opts)
    deliver_parser.add_argument(
        "folder", help="folder with incoming_events and incoming_hands"
    )
    deliver_parser.add_argument(
        "--name", required=True, help="a name that no other delivery has"
    )
    deliver_parser.add_argument(
        "--merge", action="store_true", help="let receipts correct stored events"
    )
    publish_parser = add_command("publish", _publish, target_opts)
    publish_parser.add_argument(
        "--full", action="store_true", help="rebuild instead of refreshing"
    )
    add_command("purge", _purge, target_opts).add_argument(
        "season", help="the season's exact name"
    )
    add_command("compact", _compact, target_opts)
    stream_parser = add_command("stream", _stream, target_opts, stream_opts)
    stream_parser.add_argument("job", choices=_STREAMING_TABLES)
    stream_parser.add_argument("--feed", required=True)
    return parser
