"""A catalog database of Parquet tables with atomic commits.

Spark's overwrite deletes a table before writing, and its append exposes files one at a time. Here,
every change is first written to a new `load=` directory. It is committed by writing a small
numbered manifest that lists the table's current partitions, after which the table's view is updated
to point at them. The manifest also records the progress of each job that writes to the table, which
makes retries idempotent.

Replaced partitions stay in storage so in-flight reads can finish; `unused_partitions` lists them
for a retention job. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from spectadeck.functions.text import sql_literal
from spectadeck.operators.joins import diff_rows, union_all
from spectadeck.operators.key_sets import KeySet
from spectadeck.schema import Table
from spectadeck.sources.parquet import write_compact
from spectadeck.sources.paths import StoragePath

# A job's named high-water marks: a batch number, a run number or any other increasing counter.
Progress = Mapping[str, int]

# Number of write tasks whose files share a `piece=` directory. A change rewrites only the pieces
# that contain a changed row, so its cost does not grow with the size of a week or a load.
TASKS_PER_PIECE_SETTING = "spark.spectadeck.tasksPerPiece"
DEFAULT_TASKS_PER_PIECE = 32

# Skip the shuffle by partition columns if files would already average at least this many rows.
MIN_FILE_ROWS_SETTING = "spark.spectadeck.minFileRows"
DEFAULT_MIN_FILE_ROWS = 50_000

# Target rows per task when writing a sorted table. Spark would size tasks by shuffle bytes, but
# narrow rows take many times their compressed size in memory.
SORT_ROWS_SETTING = "spark.spectadeck.sortRows"
DEFAULT_SORT_ROWS = 1_000_000

_PARTITIONS_PER_STATEMENT = 500


@dataclass(frozen=True)
class Revision:
    """A snapshot of a table after commit `number`. Revision 0 means the table does not exist."""

    number: int = 0
    partitions: list[str] = field(default_factory=list)
    progress: dict[str, int] = field(default_factory=dict)

    def has_reached(self, progress: Progress | None) -> bool:
        return bool(progress) and all(
            name in self.progress and self.progress[name] >= position
            for name, position in progress.items()
        )

    def select(self, after: int = 0, **partition_filters: Collection[str]) -> list[str]:
        """Return the partitions written after revision `after` that match `partition_filters`."""
        return [
            partition
            for partition in self.partitions
            if int((values := partition_values(partition))["load"].split("-")[0])
            > after
            and all(
                values[name] in allowed for name, allowed in partition_filters.items()
            )
        ]


def partition_values(partition: str) -> dict[str, str]:
    """Parse a partition path, such as `load=3-9f2c/week=2025-01-06`, into column values."""
    return dict(segment.split("=", 1) for segment in partition.split("/"))


class Warehouse:
    """Manages the tables of one database, creating it at `location` if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = _validate_identifier(database)
        location_clause = (
            f" LOCATION {sql_literal(str(StoragePath(spark, location)))}"
            if location
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{location_clause}")
        self.location = StoragePath(
            spark, location or spark.catalog.getDatabase(database).locationUri
        )
        # Per table, maps each partition this instance wrote to the revision replacing it, if any.
        self._written: dict[str, dict[str, int | None]] = defaultdict(dict)

    def full_name(self, name: str) -> str:
        return f"{self.database}.{_validate_identifier(name)}"

    def revision(self, table: Table) -> Revision:
        """Return the table's latest revision."""

        def is_missing(revision_number: int) -> bool:
            return not self._revision_file(table, revision_number).exists()

        # Revision numbers are contiguous, so exponential search avoids listing a long history.
        upper = 1
        while not is_missing(upper):
            upper *= 2
        latest = upper // 2 + bisect_left(
            range(upper // 2 + 1, upper), True, key=is_missing
        )
        return self._revision_at(table, latest)

    def have_reached(self, progress: Progress | None, *tables: Table) -> bool:
        """Return whether all tables have committed `progress`, so the step can be skipped."""
        all_committed = all(
            self.revision(table).has_reached(progress) for table in tables
        )
        if all_committed:
            # The step may have been interrupted between the commit and the catalog update.
            self.create(*tables)
        return all_committed

    def read(
        self, table: Table, after: int = 0, **partition_filters: Collection[str]
    ) -> DataFrame:
        """Read the table's current snapshot; later commits do not affect the result.

        `after` selects rows written after that revision. `partition_filters` prunes partitions by
        value, as in `week=["2025-01-06"]`.
        """
        current = self.revision(table)
        if current.number:
            df = self._scan(table, current.select(after, **partition_filters))
        else:
            df = self.spark.table(self.full_name(table.name))
        return df.selectExpr(*_quote_identifiers(table.columns))

    def changes_since(self, table: Table, revision_number: int) -> DataFrame | None:
        """Return the `diff_rows` result since `revision_number`, reading only changed partitions.

        Return None if that is no cheaper than a full scan, or the old partitions were deleted.
        """
        old = set(self._revision_at(table, revision_number).partitions)
        new = set(self.revision(table).partitions)
        root = self.location / table.name
        if not old & new or not all(
            (root / partition).exists() for partition in old - new
        ):
            return None
        changed_dfs = (
            self._scan(table, sorted(paths)) for paths in (old - new, new - old)
        )
        return diff_rows(
            *(df.selectExpr(*_quote_identifiers(table.columns)) for df in changed_dfs)
        )

    def has_only_grown(self, table: Table, revision_number: int) -> bool:
        """Return whether the table had partitions at `revision_number` and still has them all."""
        old_partitions = set(self._revision_at(table, revision_number).partitions)
        return bool(old_partitions) and old_partitions <= set(
            self.revision(table).partitions
        )

    def attach(self, table: Table, path: str) -> None:
        """Register the Parquet data at `path` as an external table, which is never modified."""
        self.spark.sql(
            f"CREATE TABLE {self.full_name(table.name)} ({table.ddl}) USING parquet"
            f" LOCATION {sql_literal(str(StoragePath(self.spark, path)))}"
        )

    def create(self, *tables: Table) -> None:
        """Create missing tables as empty, and register existing ones in this session's catalog."""
        for table in tables:
            current = self.revision(table)
            if not current.number:
                self.reset(table)
            elif not self._is_registered(table, current):
                self._register(table, current)

    def reset(self, table: Table) -> None:
        """Truncate the table and clear its recorded progress."""
        self._commit(table, self.revision(table), None, kept=[], progress={})

    def replace(
        self,
        table: Table,
        df: DataFrame,
        progress: Progress | None = None,
        saved: bool = False,
    ) -> None:
        """Overwrite the table with `df`, and all its recorded progress with `progress`.

        Set `saved` if `df` is materialized in files and cheap to re-read. Its rows are then counted
        first to size the write.
        """
        df = _repartition_for_write(table, [df], saved=saved)
        self._commit(table, self.revision(table), df, kept=[], progress=progress or {})

    def append(
        self,
        table: Table,
        df: DataFrame,
        progress: Progress | None = None,
        saved: bool = False,
    ) -> None:
        """Append `df`, unless the table has already committed `progress`."""
        self.upsert(table, df, replacing=(), progress=progress, saved=saved)

    def delete(self, table: Table, *key_dfs: DataFrame) -> None:
        """Delete rows that match any of `key_dfs`, using each DataFrame's columns as the key."""
        self.upsert(table, None, replacing=key_dfs)

    def upsert(
        self,
        table: Table,
        df: DataFrame | None,
        replacing: Sequence[DataFrame],
        progress: Progress | None = None,
        where: Column | None = None,
        saved: bool = False,
        **partition_filters: Collection[str],
    ) -> None:
        """Delete rows matching the keys in `replacing` and insert `df`, in a single commit.

        Only partitions containing a match are rewritten. The scan for them can be narrowed with
        `partition_filters`, as in `read`, and a `where` predicate that every match must satisfy.
        `replacing` is evaluated several times and should have unique keys. See `replace` for
        `saved`.
        """
        current = self.revision(table)
        if current.has_reached(progress):
            self.create(table)
            return
        candidate_partitions = current.select(**partition_filters)
        key_sets = (
            list(filter(None, map(KeySet.of, replacing)))
            if candidate_partitions
            else []
        )
        affected = self._partitions_matching(
            table, candidate_partitions, key_sets, where
        )
        retained_df, shuffled_dfs = None, []
        if affected:
            retained_df = self._scan(table, sorted(affected))
            for keys in key_sets:
                retained_df, *newly_shuffled = keys.without(retained_df)
                shuffled_dfs = [
                    unmatched
                    for part in shuffled_dfs
                    for unmatched in keys.without(part)
                ] + newly_shuffled
        unpartitioned_dfs = shuffled_dfs if df is None else [df, *shuffled_dfs]
        self._commit(
            table,
            current,
            (
                _repartition_for_write(table, unpartitioned_dfs, retained_df, saved)
                if unpartitioned_dfs or affected
                else None
            ),
            kept=[
                partition
                for partition in current.partitions
                if partition not in affected
            ],
            progress={**current.progress, **(progress or {})},
        )

    def apply_differences(
        self,
        table: Table,
        diff_df: DataFrame,
        progress: Progress | None = None,
        **partition_filters: Collection[str],
    ) -> None:
        """Atomically apply a materialized `diff_rows` result, leaving `new_copies` of each row."""
        copy_index = explode(sequence(lit(1), "new_copies"))
        inserts_df = diff_df.where("new_copies > 0").withColumn("_copy", copy_index)
        stale_keys = diff_df.where("old_copies > 0").select(
            *_quote_identifiers(table.key or table.columns)
        )
        self.upsert(
            table, inserts_df, [stale_keys], progress, saved=True, **partition_filters
        )

    def compact(self, table: Table, after: int = 0) -> None:
        """Compact the table's loads, or those written after revision `after`, into one."""
        current = self.revision(table)
        partitions_to_compact = current.select(after)
        df = _repartition_for_write(table, [self._scan(table, partitions_to_compact)])
        retained_partitions = sorted(
            set(current.partitions) - set(partitions_to_compact)
        )
        self._commit(table, current, df, retained_partitions, current.progress)

    def unused_partitions(self, table: Table) -> list[str]:
        """List the directories of replaced partitions and of aborted or in-progress writes."""
        unused = set(self._partitions_in(table, "load=*")) - set(
            self.revision(table).partitions
        )
        return [
            f"{self.location}/{table.name}/{partition}" for partition in sorted(unused)
        ]

    def discard_replaced(self, table: Table, kept_revisions: int) -> None:
        """Delete partitions this instance wrote that the last `kept_revisions` revisions don't use.

        This limits storage growth in long-running jobs. Partitions from other runs are untouched.
        """
        written = self._written[table.name]
        latest = self.revision(table).number
        for partition, replaced_in in list(written.items()):
            if replaced_in is not None and replaced_in <= latest - kept_revisions + 1:
                (self.location / f"{table.name}/{partition}").remove()
                del written[partition]

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a non-materialized view."""
        # Unlike CREATE OR REPLACE, which drops the view first, ALTER is atomic.
        command = (
            "ALTER"
            if self.spark.catalog.tableExists(self.full_name(name))
            else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.full_name(name)} AS {query}")

    def _scan(self, table: Table, partitions: Sequence[str]) -> DataFrame:
        partition_schema = dict.fromkeys(_partition_columns(table), "string")
        physical_table = Table(table.name, {**table.columns, **partition_schema})
        if not partitions:
            return create_empty_df(self.spark, physical_table)
        root = self.location / table.name
        return (
            self.spark.read.schema(physical_table.ddl)
            .option("basePath", str(root))
            .parquet(*(f"{root.pattern}/{partition}" for partition in partitions))
        )

    def _partitions_matching(
        self,
        table: Table,
        partitions: Sequence[str],
        key_sets: Sequence[KeySet],
        where: Column | None,
    ) -> set[str]:
        if not key_sets:
            return set()
        partition_cols = _partition_columns(table)
        target_df = self._scan(table, partitions)
        target_df = target_df if where is None else target_df.where(where)
        matches = union_all(
            keys.matching(target_df).select(*partition_cols) for keys in key_sets
        )
        rows = matches.distinct().collect()
        return {
            "/".join(f"{name}={row[name]}" for name in partition_cols) for row in rows
        }

    def _commit(
        self,
        table: Table,
        current: Revision,
        df: DataFrame | None,
        kept: list[str],
        progress: Progress,
    ) -> None:
        """Write the repartitioned `df` and commit it with the `kept` partitions as a revision."""
        if not current.number and self.spark.catalog.tableExists(
            self.full_name(table.name)
        ):
            raise ValueError(
                f"{self.full_name(table.name)} is kept elsewhere and is read-only"
            )
        revision_number = current.number + 1
        load_dir = f"load={revision_number}-{uuid.uuid4().hex[:8]}"
        new_partitions = []
        if df is not None:
            output_path = self.location / f"{table.name}/{load_dir}"
            write_compact(df, str(output_path), [*table.partition_by, "piece"])
            new_partitions = self._partitions_in(table, load_dir)
        revision = Revision(revision_number, kept + new_partitions, dict(progress))

        temp_manifest = (
            self.location / f"{table.name}/_revisions/draft-{uuid.uuid4().hex}"
        )
        temp_manifest.write_text(json.dumps(asdict(revision)))
        temp_manifest.move_to(self._revision_file(table, revision_number))
        written = self._written[table.name]
        written |= dict.fromkeys(
            written.keys() & set(current.partitions).difference(kept), revision_number
        )
        written |= dict.fromkeys(new_partitions)
        self._register(table, revision)

    def _partitions_in(self, table: Table, load_pattern: str) -> list[str]:
        """List the partitions in storage under the load directories matching `load_pattern`."""
        segments = (f"{name}=*" for name in _partition_columns(table)[1:])
        return (self.location / table.name).glob("/".join([load_pattern, *segments]))

    def _is_registered(self, table: Table, revision: Revision) -> bool:
        name = self.full_name(table.name)
        if not self.spark.catalog.tableExists(name):
            return False
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {name}").first()[0]
        return view_ddl.split()[-1] == self._files_name(table, revision.number)

    def _register(self, table: Table, revision: Revision) -> None:
        """Register a backing table for the revision, then point the table's view at it.

        The view always returns either the old or the new snapshot, with only the declared columns.
        """
        backing_table = self._files_name(table, revision.number)
        root = self.location / table.name
        partition_ddl = ", ".join(
            f"`{column}` string" for column in _partition_columns(table)
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {backing_table} ({table.ddl}) USING parquet"
            f" PARTITIONED BY ({partition_ddl}) LOCATION {sql_literal(str(root))}"
        )
        for partitions in batched(revision.partitions, _PARTITIONS_PER_STATEMENT):
            clauses = " ".join(_partition_clause(root, path) for path in partitions)
            self.spark.sql(f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {clauses}")
        self.publish_view(
            table.name,
            f"SELECT {', '.join(_quote_identifiers(table.columns))} FROM {backing_table}",
        )
        if revision.number > 2:
            # Drops only the catalog entry, not its files. Readers may still use the previous entry.
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self._files_name(table, revision.number - 2)}"
            )

    def _files_name(self, table: Table, revision_number: int) -> str:
        return self.full_name(f"{table.name}__revision_{revision_number}")

    def _revision_at(self, table: Table, revision_number: int) -> Revision:
        if not revision_number:
            return Revision()
        return Revision(
            **json.loads(self._revision_file(table, revision_number).read_text())
        )

    def _revision_file(self, table: Table, revision_number: int) -> StoragePath:
        return self.location / f"{table.name}/_revisions/{revision_number}.json"


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema. Spark can optimize away joins with it."""
    nulls = ", ".join(
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def _repartition_for_write(
    table: Table,
    unpartitioned_dfs: Sequence[DataFrame],
    retained_df: DataFrame | None = None,
    saved: bool = False,
) -> DataFrame:
    """Cast rows to the table's schema, add its partition columns and repartition for writing.

    `retained_df` is already partitioned and sorted as read from the table, so it is not shuffled.
    """

    def conform_to_schema(df: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        ]
        partition_exprs = [
            f"{expr} AS `{name}`" for name, expr in table.partition_by.items()
        ]
        return df.selectExpr(*casts, *partition_exprs)

    def add_piece_column(df: DataFrame) -> DataFrame:
        tasks_per_piece = _get_int_setting(
            df, TASKS_PER_PIECE_SETTING, DEFAULT_TASKS_PER_PIECE
        )
        return df.withColumn(
            "piece", F.expr(f"spark_partition_id() div {tasks_per_piece}")
        )

    partitioned_dfs = (
        []
        if retained_df is None
        else [add_piece_column(conform_to_schema(retained_df))]
    )
    if not unpartitioned_dfs:
        return union_all(partitioned_dfs)
    df = union_all(map(conform_to_schema, unpartitioned_dfs))
    if table.sorted_by:
        sort_cols = list(map(asc_nulls_last, table.sorted_by))
        df = add_piece_column(
            _range_partition(df, [*table.partition_by, *sort_cols], saved)
        )
        return union_all(
            [
                df.sortWithinPartitions(*table.partition_by, "piece", *sort_cols),
                *partitioned_dfs,
            ]
        )
    if table.partition_by and not (
        saved and _meets_min_file_rows(df, list(table.partition_by))
    ):
        # Unlike repartition, rebalance splits a skewed partition across several tasks.
        df = df.hint("rebalance", *table.partition_by)
    return union_all([add_piece_column(df), *partitioned_dfs])


def _range_partition(
    df: DataFrame, sort_cols: Sequence[Column | str], saved: bool
) -> DataFrame:
    """Range-partition `df` by `sort_cols`, limiting the rows per partition if `saved` is set."""
    target_rows = _get_int_setting(df, SORT_ROWS_SETTING, DEFAULT_SORT_ROWS)
    num_partitions = math.ceil(df.count() / target_rows) if saved else 0
    if num_partitions <= 1:
        return df.repartitionByRange(*sort_cols)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(max(num_partitions, parallelism), *sort_cols)


def _meets_min_file_rows(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether writing without a shuffle would meet the minimum average rows per file."""
    file_row_counts = (
        df.withColumn("_task", spark_partition_id())
        .groupBy("_task", *partition_by)
        .count()
    )
    (mean_rows,) = file_row_counts.agg(avg("count")).first()
    return (mean_rows or 0) >= _get_int_setting(
        df, MIN_FILE_ROWS_SETTING, DEFAULT_MIN_FILE_ROWS
    )


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def _partition_columns(table: Table) -> list[str]:
    return ["load", *table.partition_by, "piece"]


def _partition_clause(root: StoragePath, partition: str) -> str:
    values = partition_values(partition).items()
    spec = ", ".join(f"`{name}` = {sql_literal(value)}" for name, value in values)
    return f"PARTITION ({spec}) LOCATION {sql_literal(f'{root}/{partition}')}"


def _quote_identifiers(names: Collection[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(f"{name!r} is not a valid database or table name")
    return name
