"""Clustered copies of the large tables for selective reads, in place of secondary indexes.

Rows are partitioned by a hash bucket of each lookup column and sorted by its value. A lookup scans
only the buckets for the requested values. Hashing keeps the partition count fixed regardless of
the values, and a hot key is spread over many files.

Each copy tracks the source revision it reflects. Jobs that modify a table also update its copies,
and a lookup refreshes a copy if that update was interrupted, so results are never stale.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from spectadeck.operators.joins import semi_join
from spectadeck.schema import Table
from spectadeck.sources.scratch import ScratchDir
from spectadeck.sources.warehouse import Progress, Warehouse

# Target partition count per copy. The lookup columns share it, so a single column prunes best.
NUM_PARTITIONS = 400

_SOURCE_REVISION_KEY = "revision shown"


@dataclass(frozen=True)
class Lookup:
    """Definition of a clustered copy of `source` for selective reads by any one of `columns`."""

    source: Table
    columns: tuple[str, ...]

    @property
    def copy(self) -> Table:
        num_buckets = round(NUM_PARTITIONS ** (1 / len(self.columns)))
        return Table(
            f"{self.source.name}_by_{'_and_'.join(self.columns)}",
            self.source.columns,
            self.source.key,
            partition_by={
                _bucket_column_name(c): f"pmod(xxhash64({c}), {num_buckets})"
                for c in self.columns
            },
            sorted_by=tuple(dict.fromkeys([*self.columns, *self.source.key])),
        )


def cluster_table(warehouse: Warehouse, table: Table, *columns: str) -> Lookup:
    """Create a copy of `table` clustered by `columns`, which is then kept in sync with it."""
    lookup = Lookup(table, columns)
    _refresh_copy(warehouse, lookup)
    return lookup


def refresh_copies(warehouse: Warehouse, table: Table) -> None:
    """Apply the latest changes of `table` to all of its copies, if it has any."""
    for lookup in _list_lookups(warehouse, table):
        _refresh_copy(warehouse, lookup)


def upsert_with_copies(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame | None,
    delete_keys: Sequence[DataFrame] = (),
    progress: Progress | None = None,
) -> None:
    """Upsert the materialized `df` into `table`, then apply the same change to each of its copies.

    For copies that were up to date, this avoids deriving the change from the rewritten partitions.
    """
    previous_revision = warehouse.revision(table).number
    warehouse.upsert(table, df, delete_keys, progress, saved=True)
    source_progress = {_SOURCE_REVISION_KEY: warehouse.revision(table).number}
    for lookup in _list_lookups(warehouse, table):
        if (
            warehouse.revision(lookup.copy).progress.get(_SOURCE_REVISION_KEY)
            == previous_revision
        ):
            warehouse.upsert(lookup.copy, df, delete_keys, source_progress, saved=True)
        else:
            _refresh_copy(warehouse, lookup)


def look_up(
    warehouse: Warehouse, lookup: Lookup, column: str, *values: object
) -> DataFrame:
    """Return rows whose `column` is in `values`. Statistics allow data skipping within buckets."""
    values_array = array(*map(lit, values)).cast(
        f"array<{lookup.source.columns[column]}>"
    )
    keys_df = warehouse.spark.range(1, numPartitions=1).select(
        explode(values_array).alias(column)
    )
    return _read_matching_buckets(warehouse, lookup, keys_df).where(
        col(column).isin(*values)
    )


def look_up_all(warehouse: Warehouse, lookup: Lookup, keys_df: DataFrame) -> DataFrame:
    """Return rows matching `keys_df`, which must have only the lookup column and can be any size."""
    return semi_join(
        _read_matching_buckets(warehouse, lookup, keys_df), keys_df, keys_df.columns
    )


def _list_lookups(warehouse: Warehouse, table: Table) -> Iterator[Lookup]:
    prefix = f"{table.name}_by_"
    for name in warehouse.location.glob(f"{prefix}*"):
        columns = tuple(name.removeprefix(prefix).split("_and_"))
        if table.columns.keys() >= set(columns):
            yield Lookup(table, columns)


def _read_matching_buckets(
    warehouse: Warehouse, lookup: Lookup, keys_df: DataFrame
) -> DataFrame:
    _refresh_copy(warehouse, lookup)
    (column,), copy = keys_df.columns, lookup.copy
    values = keys_df.select(col(column).cast(copy.columns[column]))
    buckets = (
        values.selectExpr(copy.partition_by[_bucket_column_name(column)])
        .distinct()
        .collect()
    )
    return warehouse.read(
        copy,
        **{_bucket_column_name(column): {str(bucket_id) for (bucket_id,) in buckets}},
    )


def _refresh_copy(warehouse: Warehouse, lookup: Lookup) -> None:
    source_progress = {_SOURCE_REVISION_KEY: warehouse.revision(lookup.source).number}
    revision = warehouse.revision(lookup.copy)
    if revision.has_reached(source_progress):
        return
    changes = warehouse.changes_since(
        lookup.source, revision.progress.get(_SOURCE_REVISION_KEY, 0)
    )
    if changes is None:
        warehouse.replace(
            lookup.copy, warehouse.read(lookup.source), source_progress, saved=True
        )
        return
    with ScratchDir(warehouse.spark) as scratch:
        warehouse.apply_differences(lookup.copy, scratch.save(changes), source_progress)


def _bucket_column_name(column: str) -> str:
    return f"{column}_bucket"
