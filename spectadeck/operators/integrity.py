"""Table constraint checks built from joins and aggregates, since Parquet enforces no constraints.

The `find_*` functions report violations. The `mark_*` functions validate rows during a load: they
set `fault` to the first constraint that a row violates, or to null if the row is valid.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from spectadeck.functions.events import all_not_null
from spectadeck.operators.joins import flag_present, semi_join, union_all
from spectadeck.operators.key_sets import KeySet
from spectadeck.schema import EVENTS, SEEDED_TABLES, ForeignKey, Table
from spectadeck.sources.scratch import ScratchDir

FAULT = "fault"
NULL_REQUIRED = "null_required"
TOO_LONG = "too_long"
ALREADY_STORED = "already_stored"
DUPLICATE_KEY = "repeated_key"


def find_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return each row once per required column that is null, named in `column_name`."""
    null_cols = array(*(when(isnull(name), name) for name in required_cols))
    invalid_rows = df.where(~all_not_null(required_cols))
    return invalid_rows.withColumn("column_name", explode(array_compact(null_cols)))


def find_length_violations(df: DataFrame, max_lengths: Mapping[str, int]) -> DataFrame:
    """Return a row per length violation, adding `column_name`, `actual_length` and `max_length`."""
    lengths = [
        struct(
            lit(name).alias("column_name"),
            length(name).alias("actual_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in max_lengths.items()
    ]
    return (
        df.where(_exceeds_max_length(max_lengths))
        .select("*", inline(array(*lengths)))
        .where("actual_length > max_length")
    )


def find_key_violations(
    df: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    weight: str | None = None,
) -> DataFrame:
    """Return the keys in `df` that contain a null, are duplicated or are already in `existing`.

    The result includes `row_count`, any extra `aggregates`, `has_null` and `already_stored`. If
    `df` is pre-aggregated, `weight` names the column that holds each group's row count.
    """
    row_count = F.sum(weight) if weight else count("*")
    key_counts = df.groupBy(*key).agg(row_count.alias("row_count"), *aggregates)
    # Prefilter the existing table so that a small batch can be checked without shuffling the table.
    conflicts = semi_join(existing, df, key)
    return (
        key_counts.withColumn("has_null", ~all_not_null(key))
        .transform(flag_present, conflicts, key, ALREADY_STORED)
        .where("has_null OR row_count > 1 OR already_stored")
    )


def find_orphans(
    child: DataFrame, parent: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return foreign key values missing from `parent`, with `row_count` and any extra `aggregates`.

    Keys that contain a null are not checked. Aggregating first leaves one row per key to join.
    """
    grouped = child.where(all_not_null(columns)).groupBy(*columns)
    key_counts = grouped.agg(count("*").alias("row_count"), *aggregates)
    return key_counts.join(parent.select(*columns), list(columns), "left_anti")


def mark_invalid_rows(
    df: DataFrame, table: Table, read_parent: Callable[[Table], DataFrame]
) -> DataFrame:
    """Mark rows that violate a not-null, maximum length or foreign key constraint."""
    df = _mark_fault(df, ~all_not_null(table.not_null), NULL_REQUIRED)
    df = _mark_fault(df, _exceeds_max_length(table.max_lengths), TOO_LONG)
    for fk in table.foreign_keys:
        parent_keys = read_parent(fk.parent).select(*fk.columns)
        # Seed tables may be stored externally, where key uniqueness is not enforced.
        parent_keys = (
            parent_keys.distinct() if fk.parent in SEEDED_TABLES else parent_keys
        )
        df = flag_present(df, parent_keys, fk.columns, "_known")
        df = _mark_fault(df, all_not_null(fk.columns) & ~col("_known"), fk.fault).drop(
            "_known"
        )
    return df


def exclude_large_parents(table: Table) -> Table:
    """Return `table` with only the foreign keys that precede its reference to the event log.

    The event log is too large to join with full-width rows.
    """
    foreign_keys = takewhile(lambda fk: fk.parent != EVENTS, table.foreign_keys)
    return replace(table, foreign_keys=tuple(foreign_keys))


def mark_large_parent_orphans(
    df: DataFrame,
    table: Table,
    read_parent: Callable[[Table], DataFrame],
    scratch: ScratchDir,
) -> DataFrame:
    """Check a materialized `df` against the foreign keys that `exclude_large_parents` omits."""
    for fk in table.foreign_keys[len(exclude_large_parents(table).foreign_keys) :]:
        df = _mark_orphans(df, fk, read_parent(fk.parent), scratch)
    return df


def mark_key_violations(
    df: DataFrame,
    existing: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    scratch: ScratchDir,
) -> DataFrame:
    """Mark rows whose key is in `existing`, and all but the first row for each new key.

    `df` is read several times, and `order_by` must uniquely order the rows within a key. Violating
    keys are materialized before they are joined back, so Spark knows their size at planning time.
    There are normally few of them, which avoids shuffling the wide rows.
    """
    sort_key = struct(*order_by)
    candidates, existing_keys = _find_candidate_violations(
        filter_accepted(df), existing, key, scratch
    )
    violations = find_key_violations(
        candidates, existing_keys, key, F.min(sort_key).alias("_first")
    )
    violations = scratch.save(
        violations.selectExpr(*key, "_first", "already_stored AS _stored")
    )
    marked = _mark_fault(
        df.join(violations, list(key), "left"), col("_stored"), ALREADY_STORED
    )
    return _mark_fault(marked, sort_key > col("_first"), DUPLICATE_KEY).drop(
        "_first", "_stored"
    )


def filter_accepted(marked: DataFrame) -> DataFrame:
    return marked.where(f"{FAULT} IS NULL")


def filter_rejected(marked: DataFrame) -> DataFrame:
    return marked.where(f"{FAULT} IS NOT NULL")


def _mark_orphans(
    df: DataFrame, fk: ForeignKey, parent: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Mark rows of a materialized `df` whose foreign key is missing from a possibly large `parent`.

    Only distinct keys are joined with the parent. Orphan keys are materialized and joined back.
    There are normally few of them, which avoids shuffling the wide rows.
    """
    child_keys = KeySet.of(filter_accepted(df).select(*fk.columns))
    parent = child_keys.narrow(parent) if child_keys.size < parent.count() else parent
    orphan_keys = scratch.save(
        find_orphans(child_keys.keys, parent, fk.columns).select(*fk.columns)
    )
    df = flag_present(df, orphan_keys, fk.columns, "_missing")
    return _mark_fault(df, col("_missing"), fk.fault).drop("_missing")


def _find_candidate_violations(
    df: DataFrame, existing: DataFrame, key: Sequence[str], scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of `df` and the keys of `existing` that need an exact uniqueness check.

    Rows are grouped by the last key column, and the other key columns are hashed to one bit in each
    of two 64-bit bitmaps. If either bitmap's popcount equals the row count, the group has no
    duplicates, so an entire hand of cards can be ruled out with one small aggregate row.
    """
    incoming_keys = KeySet.of(df.select(*key))
    existing_keys = incoming_keys.narrow(existing.select(*key))
    if incoming_keys.is_small:
        return df, existing_keys
    *hash_cols, group_col = key
    bit_positions = (F.hash(lit(seed), *hash_cols).bitwiseAND(63) for seed in (1, 2))
    masks = (
        call_function("shiftleft", expr("1L"), position) for position in bit_positions
    )
    min_distinct = (
        greatest(*(bit_count(bit_or(mask)) for mask in masks)) if hash_cols else lit(1)
    )
    groups = df.groupBy(group_col).agg((min_distinct < count("*")).alias("_crowded"))
    candidate_keys = scratch.save(union_all([groups.where("_crowded"), existing_keys]))
    candidates = KeySet.of(candidate_keys.select(group_col)).narrow(df)
    return candidates, candidate_keys.where("_crowded IS NULL").select(*key)


def _mark_fault(df: DataFrame, condition: Column, fault: str) -> DataFrame:
    new_fault = when(condition, fault)
    return df.withColumn(
        FAULT, coalesce(FAULT, new_fault) if FAULT in df.columns else new_fault
    )


def _exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    predicates = (f"length(`{name}`) > {limit}" for name, limit in max_lengths.items())
    return expr(" OR ".join(predicates) or "false")
