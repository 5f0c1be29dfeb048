"""Strict loads: each file is either loaded in full or rejected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, when

from spectadeck.operators.integrity import (
    ALREADY_STORED,
    FAULT,
    DUPLICATE_KEY,
    filter_accepted,
    find_key_violations,
)
from spectadeck.operators.joins import flag_present, join_null_safe, union_all
from spectadeck.plans.lookups import refresh_copies
from spectadeck.schema import Table
from spectadeck.sources.scratch import ScratchDir, saved
from spectadeck.sources.stage import HEADER, Stage, read_records
from spectadeck.sources.warehouse import Warehouse

FAULTY = "faulty"
LOADED = "loaded"


def load_all_or_nothing(stage: Stage, warehouse: Warehouse, table: Table) -> DataFrame:
    """Load each staged file of `table` atomically, as if sequentially in path order.

    A file is rejected if it has an invalid line, a duplicate key, or a key that is already in
    the table or in an earlier accepted file. All files are validated in parallel and the
    accepted ones are appended in a single commit.
    Returns each file's `data_lines`, `faulty_lines`, `verdict` and `loaded_rows`.
    """
    export = stage.export_of(table)
    key = list(table.key)
    warehouse.create(table)
    is_loaded = col("verdict") == LOADED
    with ScratchDir(warehouse.spark) as scratch:
        records = read_records(stage.lines(export), export, warehouse.read, scratch)
        valid_rows = filter_accepted(records)
        # New, unique keys cannot affect any file's status.
        key_violations = scratch.save(
            find_key_violations(valid_rows, warehouse.read(table), key)
        )
        file_keys = scratch.save(
            valid_rows.join(key_violations, key)
            .groupBy("file_path", *key, ALREADY_STORED)
            .count()
        )
        initial_statuses = scratch.save(_validate_each_file(records, file_keys))
        candidate_keys = file_keys.join(
            initial_statuses.where(is_loaded), "file_path", "left_semi"
        )
        conflicting_files = _find_conflicting_files(
            candidate_keys.select("file_path", *key), key, scratch
        )
        statuses = saved(
            flag_present(initial_statuses, conflicting_files, ["file_path"], "beaten")
            .withColumn("verdict", expr(f"if(beaten, '{ALREADY_STORED}', verdict)"))
            .drop("beaten")
        )
        warehouse.append(
            table, valid_rows.join(statuses.where(is_loaded), "file_path", "left_semi")
        )
    refresh_copies(warehouse, table)
    return statuses.withColumn(
        "loaded_rows", when(is_loaded, col("data_lines")).otherwise(0)
    )


def _validate_each_file(records: DataFrame, file_keys: DataFrame) -> DataFrame:
    """Return each file's load status, ignoring conflicts with other staged files."""
    line_counts = records.groupBy("file_path").agg(
        count_if(~col(FAULT).eqNullSafe(HEADER)).alias("data_lines"),
        count_if(col(FAULT) != HEADER).alias("faulty_lines"),
    )
    key_checks = file_keys.groupBy("file_path").agg(
        expr("any(count > 1)").alias("repeats"),
        bool_or(ALREADY_STORED).alias("clashes"),
    )
    status = (
        when(col("faulty_lines") > 0, FAULTY)
        .when(col("repeats"), DUPLICATE_KEY)
        .when(col("clashes"), ALREADY_STORED)
        .otherwise(LOADED)
    )
    return line_counts.join(key_checks, "file_path", "left").select(
        *line_counts.columns, status.alias("verdict")
    )


def _find_conflicting_files(
    file_keys: DataFrame, key: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Return the files that share a key with an earlier accepted file.

    A file that comes first for all its keys is accepted, and later files with any of those keys
    are rejected. Rejected files no longer block others, so the check repeats on the remaining
    conflicts, typically once or twice.
    """
    rejected_files = [file_keys.select("file_path").where("false")]
    while True:
        first_file_per_key = (
            file_keys.groupBy(*key)
            .agg(F.min("file_path").alias("first_path"), count("*").alias("claimants"))
            .where("claimants > 1")
        )
        conflicts = scratch.save(join_null_safe(file_keys, first_file_per_key, key))
        if conflicts.isEmpty():
            return union_all(rejected_files)
        later_duplicates = conflicts.where("file_path != first_path")
        unresolved_files = later_duplicates.select(
            col("file_path").alias("first_path")
        ).distinct()
        newly_rejected = join_null_safe(
            later_duplicates, unresolved_files, ["first_path"], "left_anti"
        )
        rejected_files.append(
            scratch.save(newly_rejected.select("file_path").distinct())
        )
        file_keys = conflicts.join(rejected_files[-1], "file_path", "left_anti").select(
            "file_path", *key
        )
