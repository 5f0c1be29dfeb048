"""Inspect a stage before loading: list its files and detect type errors and duplicate files."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    nullif,
    when,
    xxhash64,
)

from spectadeck.audits.constraints import type_errors
from spectadeck.operators.joins import join_null_safe, union_all
from spectadeck.sources.scratch import ScratchDir, saved
from spectadeck.sources.stage import Stage, add_line_numbers

_CONTENT_KEY = ["folder", "size_bytes", "digest"]


@dataclass(frozen=True)
class StageInspection:
    """One row per file in `files`, and one per malformed line or invalid value in `errors`."""

    files: DataFrame
    errors: DataFrame


def inspect_stage(stage: Stage) -> StageInspection:
    """Scan every staged file once without modifying the stage.

    The report extends the file listing with `data_lines`, plus `copy_of` if an earlier path in the
    same folder has identical content. Files that map to a target table also get `malformed_lines`,
    `bad_value_lines` and `first_bad_line`.
    """
    folders = stage.folders()
    unfiltered_exports = {
        export.folder: replace(export, prefix="") for export in stage.exports
    }
    with ScratchDir(stage.spark) as scratch:
        lines = {
            name: add_line_numbers(stage.lines(unfiltered_exports[name]), scratch)
            for name in folders
        }
        errors = saved(
            type_errors(lines, [e for e in stage.exports if e.folder in folders])
        )
        file_digests = union_all(
            _compute_file_digests(lines[name], name) for name in folders
        )
        files = scratch.save(
            stage.listing()
            .join(file_digests, ["folder", "file_path"], "left")
            .join(_count_invalid_lines(errors), ["target_table", "file_path"], "left")
        )
        originals = files.groupBy(*_CONTENT_KEY).agg(
            F.min("file_path").alias("original")
        )
        target = col("target_table")
        header_lines = (
            when(target == e.table.name, e.header_lines) for e in stage.exports
        )
        data_lines = greatest(col("lines") - coalesce(*header_lines, lit(1)), lit(0))
        report = join_null_safe(files, originals, _CONTENT_KEY).select(
            "folder",
            "file_path",
            "target_table",
            "size_bytes",
            data_lines.alias("data_lines"),
            *(
                coalesce(name, when(target.isNotNull(), 0)).alias(name)
                for name in ("malformed_lines", "bad_value_lines")
            ),
            "first_bad_line",
            nullif("original", "file_path").alias("copy_of"),
        )
        return StageInspection(saved(report), errors)


def _compute_file_digests(lines: DataFrame, folder: str) -> DataFrame:
    """Compute each file's line count and a 128-bit digest that can be aggregated in parallel."""
    digest_parts = (
        bit_xor(xxhash64(lit(salt), "line_no", "line_text")) for salt in range(2)
    )
    return lines.groupBy(lit(folder).alias("folder"), "file_path").agg(
        count("*").alias("lines"), array(*digest_parts).alias("digest")
    )


def _count_invalid_lines(errors: DataFrame) -> DataFrame:
    is_malformed = col("column_name") == "*"
    return errors.groupBy("target_table", "file_path").agg(
        count_if(is_malformed).alias("malformed_lines"),
        count_distinct(when(~is_malformed, col("line_no"))).alias("bad_value_lines"),
        F.min("line_no").alias("first_bad_line"),
    )
