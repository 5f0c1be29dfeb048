"""Staging area for CSV files awaiting load, on any Hadoop filesystem.

Following Spark's convention, files starting with `_` or `.` are treated as incomplete and ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    substr,
    url_decode,
    when,
)

from spectadeck.operators.integrity import (
    FAULT,
    mark_invalid_rows,
    mark_large_parent_orphans,
    exclude_large_parents,
)
from spectadeck.operators.joins import union_all
from spectadeck.schema import CARDS, EVENTS, HANDS, Table
from spectadeck.sources.csv_records import Dialect, parse_records
from spectadeck.sources.paths import StoragePath, escape_name, escape_wildcards
from spectadeck.sources.scratch import ScratchDir

HEADER = "header"

# By default, the streaming file source skips files more than a week older than the newest file.
UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Export:
    """The source files for a table: those under `folder` whose relative path starts with `prefix`.

    `compression` is the codec used for writing. Reads infer the codec from each file's extension.
    """

    table: Table
    folder: str
    prefix: str
    dialect: Dialect = Dialect()
    header_lines: int = 1
    line_end: str = "\n"
    compression: str = "none"

    def delimited_by(self, delimiter: str) -> Export:
        return replace(self, dialect=replace(self.dialect, delimiter=delimiter))

    def compressed(self, codec: str = "gzip") -> Export:
        return replace(self, compression=codec)

    def covers_path(self) -> Column:
        """Return a predicate that checks whether `file_path` starts with this export's prefix."""
        return col("file_path").startswith(self.prefix)


CARD_FILES = Export(CARDS, folder="cards", prefix="cards_export")
EVENT_FILES = Export(EVENTS, folder="log", prefix="viewer_events")
HAND_FILES = Export(
    HANDS, folder="log", prefix="card_hands", dialect=Dialect(enclosed=False)
)
STANDARD_EXPORTS = (CARD_FILES, EVENT_FILES, HAND_FILES)


class Stage:
    """A staging location and its exports, ordered with parent tables first.

    If `escaped_names` is set, a file's physical path is its logical path encoded by `escape_name`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        exports: Sequence[Export] = STANDARD_EXPORTS,
        escaped_names: bool = False,
    ) -> None:
        self.spark = spark
        self.location = StoragePath(spark, location)
        self.exports = tuple(exports)
        self.escaped_names = escaped_names

    def export_of(self, table: Table) -> Export:
        for export in self.exports:
            if export.table.name == table.name:
                return export
        raise ValueError(f"The stage has no export of {table.name}")

    def folders(self) -> list[str]:
        """Return the export folders that exist. Raise if none do, as the path is likely wrong."""
        names = dict.fromkeys(export.folder for export in self.exports)
        existing_folders = [name for name in names if (self.location / name).exists()]
        if not existing_folders:
            raise FileNotFoundError(
                f"{self.location} has none of the folders {', '.join(names)}"
            )
        return existing_folders

    def listing(self) -> DataFrame:
        """List each file's `folder`, `file_path`, `target_table` and `size_bytes`.

        Reads metadata only, without opening any files.
        """
        return union_all(
            self._list_folder(name, with_empty=True) for name in self.folders()
        )

    def files(self, export: Export) -> DataFrame:
        """Return the `file_path` of each non-empty file in the export."""
        files_df = self._list_folder(export.folder, with_empty=False)
        return files_df.where(export.covers_path()).select("file_path")

    def lines(
        self, export: Export, file_paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read lines from the export's files, or only `file_paths`, as input for `read_records`."""
        folder = self.location / export.folder
        paths = [folder.pattern]
        if file_paths is not None:
            physical_paths = (
                map(escape_name, file_paths) if self.escaped_names else file_paths
            )
            paths = [
                f"{folder.pattern}/{escape_wildcards(path)}" for path in physical_paths
            ]
        text_df = self.spark.read.text(
            paths, lineSep=export.line_end, recursiveFileLookup=True
        )
        return self._locate_lines(text_df, folder, export)

    def stream_lines(
        self, export: Export, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming version of `lines` that reads files in arrival order."""
        folder = self.location / export.folder
        reader = self.spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        text_df = reader.text(
            folder.pattern, lineSep=export.line_end, recursiveFileLookup=True
        )
        return self._locate_lines(text_df, folder, export)

    def _list_folder(self, name: str, with_empty: bool) -> DataFrame:
        folder = self.location / name
        scan_df = self.spark.read.load(
            folder.pattern, "binaryFile", recursiveFileLookup=True
        )
        files_df = scan_df.select(
            self._relative_path(folder).alias("file_path"), "length"
        )
        if with_empty:
            # The scan omits zero-byte files, but inputFiles() still lists them.
            uris = pa.array(
                [uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles()], "string"
            )
            paths_df = self.spark.createDataFrame(pa.table({"uri": uris}))
            paths_df = paths_df.select(
                self._relative_path(folder, "uri").alias("file_path")
            )
            files_df = paths_df.join(files_df, "file_path", "left").fillna(0)
        target_table_exprs = [
            when(export.covers_path(), export.table.name)
            for export in self.exports
            if export.folder == name
        ]
        return files_df.select(
            lit(name).alias("folder"),
            "file_path",
            coalesce(*target_table_exprs).alias("target_table"),
            col("length").alias("size_bytes"),
        )

    def _locate_lines(
        self, text_df: DataFrame, folder: StoragePath, export: Export
    ) -> DataFrame:
        # The prefix filter uses file metadata, so Spark prunes other files without opening them.
        return text_df.select(
            self._relative_path(folder).alias("file_path"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        ).where(export.covers_path())

    def _relative_path(
        self, folder: StoragePath, uri_col: str = "_metadata.file_path"
    ) -> Column:
        # Spark applies its own percent-encoding to the paths it reports.
        physical_path = substr(
            _percent_decode(col(uri_col)), lit(len(f"{folder}/") + 1)
        )
        return _percent_decode(physical_path) if self.escaped_names else physical_path


def read_records(
    lines_df: DataFrame,
    export: Export,
    read_parent: Callable[[Table], DataFrame],
    scratch: ScratchDir,
) -> DataFrame:
    """Parse staged lines, run row-level and referential integrity checks, and add line numbers.

    The result has `file_path`, `line_no`, `line_text`, the typed columns and `fault`. Header lines
    are kept, with `fault` set to 'header', so that header-only files still appear in the output.
    """

    def parse_and_validate(df: DataFrame) -> DataFrame:
        parsed_df = parse_records(df, export.table, export.dialect)
        return mark_invalid_rows(
            parsed_df, exclude_large_parents(export.table), read_parent
        )

    records_df = add_line_numbers(lines_df, scratch, parse_and_validate)
    records_df = mark_large_parent_orphans(
        records_df, export.table, read_parent, scratch
    )
    fault = expr(f"if(line_no <= {export.header_lines}, '{HEADER}', {FAULT})")
    return records_df.withColumn(FAULT, fault)


def add_line_numbers(
    lines_df: DataFrame,
    scratch: ScratchDir,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add a per-file `line_no` to staged lines, along with any columns that `transform` adds.

    A large file is split across many tasks. Each task numbers the lines in its own block, and
    offsets come from the cumulative block line counts, which avoids shuffling the lines. The
    transformed lines are materialized first to keep the numbering stable and avoid recomputation.
    """
    indexed_df = lines_df.withColumn("_ordinal", monotonically_increasing_id())
    transformed_df = scratch.save(transform(indexed_df), compact=True)
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    offsets_df = (
        transformed_df.groupBy("file_path", "block_start")
        .agg(count("*").alias("_lines"), F.max("_ordinal").alias("_last"))
        .select(
            "file_path",
            "block_start",
            (cumulative_lines - col("_last")).alias("_shift"),
        )
    )
    return (
        transformed_df.join(scratch.save(offsets_df), ["file_path", "block_start"])
        .withColumn("line_no", expr("_ordinal + _shift"))
        .drop("block_start", "_ordinal", "_shift")
    )


def _percent_decode(path: Column) -> Column:
    """Percent-decode `path`, preserving plus signs instead of converting them to spaces."""
    return url_decode(F.replace(path, lit("+"), lit("%2B")))
