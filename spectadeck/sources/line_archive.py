"""Line archives: directories of text files stored as a table with one row per line."""

from __future__ import annotations

from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import url_encode

from spectadeck.schema import Table
from spectadeck.sources.paths import StoragePath, escape_name

_LINE_COLUMNS = {"file_path": "string", "line_no": "bigint", "line_text": "string"}

# Maps each stage folder to its archive table.
ARCHIVES = {
    "log": Table("stage_log_lines", _LINE_COLUMNS),
    "cards": Table("stage_card_lines", _LINE_COLUMNS),
}


class ExtractedFiles:
    """Files extracted from an archive into `work_dir`, ready to be moved into a stage.

    Files are written in parallel. Each file must be written by a single task, which streams its
    lines through a sort that can spill to disk.
    """

    def __init__(self, lines_df: DataFrame, work_dir: StoragePath) -> None:
        (
            lines_df.withColumn("file", url_encode("file_path"))
            .repartition("file")
            .sortWithinPartitions("file", "line_no")
            .select("file", "line_text")
            .write.partitionBy("file")
            .option("maxRecordsPerFile", 0)
            .text(str(work_dir), compression="none")
        )
        self._workspace = work_dir
        self._folders = {_decode_file_path(name): name for name in work_dir.names()}

    @property
    def waiting(self) -> list[str]:
        """Sorted paths of the files that have not been staged yet."""
        return sorted(self._folders)

    def waves(self, num_batches: int) -> list[list[str]]:
        """Split the pending paths into `num_batches` consecutive batches."""
        paths = self.waiting
        bounds = [len(paths) * i // num_batches for i in range(num_batches + 1)]
        return [paths[start:end] for start, end in pairwise(bounds)]

    def deliver(self, folder: StoragePath, file_paths: list[str] | None = None) -> None:
        """Move `file_paths` (all pending files by default) to their escaped paths in `folder`."""
        folder.make_folder()
        for file_path in self.waiting if file_paths is None else file_paths:
            if {"", ".", ".."} & set(file_path.split("/")):
                raise ValueError(f"{file_path!r} is not a plain relative path")
            partition_dir = self._workspace / self._folders.pop(file_path)
            (part_file,) = partition_dir.names()
            (partition_dir / part_file).move_to(folder / escape_name(file_path))


def _decode_file_path(partition_name: str) -> str:
    """Recover the file path by reversing Spark's partition escaping, then our URL encoding."""
    return unquote(unquote(partition_name.removeprefix("file=")).replace("+", " "))
