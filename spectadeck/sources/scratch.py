"""Materialize intermediate results in the cluster's shared checkpoint directory.

Saving a DataFrame there truncates its lineage, and the data survives executor loss. Unlike
`checkpoint()`, this writes Parquet, so downstream steps get column pruning and size estimates for
join planning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from spectadeck.sources.parquet import write_compact
from spectadeck.sources.paths import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class ScratchDir(StoragePath):
    """A unique temporary directory, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{get_checkpoint_root(spark)}/spectadeck-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._filesystem.deleteOnExit(self._path)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._path)
        super().remove()

    def save(self, rows: DataFrame, compact: bool = False) -> DataFrame:
        """Write `rows` as Parquet under this directory and return a DataFrame that reads it back.

        Use `compact` for bulk data. Avoid it for keys used in a subsequent join, since Spark
        decides whether to broadcast them based on file size.
        """
        output_dir = self / uuid.uuid4().hex
        if compact:
            write_compact(rows, str(output_dir))
        else:
            rows.write.parquet(str(output_dir))
        return self._spark.read.schema(rows.schema).parquet(output_dir.pattern)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary one."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return Path(tempfile.mkdtemp(prefix="spectadeck-")).as_uri()


def saved(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in a scratch directory that is retained until the application exits."""
    return ScratchDir(rows.sparkSession).save(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
