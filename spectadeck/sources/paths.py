"""Hadoop filesystem helpers for file operations that the DataFrame API does not support."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path, resolved with the session's Hadoop config and credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        path = _hadoop_path(spark, location)
        self._spark = spark
        self._filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._filesystem.makeQualified(path)
        self._location: str = self._path.toString()

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, relative_path: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{relative_path}")

    @property
    def pattern(self) -> str:
        """This path with glob characters escaped, so that Spark readers treat it literally."""
        return escape_wildcards(self._location)

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden files and markers such as `_SUCCESS`."""
        entries = (
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match `pattern`, relative to this directory."""
        glob_path = _hadoop_path(self._spark, f"{self.pattern}/{pattern}")
        matches = (
            status.getPath().toString()
            for status in self._filesystem.globStatus(glob_path)
        )
        return sorted(path.removeprefix(f"{self}/") for path in matches)

    def make_folder(self) -> StoragePath:
        self._filesystem.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to this file, which must not already exist."""
        stream = self._filesystem.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        self._filesystem.mkdirs(target._path.getParent())
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by this run."""
        self._filesystem.delete(self._path, True)

    def set_modified(self, epoch_ms: int) -> None:
        self._filesystem.setTimes(self._path, epoch_ms, -1)


def escape_wildcards(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def escape_name(path: str) -> str:
    """Percent-encode characters that would make Spark ignore, reject or decompress the file."""
    return re.sub(
        r"[%:]|(?<![^/])[_.]|\.(?!csv\Z)", lambda match: f"%{ord(match[0]):02X}", path
    )


def _hadoop_path(spark: SparkSession, location: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
