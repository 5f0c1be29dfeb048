"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from spectadeck.schema import BASE_TABLES, INCOMING_EVENTS, INCOMING_HANDS, Table
from spectadeck.sources.dataset import table_path
from spectadeck.sources.line_archive import ARCHIVES
from spectadeck.sources.paths import StoragePath

DATASET_TABLES = (*BASE_TABLES, INCOMING_EVENTS, INCOMING_HANDS, *ARCHIVES.values())

# A Monday.
START = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after START."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def make_event(
    event_id: int | None, seconds: float | None, kind: int | None = 0, **columns
) -> dict:
    """Build an event for viewer 1, game 1 and season 1, with overrides from `columns`."""
    viewer_key = {"user_id": 1, "game_id": 1, "season_id": 1}
    row = {
        "event_id": event_id,
        "timestamp_utc": timestamp_at(seconds),
        "message_type_id": kind,
    }
    return viewer_key | row | columns


def make_event_line(
    event_id, user="1", label="", kind="0", second=0, card="", season="1", game="1"
) -> str:
    """Build one CSV line for an event file."""
    timestamp = f"2025-03-03 10:00:{second:02}"
    return f"{event_id},{user},{label},{kind},{timestamp},,,{card},,,,,,{season},{game}"


def write_stage_file(stage_dir: Path, path: str, *lines: str) -> None:
    """Stage a file with a header and `lines`."""
    file = stage_dir / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(
        "".join(f"{line}\n" for line in ("header", *lines)), encoding="utf-8"
    )


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_dataset(folder: Path, rows_by_table: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a Parquet dataset with the given rows, leaving all other tables empty."""
    for table in DATASET_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, table_path(str(folder), table))
    return str(folder)


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB over a dataset's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in DATASET_TABLES:
            connection.read_parquet(table_path(str(data_dir), table)).create_view(
                table.name
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect `columns` (default: all) as sorted tuples, with nulls last and timestamps in UTC."""
    table = _to_arrow(rows)
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, including duplicates; compare floats to nine digits."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    float_cols = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual_table.column_names if name not in float_cols]

    actual_rows = Counter(collect_sorted(actual_table, *exact_cols))
    expected_rows = Counter(collect_sorted(expected_table, *exact_cols))
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{exact_cols}\nextra: {extra[:5]}\nmissing: {missing[:5]}"
    for name in float_cols:
        for row, (*_, value) in zip(
            collect_sorted(actual_table, *exact_cols, name),
            collect_sorted(expected_table, *exact_cols, name),
        ):
            assert row[-1] == (
                None if value is None else pytest.approx(value, rel=1e-9)
            ), row


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: Table) -> Iterator[None]:
    """Inject a crash just before rows are committed to `table`, and assert that the block fails."""
    original_move_to = StoragePath.move_to

    def move_or_crash(source: StoragePath, target: StoragePath) -> None:
        is_commit = f"/{table.name}/_revisions/" in str(target)
        if is_commit and json.loads(source.read_text())["partitions"]:
            raise SimulatedCrash(f"stopped at {table.name}")
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoragePath, "move_to", move_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped at"
        ):
            yield


def _to_arrow(rows: DataFrame | pa.Table) -> pa.Table:
    return rows if isinstance(rows, pa.Table) else rows.toArrow()


def _sort_key(row: tuple) -> list[tuple]:
    return [(value is None, 0 if value is None else value) for value in row]
