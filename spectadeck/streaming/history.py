"""History tables, partitioned by week, that hold the state streaming jobs need for late data.

Events can arrive months late and must not be dropped, so a watermark could never evict anything
from a state store. A table holds the same state cheaply, and a batch reads only the affected weeks.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from spectadeck.schema import Table
from spectadeck.sources.warehouse import Progress, Warehouse, partition_values


@dataclass(frozen=True)
class AppendedBatch:
    """The rows that one batch appended to a history table, and their week partitions."""

    rows: DataFrame
    weeks: frozenset[str]


def append_history(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    progress: Progress,
    saved: bool = False,
) -> AppendedBatch:
    """Idempotently append a batch to a job's own history table and return it as stored.

    Set `saved` if `df` is cheap to re-read, as in `Warehouse.append`.
    """
    warehouse.append(table, df, progress, saved)
    revision = warehouse.revision(table)
    partitions = revision.select(after=revision.number - 1)
    weeks = frozenset(partition_values(partition)["week"] for partition in partitions)
    return AppendedBatch(warehouse.read(table, after=revision.number - 1), weeks)


def with_adjacent_weeks(weeks: Iterable[str]) -> set[str]:
    """Return the given weeks plus the week before and after each."""
    days = {
        date.fromisoformat(week).toordinal() + offset
        for week in weeks
        for offset in (-7, 0, 7)
    }
    return {
        date.fromordinal(day).isoformat()
        for day in days
        if 0 < day <= date.max.toordinal()
    }


def week_of(epoch_micros: int) -> str:
    """Return the Monday of the timestamp's UTC week as an ISO date string."""
    day = date(1970, 1, 1) + timedelta(microseconds=epoch_micros)
    return (day - timedelta(days=day.weekday())).isoformat()
