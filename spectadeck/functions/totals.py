"""Aggregates that can be computed as partial results and then merged.

Operators that split a skewed key into chunks accept aggregates in this form, so the caller
defines an aggregate once and the operator applies it both within and across chunks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, when


@dataclass(frozen=True)
class MergeableAggregate:
    """`aggregate` reduces row values or partial results; `merge` combines two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    when_empty: int | None = None

    def of_rows(self) -> Column:
        return self.aggregate(self.value)

    def finish(self, result: Column) -> Column:
        return (
            result
            if self.when_empty is None
            else coalesce(result, lit(self.when_empty))
        )


def min_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a mergeable minimum of non-null values. Pass a struct to include other columns."""
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a mergeable maximum of non-null values. Pass a struct to include other columns."""
    return MergeableAggregate(value, F.max, greatest)


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Build a mergeable sum of non-null values, defaulting to 0 if there are none."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right), 0
    )


def count_aggregate(condition: Column | None = None) -> MergeableAggregate:
    """Build a mergeable count of rows matching `condition`, or of all rows if it is omitted."""
    return sum_aggregate(lit(1) if condition is None else when(condition, 1))
