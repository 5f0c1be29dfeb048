"""Tests that sliced windows and as-of joins match a brute-force reference and split hot keys."""

from __future__ import annotations

import operator
from random import Random

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spectadeck.functions.totals import (
    count_aggregate,
    max_aggregate,
    min_aggregate,
    sum_aggregate,
)
from spectadeck.operators.as_of import join_as_of
from spectadeck.operators.slicing import SLICE, SliceBoundaries
from spectadeck.operators.timeline import Timeline
from spectadeck.schema import Table
from tests.helpers import make_df, collect_sorted

pytestmark = pytest.mark.usefixtures("small_slices")

READINGS = Table("readings", dict.fromkeys(("id", "key", "at", "value"), "bigint"))
COMPARISONS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge}

readings = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 2, None]),
        st.none() | st.integers(0, 4),
        st.none() | st.integers(-5, 5),
    ),
    min_size=8,
    max_size=40,
)


def as_rows(triples) -> list[dict]:
    return [
        dict(zip(READINGS.columns, (row_id, *row)))
        for row_id, row in enumerate(triples)
    ]


def values_of(rows) -> list[int]:
    return [row["value"] for row in rows if row["value"] is not None]


@examples(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(triples=readings)
def test_window_aggregates_match_brute_force(spark, triples):
    rows = as_rows(triples)
    sorted_rows = sorted(
        rows, key=lambda row: (-1 if row["at"] is None else row["at"], row["id"])
    )
    expected = []
    for row in rows:
        history = [other for other in sorted_rows if other["key"] == row["key"]]
        position = history.index(row)
        expected.append(
            (
                row["id"],
                position,
                max(values_of(history[:position]), default=None),
                sum(values_of(history[position:])),
                min(
                    values_of(r for r in history if r["at"] == row["at"]), default=None
                ),
            )
        )

    timeline = (
        Timeline.of(make_df(spark, READINGS, rows), ["key"], ["at", "id"])
        .before(place=count_aggregate(), peak=max_aggregate("value"))
        .onward(rest=sum_aggregate("value"))
        .per_run("at", low=min_aggregate("value"))
    )
    assert (
        collect_sorted(timeline.rows, "id", "place", "peak", "rest", "low") == expected
    )


@pytest.mark.parametrize("comparison", COMPARISONS)
def test_as_of_join_matches_brute_force(spark, comparison):
    rng = Random(3)
    rows = as_rows(
        (rng.choice([1, 1, 2, None]), rng.choice([None, 1, 2, 3, 4]), rng.randrange(99))
        for _ in range(120)
    )
    left_rows, right_rows = rows[:50], rows[50:]

    def is_match(left: dict, right: dict) -> bool:
        if None in (left["key"], left["at"], right["at"]):
            return False
        return left["key"] == right["key"] and COMPARISONS[comparison](
            right["at"], left["at"]
        )

    joined_df = join_as_of(
        make_df(spark, READINGS, left_rows),
        make_df(spark, READINGS, right_rows),
        ["key"],
        when=("at", comparison, "at"),
        found=count_aggregate(),
        best=max_aggregate("value"),
    )
    matched_values = {
        left["id"]: values_of(right for right in right_rows if is_match(left, right))
        for left in left_rows
    }
    assert collect_sorted(joined_df, "id", "found", "best") == [
        (row_id, len(values), max(values, default=None))
        for row_id, values in matched_values.items()
    ]


@pytest.mark.parametrize("time", ["id", "0"], ids=["spread out", "all at one instant"])
def test_hot_key_is_sliced_evenly(spark, time):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key", f"{time} AS at"
    )
    boundaries = SliceBoundaries.at_quantiles(df, ["key"], ["at", "id"])
    max_slice_size = (
        boundaries.assign(df)
        .groupBy("key", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert boundaries.key_count == 1
    assert max_slice_size < 90_000 / 30


def test_non_skewed_keys_are_not_sliced(spark):
    df = spark.range(90_000).selectExpr("id", "id div 10 AS key")
    assert not Timeline.of(df, ["key"], ["id"]).is_cut
