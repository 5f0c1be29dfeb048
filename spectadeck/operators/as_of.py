"""As-of joins: for each row, aggregate another table's earlier or later rows with the same key.

A join on `left.time < right.time` generates every pair of rows within a key before aggregating.
This module unions both sides into one timeline instead, replacing that blowup with a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, xxhash64

from spectadeck.functions.events import all_not_null
from spectadeck.functions.totals import MergeableAggregate, max_aggregate
from spectadeck.operators.joins import union_all
from spectadeck.operators.timeline import Timeline
from spectadeck.sources.scratch import saved

_COMPARISONS = ("<", "<=", ">", ">=")


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    when: tuple[Column | str, str, Column | str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add `aggregates` over the matching `right` rows to each `left` row.

    Rows match if they have the same join keys and satisfy `when`, given as (right column,
    comparison operator, left column), such as `("dealt_at", "<=", "selected_at")`. Nulls never
    match. Unmatched left rows are retained, with each aggregate's result for empty input.
    """
    right_time, comparison, left_time = when
    if comparison not in _COMPARISONS:
        raise ValueError(
            f"The comparison must be one of {_COMPARISONS}, not {comparison!r}"
        )
    # Break ties so that right rows with an equal time match only for inclusive comparisons.
    right_first = comparison in ("<=", ">")

    agg_inputs = {
        f"_fact_{name}": _to_column(agg.value) for name, agg in aggregates.items()
    }
    right_side = (
        _add_sort_columns(right, right_time, comes_second=not right_first)
        .withColumns(agg_inputs)
        .where(all_not_null([*keys, "_at"]))
        .select(*keys, "_at", "_side", *agg_inputs)
        .withColumn("_spread", xxhash64(*agg_inputs))
    )
    left_side = _add_sort_columns(left, left_time, comes_second=right_first)
    left_side = left_side.withColumn("_spread", xxhash64(*left.columns))

    timeline = Timeline.of(
        union_all([left_side, right_side]), keys, ["_at", "_side", "_spread"]
    )
    scan = timeline.before if comparison in ("<", "<=") else timeline.after
    scanned = scan(
        **{
            name: replace(aggregates[name], value=f"_fact_{name}")
            for name in aggregates
        }
    )
    result_cols = (
        agg.finish(expr(f"if(_at IS NULL, NULL, `{name}`)")).alias(name)
        for name, agg in aggregates.items()
    )
    return scanned.rows.where(col("_side") == right_first).select(
        *left.columns, *result_cols
    )


def join_interval(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    range_cols: tuple[str, str, str],
    condition: Column | str = "true",
) -> DataFrame:
    """Left-join each interval to the points within it that share its key and meet `condition`.

    `range_cols` names the interval start, point time and interval end; both bounds are inclusive.
    Intervals must not overlap within a key, because each point is checked only against the most
    recently started interval.
    """
    start, time, end = range_cols
    payload_cols = [name for name in intervals.columns if name not in (*keys, start)]
    with_latest_interval = join_as_of(
        points,
        intervals,
        keys,
        (start, "<=", time),
        _interval=max_aggregate(struct(start, *payload_cols)),
    )
    matched = saved(
        with_latest_interval.select(*points.columns, "_interval.*")
        .where(col(time) <= col(end))
        .where(condition)
    )
    # Avoid skew: a plain left join would shuffle all of an interval's points to one task.
    matched_keys = matched.select(*keys, start).distinct()
    return union_all(
        [intervals.join(matched_keys, [*keys, start], "left_anti"), matched]
    )


def _add_sort_columns(
    df: DataFrame, time_col: Column | str, comes_second: bool
) -> DataFrame:
    return df.withColumns({"_at": _to_column(time_col), "_side": lit(comes_second)})


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
