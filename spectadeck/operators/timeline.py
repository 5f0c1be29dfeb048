"""Window aggregates for skewed data, where a single key may account for most of the rows.

`Window.partitionBy(key)` sends all of a key's rows to one task, so a hot key such as a shared
guest account causes a straggler. `Timeline` splits hot keys into slices, evaluates the window
within each slice, and merges the result with one broadcast row of partial aggregates per slice.

Other keys are not sliced, and without hot keys the plan is a plain window. In both cases the input
is shuffled once, however many aggregates are chained; only hot key rows are reused for the partial
aggregates. `for_chaining` materializes those rows to avoid rereading the input at each step.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, coalesce, col, desc

from spectadeck.functions.totals import MergeableAggregate
from spectadeck.operators.joins import join_null_safe
from spectadeck.operators.slicing import IS_HOT_KEY, SLICE, SliceBoundaries
from spectadeck.sources.scratch import saved


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` (null-safe) and sorted by `order` (nulls first).

    Aggregate methods add one column per keyword argument and return a new timeline; `rows` gives
    the resulting DataFrame. The order of rows that tie on `order` is nondeterministic.
    """

    sliced_rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: bool = False
    saved_busy_rows: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> Timeline:
        """Create a timeline, detecting hot keys and splitting them into slices.

        Eagerly runs up to two narrow jobs over `df`, so materialize an expensive input first.
        """
        boundaries = SliceBoundaries.at_quantiles(df, keys, order_by)
        return cls(
            boundaries.assign(df) if boundaries else df,
            boundaries.keys,
            boundaries.order,
            is_cut=bool(boundaries),
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.sliced_rows.drop(IS_HOT_KEY, SLICE)
            if self.is_cut
            else self.sliced_rows
        )

    def for_chaining(self) -> Timeline:
        """Materialize the hot key rows, from which later steps compute their partial aggregates.

        All columns are materialized, so select only the required ones first.
        """
        return (
            replace(self, saved_busy_rows=saved(self._busy_rows))
            if self.is_cut
            else self
        )

    def distributed(self) -> Timeline:
        """Repartition at this point, so that columns derived afterwards are not shuffled."""
        return replace(self, sliced_rows=self.sliced_rows.repartition(*self._partition))

    def where(self, condition: Column | str) -> Timeline:
        return self._then(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return self._then(lambda df: df.withColumns(columns))

    def before(self, **aggs: MergeableAggregate) -> Timeline:
        """Aggregate over the key's preceding rows."""
        return self._running(aggs, backward=False, own_row=False)

    def up_to(self, **aggs: MergeableAggregate) -> Timeline:
        """Aggregate over the current row and the key's preceding rows."""
        return self._running(aggs, backward=False, own_row=True)

    def after(self, **aggs: MergeableAggregate) -> Timeline:
        """Aggregate over the key's following rows."""
        return self._running(aggs, backward=True, own_row=False)

    def onward(self, **aggs: MergeableAggregate) -> Timeline:
        """Aggregate over the current row and the key's following rows."""
        return self._running(aggs, backward=True, own_row=True)

    def per_run(self, run_column: str, **aggs: MergeableAggregate) -> Timeline:
        """Aggregate over all of the key's rows with the same value of `run_column`.

        Those rows must be contiguous, so that at most one run crosses each slice boundary.
        """
        window = Window.partitionBy(run_column, *self._partition)
        results = {name: agg.of_rows().over(window) for name, agg in aggs.items()}
        if not self.is_cut:
            return self._finish(results, aggs)

        cross_slice_runs = self._shared(
            self._busy_rows.groupBy(run_column, *self.keys)
            .agg(
                (F.min(SLICE) < F.max(SLICE)).alias("_crosses"),
                *_build_summary_columns(aggs),
            )
            .where("_crosses")
            .drop("_crosses")
        )
        joined = self.with_columns(**results)._then(
            lambda df: join_null_safe(
                df, cross_slice_runs, [*self.keys, run_column], "left"
            )
        )
        merged_results = {
            name: coalesce(_summary_column_name(name), name) for name in aggs
        }
        return joined._finish(merged_results, aggs)

    def _running(
        self, aggs: Mapping[str, MergeableAggregate], backward: bool, own_row: bool
    ) -> Timeline:
        # Reverse the sort to aggregate over following rows: Spark evaluates a frame that ends at
        # unboundedFollowing in quadratic time.
        direction = desc if backward else asc
        window = (
            Window.partitionBy(*self._partition)
            .orderBy(*map(direction, self.order))
            .rowsBetween(Window.unboundedPreceding, 0 if own_row else -1)
        )
        results = {name: agg.of_rows().over(window) for name, agg in aggs.items()}
        if not self.is_cut:
            return self._finish(results, aggs)

        prefix_window = (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_columns = [
            agg.aggregate(_summary_column_name(name))
            .over(prefix_window)
            .alias(_summary_column_name(name))
            for name, agg in aggs.items()
        ]
        slice_summaries = self._busy_rows.groupBy(SLICE, *self.keys).agg(
            *_build_summary_columns(aggs)
        )
        prefix_summaries = self._shared(slice_summaries.select(SLICE, *prefix_columns))
        joined = self.with_columns(**results)._then(
            lambda df: df.join(prefix_summaries, SLICE, "left")
        )
        merged_results = {
            name: agg.merge(col(name), col(_summary_column_name(name)))
            for name, agg in aggs.items()
        }
        return joined._finish(merged_results, aggs)

    def _finish(
        self, results: Mapping[str, Column], aggs: Mapping[str, MergeableAggregate]
    ) -> Timeline:
        finalized = self.with_columns(
            **{name: aggs[name].finish(results[name]) for name in aggs}
        )
        return (
            finalized._then(lambda df: df.drop(*map(_summary_column_name, aggs)))
            if self.is_cut
            else finalized
        )

    def _then(self, transform: Callable[[DataFrame], DataFrame]) -> Timeline:
        hot_key_rows = (
            None if self.saved_busy_rows is None else transform(self.saved_busy_rows)
        )
        return replace(
            self, sliced_rows=transform(self.sliced_rows), saved_busy_rows=hot_key_rows
        )

    def _shared(self, summaries: DataFrame) -> DataFrame:
        """Broadcast `summaries`, which has at most one row per slice.

        When chaining, collect it to the driver first so that later steps do not recompute it.
        """
        if self.saved_busy_rows is not None:
            summaries = summaries.sparkSession.createDataFrame(summaries.toArrow())
        return broadcast(summaries)

    @property
    def _partition(self) -> tuple[str, ...]:
        # Partitioning by IS_HOT_KEY lets Spark push the summaries' filter down below the shuffle.
        return (*self.keys, SLICE, IS_HOT_KEY) if self.is_cut else self.keys

    @property
    def _busy_rows(self) -> DataFrame:
        if self.saved_busy_rows is None:
            return self.sliced_rows.where(IS_HOT_KEY)
        return self.saved_busy_rows


def _summary_column_name(name: str) -> str:
    return f"_summary_{name}"


def _build_summary_columns(aggs: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [
        agg.of_rows().alias(_summary_column_name(name)) for name, agg in aggs.items()
    ]
