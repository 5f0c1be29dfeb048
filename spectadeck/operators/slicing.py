"""Mitigate data skew by range-partitioning each hot key's rows into contiguous slices.

Boundaries are per-key quantiles of the sort columns, including tie-breakers, so slices stay
balanced even when rows are concentrated in one hour or share a timestamp. They are estimated from
a sample, but only affect load balancing: every row is processed and results are always exact.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    desc,
    expr,
    lit,
    min_by,
    sort_array,
    struct,
)

from spectadeck.operators.joins import join_null_safe

# Below this size, a slice is cheaper to sort in one task than to split further.
MIN_SLICE_ROWS_SETTING = "spark.spectadeck.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Slices are sized so that the full input would yield this many per shuffle partition, capped at
# MAX_SLICES in total. This limits the boundaries and any per-slice broadcast to a few megabytes.
SLICES_PER_PARTITION = 8
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 32

# Columns added by `SliceBoundaries.assign`: a hot key flag and the row's slice id.
# Slice ids are unique across keys and increase within a key; rows of unsliced keys get -1.
IS_HOT_KEY = "_busy"
SLICE = "_slice"


@dataclass(frozen=True)
class SliceBoundaries:
    """For each hot key, the sorted values of the `order` columns after which a new slice starts.

    Boundaries are collected to the driver, so they are identical across plan branches and retries.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    by_key: pa.Table | None = None

    @classmethod
    def at_quantiles(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SliceBoundaries:
        """Estimate boundaries for keys that fill at least two slices.

        Runs up to two narrow jobs over `df`.
        """
        conf = df.sparkSession.conf
        num_partitions = int(
            conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None)
            or conf.get("spark.sql.shuffle.partitions")
        )
        row_count = df.count()
        rows_per_slice = max(
            int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
            math.ceil(
                row_count / min(MAX_SLICES, SLICES_PER_PARTITION * num_partitions)
            ),
        )
        if row_count < 2 * rows_per_slice:
            return cls(tuple(keys), tuple(order_by))

        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        quantiles = (
            f"filter(sort_array(_probes), (probe, i) -> i > 0 AND i % {stride} = 0)"
        )
        boundaries_by_key = (
            df.select(*keys, *order_by)
            .sample(stride / rows_per_slice, seed=0)
            .groupBy(*keys)
            .agg(collect_list(struct(*order_by)).alias("_probes"))
            .where(f"size(_probes) >= {2 * stride}")
            .select(*keys, expr(quantiles).alias("_cuts"))
        )
        return cls(tuple(keys), tuple(order_by), boundaries_by_key.toArrow())

    def __bool__(self) -> bool:
        return self.key_count > 0

    @property
    def key_count(self) -> int:
        return 0 if self.by_key is None else self.by_key.num_rows

    @property
    def cut_count(self) -> int:
        return len(pc.list_flatten(self.by_key["_cuts"])) if self else 0

    @property
    def slice_count(self) -> int:
        return self.cut_count + self.key_count

    def at_low_points(self, df: DataFrame, value_column: str) -> SliceBoundaries:
        """Return new boundaries at suffix minima of `value_column`, at most one per slice.

        A row is a suffix minimum if no later row with the same key has a smaller value.
        """
        if not self:
            return self
        suffix_window = Window.partitionBy(*self.keys).orderBy(desc(SLICE))
        boundaries_by_key = (
            self.assign(df)
            .where(IS_HOT_KEY)
            .groupBy(SLICE, *self.keys)
            .agg(
                F.min(value_column).alias("_lowest"),
                *(min_by(name, value_column).alias(name) for name in self.order),
            )
            .withColumn("_lowest_ahead", F.min("_lowest").over(suffix_window))
            .where("_lowest = _lowest_ahead")
            .groupBy(*self.keys)
            .agg(sort_array(collect_list(struct(*self.order))).alias("_cuts"))
        )
        return SliceBoundaries(self.keys, self.order, boundaries_by_key.toArrow())

    def assign(self, df: DataFrame) -> DataFrame:
        """Add IS_HOT_KEY and SLICE by binary search of the boundaries, one projection per step."""
        if not self:
            return df.withColumns({IS_HOT_KEY: lit(False), SLICE: lit(-1)})
        num_steps = (
            pc.max(pc.list_value_length(self.by_key["_cuts"])).as_py().bit_length()
        )
        slice_offsets = pa.array(
            [key_index << num_steps for key_index in range(self.key_count)], pa.int64()
        )
        hot_keys = df.sparkSession.createDataFrame(
            self.by_key.append_column("_first_slice", slice_offsets)
        )

        sort_key = f"struct({', '.join(f'`{name}`' for name in self.order)})"
        joined = join_null_safe(df, broadcast(hot_keys), self.keys, "left")
        joined = joined.withColumn("_passed", lit(0))
        for step_size in (1 << step for step in reversed(range(num_steps))):
            increment = f"if(get(_cuts, _passed + {step_size - 1}) < {sort_key}, {step_size}, 0)"
            joined = joined.withColumn("_passed", expr(f"_passed + {increment}"))
        sliced = joined.withColumns(
            {
                IS_HOT_KEY: expr("_first_slice IS NOT NULL"),
                SLICE: expr("coalesce(_first_slice + _passed, -1)"),
            }
        )
        return sliced.drop("_cuts", "_first_slice", "_passed")
