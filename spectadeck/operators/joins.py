"""Join helpers for patterns that the DataFrame API has no shorthand for.

None of them forces a join strategy. Adaptive query execution (AQE) broadcasts a side if runtime
statistics show that it is small, and otherwise splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left (outer, semi or anti) join with null-safe key equality.

    Also use this to join a per-key aggregate back to its source rows. Spark reshuffles both sides
    of a null-safe join, which it requires in order to split skewed partitions.
    """
    aliases = {name: f"_right_{name}" for name in on}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose `key` exists in `other`, which may contain duplicate keys.

    Spark cannot split a skewed right side of a semi join, so it is deduplicated map-side.
    """
    return join_null_safe(rows, other.select(*key).distinct(), key, "left_semi")


def flag_present(
    rows: DataFrame, parent: DataFrame, key: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column `flag` for whether `key` exists in `parent`, where it must be unique."""
    parent_keys = parent.select(*key, lit(True).alias(flag))
    return rows.join(parent_keys, list(key), "left").fillna(False, subset=[flag])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts, `old_copies` and `new_copies`, differ."""
    combined = union_all(
        [old.withColumn("_is_old", lit(True)), new.select(*old.columns)]
    )
    counts = combined.groupBy(*old.columns).agg(
        count("_is_old").alias("old_copies"),
        expr("count_if(_is_old IS NULL) AS new_copies"),
    )
    return counts.where("old_copies != new_copies")


def build_range_filter(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that restricts the numeric `columns` to their min/max ranges in `rows`.

    This scans `rows` eagerly. Applying the predicate to a stored table enables data skipping for
    files outside a small batch's key range.
    """
    ranges = rows.agg(*(array(F.min(name), F.max(name)) for name in columns)).first()
    return reduce(
        and_, (col(name).between(*bounds) for name, bounds in zip(columns, ranges))
    )
