"""DataFrame helpers shared by the corpus-level operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from spectadeck.sources.scratch import ScratchDir

_LOW_FOOTPRINT_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_NUM_SALT_BUCKETS = 64


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id` and keep one row per id.

    Among duplicates, keep the row with the greatest `text`, breaking ties by the whole row cast to
    a string. Uniqueness is checked first to avoid shuffling the documents if there are no duplicates.
    """
    docs = docs.where(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    packed_df = docs.select("doc_id", "text", struct("*").alias("row"))
    sort_key = struct("text", col("row").cast("string"))
    return (
        packed_df.groupBy("doc_id")
        .agg(max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Deduplicate by id and select `doc_id`, `text` (empty if null) and `extra_cols`."""
    return deduplicate_by_doc_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
        *extra_cols,
    )


def count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


@contextmanager
def lean_jobs(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and enable shuffle file cleanup."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_FOOTPRINT_SETTINGS}
    try:
        for name, value in _LOW_FOOTPRINT_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def materialize(df: DataFrame, scratch: ScratchDir | None = None) -> DataFrame:
    """Write `df` to shared scratch storage, clean up its shuffle files, and read it back.

    If `scratch` is omitted, the output is kept until the application exits.
    """
    with lean_jobs(df.sparkSession):
        return (scratch or ScratchDir(df.sparkSession)).save(df)


def join_by_doc_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join wide document rows to a narrow `annotations_df` with at most one row per `doc_id`.

    Annotations grow with the corpus, so they are never broadcast. A shuffle hash join avoids
    sorting the document text.
    """
    return docs.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def exclusive_running_sum(
    value_col: str, keys: list[str], order_by: list[str]
) -> Column:
    """Sum the preceding rows with the same `keys`. `order_by` must be unique within each group."""
    return F.sum(value_col).over(Window.partitionBy(*keys).orderBy(*order_by)) - col(
        value_col
    )


def with_group_aggregates(
    df: DataFrame,
    keys: list[str],
    aggregates: list[Column],
    group_filter: Callable[[DataFrame], DataFrame] = lambda groups_df: groups_df,
) -> DataFrame:
    """Add group-level `aggregates` to each row, keeping only groups that pass `group_filter`.

    Unlike a window function, this never moves a whole group to one partition. Aggregates are
    combined map-side, and the join back is salted by `doc_id`; each group's aggregates are
    replicated only to the salts present in that group. Keys must not be null.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64("doc_id"), lit(_NUM_SALT_BUCKETS)).cast("int")
    )
    groups_df = salted_df.groupBy(*keys).agg(
        *aggregates, expr("bit_or(shiftleft(1L, salt)) AS salts")
    )
    salts = expr(
        f"filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), salt -> bit_get(salts, salt) = 1)"
    )
    replicated_df = group_filter(groups_df).withColumn("salt", explode(salts))
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt", "salts")
