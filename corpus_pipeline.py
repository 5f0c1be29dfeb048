"""Corpus pipeline: clean, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the retained documents with their
input columns. Every stage drops rows with a null `doc_id`, deduplicates by `doc_id`, treats null
text as an empty string, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spectadeck.llm.corpus import join_by_doc_id, deduplicate_by_doc_id, materialize
from spectadeck.llm.decontamination import find_overlaps
from spectadeck.llm.jaccard_join import find_jaccard_components
from spectadeck.llm.line_frequency import apply_quality_rules
from spectadeck.llm.mixing import mix_sources
from spectadeck.llm.queries import (
    MAX_EXHAUSTED_SHARE,
    read_benchmark,
    read_documents,
    compute_round_trip_digests,
)
from spectadeck.session import build_session
from spectadeck.sources.scratch import ScratchDir


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules, with boilerplate lines removed."""
    docs = deduplicate_by_doc_id(docs)
    cleaned = apply_quality_rules(docs).where("kept").select("doc_id", "text")
    valid_docs = join_by_doc_id(cleaned, docs.drop("text"))
    return _select_original_columns(
        docs, valid_docs.withColumn("n_chars", length("text").cast("long"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` per near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    docs = deduplicate_by_doc_id(docs)
    components = find_jaccard_components(docs, shingle_words=5, threshold=0.8)
    return _exclude_documents(docs, components.where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any item in the dataset's benchmark."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_documents(docs, find_overlaps(docs, read_benchmark(spark, sf_dir)))


def keep_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest document mix that weights sources by the square root of their size."""
    docs = deduplicate_by_doc_id(docs)
    return _exclude_documents(
        docs, mix_sources(docs, max_dry_share=MAX_EXHAUSTED_SHARE).where("NOT in_mix")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to token files and return each document's position, length and checksum.

    Tables are unordered, so the sources are interleaved again in their current proportions.
    """
    docs = deduplicate_by_doc_id(docs)
    sort_keys = mix_sources(docs, exponent=1).select("doc_id", "slot", "offset")
    docs_with_sort_keys = join_by_doc_id(
        docs.select("doc_id", "text"), materialize(sort_keys)
    )
    return compute_round_trip_digests(docs_with_sort_keys, ["slot", "offset"], folder)


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", keep_mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on a dataset's documents, materializing the output of each stage.

    Without a `token_folder`, the token files last only until the application ends.
    """
    *filters, encode = (stage for _, stage in STAGES)
    docs = read_documents(spark, sf_dir)
    scratch = ScratchDir(spark)
    for stage in (*filters, partial(encode, folder=token_folder)):
        with scratch:
            scratch = ScratchDir(spark)
            docs = materialize(stage(spark, docs, sf_dir), scratch)
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    manifest = run(build_session(), args.data, args.output)
    manifest.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return _select_original_columns(
        docs,
        join_by_doc_id(docs, excluded_docs.select("doc_id").distinct(), "left_anti"),
    )


def _select_original_columns(docs: DataFrame, df: DataFrame) -> DataFrame:
    return df.select(*(f"`{name.replace('`', '``')}`" for name in docs.columns))


if __name__ == "__main__":
    main()
