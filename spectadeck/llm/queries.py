"""Queries that run the corpus operators on a dataset's `documents` and return verifiable metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from spectadeck.llm.corpus import join_by_doc_id
from spectadeck.llm.decontamination import flag_contamination
from spectadeck.llm.jaccard_join import find_jaccard_components
from spectadeck.llm.language_model import score_texts
from spectadeck.llm.license_rules import PLAIN_NAME_RULES, RULES
from spectadeck.llm.licenses import scan_licenses
from spectadeck.llm.line_frequency import apply_quality_rules
from spectadeck.llm.mixing import mix_sources
from spectadeck.llm.secret_scan import scan_secrets
from spectadeck.llm.sentence_dedup import remove_duplicate_spans
from spectadeck.llm.suffix_dedup import remove_duplicate_substrings
from spectadeck.llm.token_files import get_tokenizer_path, write_token_files
from spectadeck.sources.scratch import ScratchDir

VOCABULARY_FILE = "byte_bpe_50k.json"
# The sources that would be exhausted first, up to this share of the total weight, are spread over
# the whole mix instead, so that a tiny source cannot end it early.
MAX_EXHAUSTED_SHARE = 0.05

_GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with the benchmark, allowing two mismatched words."""
    return flag_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's probability under a hidden Markov model trained on 6/7 of the documents."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_documents(spark, data_dir), held_out)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their four-word shingles (threshold 0.85)."""
    return find_jaccard_components(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the positions of the four most common names.

    Those names are reported even where a more specific detection suppresses them.
    """
    rule_indices = [RULES.index(rule) for rule in PLAIN_NAME_RULES]
    name_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(rule_indices)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["first_word"]).alias("first_word"),
        array_max(name_matches["first_word"]).alias("last_word"),
        _join_sorted_labels(name_matches["label"]).alias("base_labels"),
        _join_sorted_labels(concat(name_matches["label"], "licenses")).alias("labels"),
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets, with counts and a digest for the three generic kinds."""
    secrets = col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        formatted = transform(
            matches, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _GENERIC_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
        expr("bigint(size(filter(secrets, secret -> secret.verified))) AS n_verified"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum, as read back from token files."""
    return compute_round_trip_digests(read_documents(spark, data_dir))


def compute_round_trip_digests(
    docs: DataFrame, order_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Write token files, by default to a scratch directory, then read back and checksum them."""
    folder = folder or str(ScratchDir(docs.sparkSession))
    files = write_token_files(
        docs, folder, get_tokenizer_path(VOCABULARY_FILE), order_by=order_by
    )
    digests = files.documents().selectExpr(
        "doc_id", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )
    return join_by_doc_id(
        files.table("document_index").select("doc_id", "start"), digests
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes after boilerplate removal."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_kept_words",
    )


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each text the sentence spans that occur earlier in the corpus."""
    return remove_duplicate_spans(read_documents(spark, data_dir))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplicating substrings of at least 100 bytes removes from each text."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mix that weights sources by the square root of their size."""
    return mix_sources(
        read_documents(spark, data_dir), max_dry_share=MAX_EXHAUSTED_SHARE
    )


def _join_sorted_labels(labels: Column) -> Column:
    return array_join(array_sort(array_distinct(labels)), ",")
