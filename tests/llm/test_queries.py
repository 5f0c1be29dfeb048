"""Tests for the named queries against brute-force references on a realistic corpus."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from spectadeck.llm import queries
from spectadeck.llm.sentence_dedup import SpanRule
from spectadeck.llm.token_files import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, words


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    rows = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def test_flags_exactly_the_documents_containing_benchmark_passages(
    spark, data_dir, texts
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    passages = [" ".join(words(item)) for item in items]
    normalized = {doc_id: " ".join(words(text)) for doc_id, text in texts.items()}
    contaminated_ids = {
        doc_id
        for doc_id in texts
        if any(passage in normalized[doc_id] for passage in passages)
    }
    result = collect_by_doc_id(queries.benchmark_contamination(spark, data_dir))
    assert (
        contaminated_ids
        and {doc_id for doc_id in texts if result[doc_id]["contaminated"]}
        == contaminated_ids
    )


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    result = collect_by_doc_id(queries.language_model_scores(spark, data_dir))
    expected = brute_force.compute_unigram_scores(
        texts, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    for doc_id, baseline in expected:
        assert {name: result[doc_id][name] for name in baseline} == baseline
    held_out = [row for row in result.values() if row["held_out"]]
    gain = sum(row["score"] - row["base_score"] for row in held_out)
    assert gain > 0.1 * sum(row["n_tokens"] for row in held_out)


def test_near_duplicate_groups(spark, data_dir, texts):
    expected = brute_force.jaccard_groups(texts, 4, 85)
    assert collect_by_doc_id(queries.near_duplicate_groups(spark, data_dir)) == expected


def test_token_round_trip(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE))
    result = collect_by_doc_id(queries.token_round_trip(spark, data_dir))
    start = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert tuple(result[doc_id].values()) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_quality_report(spark, data_dir, texts):
    result = collect_by_doc_id(queries.quality_report(spark, data_dir))
    for doc_id, text in texts.items():
        assert (
            result[doc_id].items() >= brute_force.compute_quality_metrics(text).items()
        )


def test_without_repeated_sentences(spark, data_dir, texts):
    expected = dict(brute_force.without_repeated_spans(texts, SpanRule()))
    assert (
        collect_by_doc_id(queries.without_repeated_sentences(spark, data_dir))
        == expected
    )


def test_repeated_bytes_report(spark, data_dir, texts):
    assert collect_by_doc_id(queries.repeated_bytes_report(spark, data_dir)) == {
        doc_id: {
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_removed"],
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for doc_id, row in brute_force.remove_duplicate_bytes(texts, 100)
    }
