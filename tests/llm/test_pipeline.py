"""Tests for each pipeline stage and for the reports that summarize operator output."""

from __future__ import annotations

import hashlib
import math
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spectadeck.llm import queries
from spectadeck.llm.mixing import BLOCK_CHARS
from spectadeck.llm.token_files import get_tokenizer_path
from spectadeck.sources.scratch import saved
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    add_edge_case_rows,
)

_LEAKED_TEXT = generate_text(500, 25)


@pytest.fixture
def dataset(spark, tmp_path):
    def write_dataset(texts) -> str:
        documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = documents(spark, {1: _LEAKED_TEXT}).selectExpr(
            "doc_id AS item_id", "text"
        )
        benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_dataset


def test_each_stage_produces_expected_output(spark, dataset):
    clean = {
        doc_id: generate_text(doc_id, 900).replace("\n", " ") for doc_id in range(40)
    }
    sources = {doc_id: "large" if doc_id < 32 else None for doc_id in clean}
    texts = clean | {doc_id: f"Home | About\n{clean[doc_id]}" for doc_id in range(9)}
    low_quality = {50: None, 51: "", 52: "too short", 53: "buy now " * 50}
    duplicates = {60: clean[20], 61: replace_random_words(clean[21], 0, 5)}
    texts |= (
        low_quality
        | duplicates
        | {70: f"{generate_text(70, 50)} {replace_random_words(_LEAKED_TEXT, 0, 1)}"}
    )

    data_dir = dataset({})
    docs = add_edge_case_rows(documents(spark, texts, sources))
    stage_outputs = []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = saved(stage(spark, docs.union(docs), data_dir))
        stage_outputs.append(collect_by_doc_id(docs))
    filtered, deduplicated, decontaminated, mixed, tokenized = stage_outputs

    assert filtered.keys() == texts.keys() - low_quality.keys()
    assert all(filtered[doc_id]["text"] == clean[doc_id] for doc_id in clean)
    assert all(row["n_chars"] == len(row["text"]) for row in filtered.values())
    assert deduplicated.keys() == filtered.keys() - duplicates.keys()
    assert decontaminated.keys() == clean.keys()
    # A source 4x the size gets 2x the weight; the mix ends when the small source is exhausted.
    assert set(range(32, 40)) < mixed.keys() < clean.keys()
    sizes = (
        sum(len(clean[d]) + 1 for d in mixed if sources[d] == s)
        for s in ("large", None)
    )
    large_blocks, small_blocks = (size / BLOCK_CHARS for size in sizes)
    assert (
        abs(math.ceil(small_blocks) - (large_blocks + math.ceil(small_blocks)) / 3) < 1
    )
    assert tokenized.keys() == mixed.keys()

    encode = Tokenizer.from_file(get_tokenizer_path(queries.VOCABULARY_FILE)).encode
    start = 0
    ordered_doc_ids = sorted(tokenized, key=lambda doc_id: tokenized[doc_id]["start"])
    assert {sources[doc_id] for doc_id in ordered_doc_ids[:8]} == {"large", None}
    for doc_id in ordered_doc_ids:
        ids = np.array([*encode(clean[doc_id]).ids, 0], "<u4")
        assert tokenized[doc_id] == {
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids),
        }
        start += len(ids)


def test_empty_input_returns_no_rows(spark, dataset):
    assert collect_sorted(corpus_pipeline.run(spark, dataset({}))) == []


def test_license_report_includes_suppressed_base_labels(spark, dataset):
    texts = {1: "See CC BY-NC 4.0; MIT license, cc-by", 2: None}
    assert collect_sorted(queries.license_report(spark, dataset(texts))) == [
        (1, 10, 3, 1, 8, "cc-by,mit", "cc-by,cc-by-nc,mit", 0.9),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_secret_report_digest_covers_only_base_secret_types(spark, dataset):
    # These are dummy credentials for testing.
    texts = {1: f"é token={'0' * 24} db://me:hunter2@host", 2: None}
    base_spans = "assign:2:32,hex:8:32"
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in (base_spans, "")]
    assert collect_sorted(queries.secret_report(spark, dataset(texts))) == [
        (1, 1, 0, 1, digests[0], f"{base_spans},url_password:35:49", 0),
        (2, 0, 0, 0, digests[1], "", 0),
    ]
