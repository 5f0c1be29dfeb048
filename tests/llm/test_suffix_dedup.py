"""Tests for distributed suffix sorting and substring deduplication against Python references."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spectadeck.llm.difference_cover import DistributedStrings, compute_suffix_ranks
from spectadeck.llm.parcels import (
    PACKED_RECORDS_TYPE,
    ShuffleNetwork,
    pack_records,
    unpack,
)
from spectadeck.llm.phrases import PhraseScheme
from spectadeck.llm.suffix_dedup import remove_duplicate_substrings
from spectadeck.sources.scratch import ScratchDir
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    generate_text,
    add_edge_case_rows,
)


@pytest.mark.parametrize("length", [1, 5, 14, 29, 100, 130])
def test_window_cores_and_keys_match_iff_bytes_match(length):
    rng = random.Random(length)
    parts = [generate_text(n, 30).encode() for n in range(3)] + [
        b"a" * 45,
        b"\0" * 70,
        b"ab" * 30,
        b"b",
    ]
    content = b"".join(rng.choice(parts)[rng.randrange(9) :] for _ in range(150))
    scheme = PhraseScheme(length)
    phrases = scheme.cut(content)
    offsets = np.arange(len(content) - length + 1)
    assert (phrases.ends - phrases.starts).max() <= scheme.longest

    phrase_indices, inverse = np.unique(
        np.searchsorted(phrases.starts, offsets), return_inverse=True
    )
    cores, is_full = scheme.cores(phrases, phrase_indices)
    contexts = scheme.surroundings(content, phrases.starts[phrase_indices], is_full)
    keys = scheme.window_keys(
        cores, contexts, inverse, phrases.starts[phrase_indices][inverse] - offsets
    )
    windows = [content[offset : offset + length] for offset in offsets]
    assert (
        len(set(zip(windows, keys, cores[inverse])))
        == len(set(windows))
        == len(set(keys))
    )


def test_ranks_sort_suffixes_across_nodes_with_multi_hop_shuffle(spark):
    rng, depth = np.random.default_rng(0), 11
    strings = [rng.integers(0, 3, length) for length in (1, 2, 400, 401, 402)]
    strings += [np.ones(500, np.int64), np.arange(300) % 3 * (2**32 - 1) // 2]
    rows = [(node, pack_records([string])) for node, string in enumerate(strings)]
    rows = spark.createDataFrame(
        rows, f"node long, numbers {PACKED_RECORDS_TYPE}"
    ).coalesce(2)
    ranks_df = compute_suffix_ranks(
        DistributedStrings(ShuffleNetwork(len(strings), fan_out=3), rows),
        depth,
        ScratchDir(spark),
    )
    ranked = sorted(
        (rank, [*strings[node][start:], *[0] * depth][:depth])
        for node, packed_ranks in ranks_df.collect()
        for start, rank in enumerate(unpack(packed_ranks)[0])
    )
    prefixes = [prefix for _, prefix in ranked]
    assert len({rank for rank, _ in ranked}) == sum(map(len, strings))
    assert prefixes == sorted(prefixes)


def test_edge_cases_and_min_length_boundary_match_brute_force(spark):
    unique_text = random.Random(3).randbytes(200).hex()
    texts = make_edge_case_texts() | {
        1000: unique_text,
        1001: f"<{unique_text[:99]}>",
        1002: f"<{unique_text[100:200]}>",
        1003: unique_text[200:260],
        1004: unique_text[260:320],
        1005: "é" + unique_text[300:],
        1006: "©" + unique_text[300:],
        1007: generate_text(7000, 6000) + "!",
    }
    docs = add_edge_case_rows(documents(spark, texts))
    result = collect_by_doc_id(remove_duplicate_substrings(docs, node_bytes=5000))
    assert result == dict(brute_force.remove_duplicate_bytes(texts, 100))
    assert [result[doc_id]["n_removed"] for doc_id in range(1000, 1007)] == [
        0,
        0,
        100,
        0,
        0,
        100,
        101,
    ]


def test_dense_short_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = {
        n: "".join(rng.choices("ab\n", [30, 9, 1], k=rng.randrange(70)))
        for n in range(80)
    }
    result = remove_duplicate_substrings(
        documents(spark, texts), min_length=15, node_bytes=500
    )
    assert collect_by_doc_id(result) == dict(
        brute_force.remove_duplicate_bytes(texts, 15)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(remove_duplicate_substrings(documents(spark, {}))) == {}
