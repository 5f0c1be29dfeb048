"""Tests for source mixing against a sequential earliest-deadline-first scheduler."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from spectadeck.llm.mixing import mix_sources
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    add_edge_case_rows,
)


def _earliest_deadline_first(weights: dict[str, Fraction], n_slots: int):
    scheduled = Counter()
    for slot in range(n_slots):
        released = [
            name
            for name, weight in weights.items()
            if scheduled[name] // weight <= slot
        ]
        selected = min(
            released,
            key=lambda name: (
                math.ceil((scheduled[name] + 1) / weights[name]),
                -weights[name],
                name,
            ),
        )
        scheduled[selected] += 1
        yield selected


def test_every_prefix_is_within_one_block_of_target_weights(spark):
    raw_weights = {
        "web": 211,
        "code": 53,
        "books": 17,
        "law": 17,
        "maths": 2,
        "mail": 1,
        "news": 1,
    }
    weights = {
        name: Fraction(count, sum(raw_weights.values()))
        for name, count in raw_weights.items()
    }
    sources = dict(
        enumerate(
            name for name, count in raw_weights.items() for _ in range(2 * count + 9)
        )
    )
    docs = documents(spark, dict.fromkeys(sources, "nine char"), sources)
    float_weights = {name: count / 1000 for name, count in raw_weights.items()}
    mixed_df = mix_sources(docs, float_weights, block_chars=10)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()

    rows = sorted(collect_by_doc_id(mixed_df).values(), key=lambda row: row["slot"])
    mix_rows = [row for row in rows if row["in_mix"]]
    assert [row["slot"] for row in mix_rows] == list(range(len(mix_rows))) and len(
        mix_rows
    ) > 2 * 302
    *expected_order, first_exhausted = _earliest_deadline_first(
        weights, len(mix_rows) + 1
    )
    assert [row["source"] for row in mix_rows] == expected_order
    assert expected_order.count(first_exhausted) == 2 * raw_weights[first_exhausted] + 9
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    for name, weight in weights.items():
        running_counts = accumulate(source == name for source in expected_order)
        assert all(
            abs(count - weight * n_slots) < 1
            for n_slots, count in enumerate(running_counts, 1)
        )


def test_schedules_all_edge_case_rows_with_size_based_weights(spark):
    texts = make_edge_case_texts()
    sources = {doc_id: ["a", "b", None, "a"][doc_id % 4] for doc_id in texts}
    result = collect_by_doc_id(
        mix_sources(
            add_edge_case_rows(documents(spark, texts, sources)), block_chars=300
        )
    )
    assert result.keys() == texts.keys()
    sizes, block_by_slot = defaultdict(int), {}
    for doc_id, row in sorted(result.items(), key=lambda item: item[1]["offset"]):
        assert (row["offset"], row["block"]) == (
            sizes[sources[doc_id]],
            row["offset"] // 300,
        )
        sizes[sources[doc_id]] += len(texts[doc_id] or "") + 1
        block = (row["source"], row["block"])
        assert block_by_slot.setdefault(row["slot"], block) == block
    sqrt_sizes = {source: size**0.5 for source, size in sizes.items()}
    for row in result.values():
        assert row["weight"] == pytest.approx(
            sqrt_sizes[row["source"]] / sum(sqrt_sizes.values()), abs=0.01
        )


def test_handles_unweighted_missing_and_tiny_sources(spark):
    sources = dict(enumerate(["big"] * 60 + ["tiny", "banned", "unlisted"]))
    docs = documents(spark, dict.fromkeys(sources, ""), sources)
    weights = {"big": 19, "tiny": 1, "banned": 0, "absent": 30}
    result = collect_by_doc_id(
        mix_sources(docs, weights, block_chars=1, max_dry_share=0.05)
    )
    assert {
        doc_id: row["slot"] for doc_id, row in result.items() if not row["in_mix"]
    } == {
        61: None,
        62: None,
    }
    assert result[0]["weight"] == 0.95


def test_single_document_sources_do_not_gain_weight_or_truncate_mix(spark):
    sizes = {"hot": 6000, "plain": 3000} | {f"tiny{n}": 1 for n in range(40)}
    sources = dict(enumerate(name for name, size in sizes.items() for _ in range(size)))
    docs = documents(spark, dict.fromkeys(sources, ""), sources)
    rows = collect_by_doc_id(
        mix_sources(docs, exponent=1, block_chars=1, max_dry_share=0.05)
    ).values()
    assert Counter(row["source"] for row in rows if row["in_mix"]) == sizes
    assert len({row["slot"] for row in rows}) == len(rows)
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)
    weights = {row["source"]: row["weight"] for row in rows}
    assert weights["hot"] / weights["tiny0"] == pytest.approx(6000)


def test_undersized_source_is_reweighted_and_stays_within_one_block(spark):
    sizes = {"web": 200, "code": 300, "law": 6}
    sources = dict(enumerate(name for name, size in sizes.items() for _ in range(size)))
    docs = documents(spark, dict.fromkeys(sources, ""), sources)
    mixed_df = mix_sources(
        docs, {"web": 64, "code": 33, "law": 4}, block_chars=1, max_dry_share=0.05
    )
    mix_rows = sorted(
        collect_by_doc_id(mixed_df.where("in_mix")).values(),
        key=lambda row: row["slot"],
    )
    assert [row["slot"] for row in mix_rows] == list(range(len(mix_rows)))
    assert sum(row["source"] == "web" for row in mix_rows) == sizes["web"]
    weights = {row["source"]: row["weight"] for row in mix_rows}
    assert weights["web"] / weights["code"] == pytest.approx(64 / 33)
    for name in sizes:
        running_counts = accumulate(row["source"] == name for row in mix_rows)
        assert all(
            abs(count - weights[name] * n_slots) < 1
            for n_slots, count in enumerate(running_counts, 1)
        )


def test_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(mix_sources(documents(spark, {}))) == {}
