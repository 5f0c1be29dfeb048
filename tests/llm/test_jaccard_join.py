"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spectadeck.llm import jaccard_join, repeated_keys
from spectadeck.llm.jaccard_join import (
    choose_prefix_match_count,
    find_jaccard_components,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    add_edge_case_rows,
)


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    # Sharing 17 of 20 shingles meets the 0.85 threshold; sharing 16 does not.
    # The sliding windows added last form a long chain of linked documents.
    texts = make_edge_case_texts() | {
        1000 + n: " ".join(f"t{k}" for k in range(n)) for n in (23, 20)
    }
    texts |= {1100 + n: " ".join(f"u{k}" for k in range(n)) for n in (23, 19)}
    texts |= {
        1300 - n: " ".join(f"c{k}" for k in range(3 * n, 3 * n + 50)) for n in range(30)
    }
    result = collect_by_doc_id(
        find_jaccard_components(add_edge_case_rows(documents(spark, texts)), 4, 0.85)
    )
    assert result == brute_force.jaccard_groups(texts, 4, 85)
    assert [result[doc_id]["component_id"] for doc_id in (1023, 1123, 1300)] == [
        1020,
        1123,
        1271,
    ]


def test_dense_links_across_many_small_blocks_and_buckets(spark, monkeypatch):
    monkeypatch.setattr(repeated_keys, "KEYS_PER_BUCKET", 500)
    rng = random.Random(1)
    vocabulary = list(map(str, range(24)))
    texts = {
        n: " ".join(rng.sample(vocabulary, rng.randint(12, 22))) for n in range(200)
    }
    result = find_jaccard_components(
        documents(spark, texts), 1, 0.8, block_shingles=400
    )
    assert collect_by_doc_id(result) == brute_force.jaccard_groups(texts, 1, 80)


def test_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(find_jaccard_components(documents(spark, {}))) == {}


@pytest.mark.parametrize(
    ("frequencies", "matches"),
    [([5] * 40, 1), ([2, 9, 9, 9, 9, 9, 9] + [10**6] * 33, 3), ([2] + [50] * 39, 8)],
    ids=["only true copies", "stops before a common shingle", "chance matches"],
)
def test_prefix_is_extended_only_when_cost_effective(frequencies, matches):
    assert choose_prefix_match_count(np.array(frequencies), overlap=36) == matches


def _fill_template(template: str, serial: int, positions: list[int]) -> str:
    tokens = template.split()
    for position in positions:
        tokens[position] = f"serial{serial}"
    return " ".join(tokens)


def test_templated_documents_link_directly_transitively_or_stay_isolated(spark):
    direct, transitive, isolated = (generate_text(seed, 64) for seed in range(3))
    texts = {
        doc_id: _fill_template(direct, doc_id, [10 + doc_id % 3])
        for doc_id in range(30)
    }
    texts |= {
        doc_id: f"{direct} {f'tail{doc_id} ' * (doc_id % 5)}"
        for doc_id in range(30, 40)
    }
    texts |= {
        doc_id: _fill_template(transitive, doc_id, [20, 22]) for doc_id in range(40, 50)
    }
    texts |= {
        doc_id: _fill_template(isolated, doc_id, [20, 22]) for doc_id in range(50, 60)
    }
    texts[60] = " ".join(transitive.split()[:20] + transitive.split()[23:])
    result = collect_by_doc_id(find_jaccard_components(documents(spark, texts)))
    assert result == brute_force.jaccard_groups(texts, 5, 80)
    assert (result[3]["component_id"], result[3]["n_links"]) == (0, 27)
    assert (result[45]["component_id"], result[45]["n_links"]) == (40, 1)
    assert (result[55]["component_id"], result[55]["n_links"]) == (55, 0)


def test_finds_all_links_among_adjacent_cliques_and_non_members(spark):
    base_text = generate_text(1, 200)
    originals = [
        base_text,
        f"{base_text} {generate_text(2, 22)}",
        generate_text(3, 120),
    ]
    texts = {
        doc_id: replace_random_words(originals[doc_id % 3], doc_id, doc_id % 7)
        for doc_id in range(400)
    }
    result = find_jaccard_components(documents(spark, texts), block_shingles=2000)
    assert collect_by_doc_id(result) == brute_force.jaccard_groups(texts, 5, 80)


def test_links_large_near_duplicate_group_without_pairwise_comparison(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("Sets were compared")

    monkeypatch.setattr(jaccard_join, "_settle_visits", fail_if_called)
    original = generate_text(1, 300)
    texts = {
        doc_id: replace_random_words(original, doc_id, 3) for doc_id in range(3000)
    }
    result = collect_by_doc_id(find_jaccard_components(documents(spark, texts)))
    assert {(row["component_id"], row["n_links"]) for row in result.values()} == {
        (0, 2999)
    }
