"""Test that spaced seeds find the same overlaps as a brute-force search of all alignments."""

from __future__ import annotations

import re
from itertools import combinations

import pytest

from spectadeck.llm.decontamination import (
    SpacedSeeds,
    find_overlaps,
    flag_contamination,
)
from tests.helpers import collect_sorted
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_text,
    add_edge_case_rows,
)


def _make_benchmark(spark, items):
    return documents(spark, items).selectExpr("doc_id AS item_id", "text")


def _tokenize(text: str | None) -> list[str]:
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


def _find_overlaps(doc_tokens: list[str], item_tokens: list[str]):
    for offset in range(-len(item_tokens), len(doc_tokens)):
        starts = range(
            max(offset, 0), min(len(doc_tokens), offset + len(item_tokens)) - 12
        )
        mismatches = {
            start: sum(
                doc_tokens[i] != item_tokens[i - offset]
                for i in range(start, start + 13)
            )
            for start in starts
        }
        if match_starts := [start for start in starts if mismatches[start] <= 2]:
            yield match_starts[0], match_starts[-1] + 13, match_starts[0] - offset, min(
                mismatches.values()
            )


def test_overlaps_match_brute_force(spark):
    items = {
        1: " ".join(f"w{n}" for n in range(13)),
        2: generate_text(2, 45),
        3: "la " * 15,
    }
    texts = [
        " ".join("other" if n in edit_positions else f"w{n}" for n in range(13))
        for n_edits in (2, 3)
        for edit_positions in combinations(range(13), n_edits)
    ]
    texts += [
        f"{generate_text(n, n)} {replace_random_words(items[2], n, n)} {generate_text(-n, 9)}"
        for n in range(1, 14)
    ]
    texts += [
        items[2].replace("a", "A").replace("é", "É").replace(" ", "; "),
        "la " * 20,
    ]
    texts += [items[2][:120], items[2][-120:]]
    actual = find_overlaps(
        documents(spark, dict(enumerate(texts))), _make_benchmark(spark, items)
    )
    assert collect_sorted(actual) == sorted(
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in items.items()
        for overlap in _find_overlaps(_tokenize(text), _tokenize(item))
    )


def test_handles_edge_case_documents_and_items(spark):
    short_item = "what is the capital of the second largest moon"
    texts = make_edge_case_texts() | {
        1001: f"Quiz: {short_item}? Nobody knows.",
        1002: short_item.replace("what", "which"),
        1003: generate_text(5000, 3000) + " " + generate_text(77, 20),
    }
    items = [
        *[(1, short_item)] * 2,
        (None, generate_text(77, 20)),
        (3, None),
        (4, ""),
        (5, "one two three"),
    ]
    flags = flag_contamination(
        add_edge_case_rows(documents(spark, texts)), _make_benchmark(spark, items)
    )
    result = collect_by_doc_id(flags)
    assert result.keys() == texts.keys()
    longest_overlaps = {
        doc_id: row["longest_overlap"]
        for doc_id, row in result.items()
        if row["contaminated"]
    }
    assert longest_overlaps == {1001: 9, 1002: 9, 1003: 20}


def test_short_items_allow_one_mismatch_at_any_position(spark):
    def make_item(length: int, edit_positions: tuple[int, ...] = ()) -> str:
        return " ".join(
            "other" if n in edit_positions else f"i{length}w{n}" for n in range(length)
        )

    items = {length: make_item(length) for length in range(6, 13)}
    cases = [
        (n, edit_positions)
        for n in items
        for n_edits in range(3)
        for edit_positions in combinations(range(n), n_edits)
    ]
    texts = {
        doc_id: f"{'head ' * (doc_id % 3)}{make_item(*case)} tail"
        for doc_id, case in enumerate(cases)
    }
    assert collect_sorted(
        find_overlaps(documents(spark, texts), _make_benchmark(spark, items))
    ) == [
        (doc_id, length, doc_id % 3, doc_id % 3 + length, 0, len(edit_positions))
        for doc_id, (length, edit_positions) in enumerate(cases)
        if length >= 7 and len(edit_positions) <= 1
    ]


def test_handles_empty_tables(spark):
    docs = documents(spark, {1: generate_text(1, 30)})
    empty_docs = documents(spark, {})
    assert collect_sorted(flag_contamination(docs, _make_benchmark(spark, {}))) == [
        (1, False, 0, 0)
    ]
    assert (
        collect_sorted(
            flag_contamination(
                empty_docs, _make_benchmark(spark, {1: generate_text(1, 30)})
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("1111111",))
