"""Tests for sentence-span deduplication against a sequential reference implementation."""

from __future__ import annotations

import re

from spectadeck.llm.sentence_dedup import SpanRule, remove_duplicate_spans
from tests.helpers import collect_sorted
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    generate_text,
    add_edge_case_rows,
)


def test_edge_cases_match_brute_force(spark):
    texts = make_edge_case_texts()
    result = collect_by_doc_id(
        remove_duplicate_spans(add_edge_case_rows(documents(spark, texts)))
    )
    assert result == dict(brute_force.without_repeated_spans(texts, SpanRule()))
    assert sum(row["n_removed_sentences"] > 0 for row in result.values()) > 20


def test_keeps_first_occurrence_and_matches_spans_against_original_text(spark):
    texts = {
        1: 'A a. B "b!" C c?',
        2: 'New. a A.  b "B!"\nc c? D d. E e.',
        3: "C c? D d. E e. Own. A a. D d.",
        4: "X. Y. Z. X. Y. Z. X.",
    }
    result = remove_duplicate_spans(documents(spark, texts), SpanRule(min_words=1))
    assert collect_sorted(result, "doc_id", "text") == [
        (1, texts[1]),
        (2, "New. D d. E e."),
        (3, "Own. A a. D d."),
        (4, "X. Y. Z. "),
    ]


def test_detects_long_unpunctuated_duplicates_at_any_offset(spark):
    def make_unpunctuated(seed: int, length: int) -> str:
        return " ".join(re.findall(r"\w+", generate_text(seed, length)))

    padding = {
        doc_id: (
            make_unpunctuated(doc_id + 500, doc_id % 13),
            make_unpunctuated(doc_id + 900, doc_id % 7),
        )
        for doc_id in range(300)
    }
    texts = {
        doc_id: f"{prefix} {make_unpunctuated(doc_id % 100, 51)} {suffix}"
        for doc_id, (prefix, suffix) in padding.items()
    }
    result = collect_by_doc_id(remove_duplicate_spans(documents(spark, texts)))
    assert result == dict(brute_force.without_repeated_spans(texts, SpanRule()))
    assert all(result[doc_id]["text"] == texts[doc_id] for doc_id in range(100))
    assert all(result[doc_id]["n_removed_words"] >= 20 for doc_id in range(100, 300))


def test_fully_removes_long_duplicate_passage_at_any_offset_in_punctuated_text(spark):
    originals = {doc_id: generate_text(doc_id, 160) for doc_id in range(100)}
    passages = {
        doc_id: " ".join(originals[doc_id].split()[doc_id : doc_id + 51])
        for doc_id in originals
    }
    duplicates = {
        100 + doc_id: f"Own{doc_id} start {passages[doc_id]} own{doc_id} end."
        for doc_id in originals
    }
    result = collect_by_doc_id(
        remove_duplicate_spans(documents(spark, originals | duplicates))
    )
    deduplicated = {
        100 + doc_id: f"Own{doc_id} start own{doc_id} end." for doc_id in originals
    }
    assert {
        doc_id: row["text"] for doc_id, row in result.items()
    } == originals | deduplicated
    assert result == dict(
        brute_force.without_repeated_spans(originals | duplicates, SpanRule())
    )


def test_removing_passage_without_complete_sentence_requires_51_words(spark):
    def make_passage(letter: str, length: int) -> str:
        return " ".join(f"{letter}{n}" + "." * (n == 25) for n in range(length))

    texts = {
        1: f"one {make_passage('a', 50)} one",
        2: f"two {make_passage('a', 51)} two",
        3: f"three {make_passage('A', 51)} three",
        4: f"four {make_passage('b', 51)} four. Five {make_passage('b', 51)} five",
    }
    deduplicated = {
        3: "three three",
        4: f"four {make_passage('b', 51)} four. Five five",
    }
    result = remove_duplicate_spans(documents(spark, texts))
    assert dict(collect_sorted(result, "doc_id", "text")) == texts | deduplicated


def test_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(remove_duplicate_spans(documents(spark, {}))) == {}
