"""Tests for quality rules: metrics against a Python reference, and line frequency thresholds."""

from __future__ import annotations

import pytest

from spectadeck.llm import line_frequency
from spectadeck.llm.line_frequency import QualityRules, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    generate_text,
    add_edge_case_rows,
)


def test_metrics_match_brute_force_on_edge_cases(spark):
    texts = make_edge_case_texts()
    result = collect_by_doc_id(
        apply_quality_rules(add_edge_case_rows(documents(spark, texts)))
    )
    assert result.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert (
            result[doc_id].items()
            >= brute_force.compute_quality_metrics(text or "").items()
        )
        assert not (result[doc_id]["kept"] and result[doc_id]["base_failed"])


@pytest.mark.parametrize("broadcast_lines", [0, 100])
def test_removes_lines_only_above_both_per_host_thresholds(
    spark, monkeypatch, broadcast_lines
):
    monkeypatch.setattr(line_frequency, "MAX_BROADCAST_LINES", broadcast_lines)
    bodies = {
        doc_id: generate_text(doc_id, 30).replace("\n", " ") for doc_id in range(60)
    }
    hosts = ["shop"] * 5 + ["blog"] * 3 + ["wiki"] * 40 + [None] * 4 + ["mirror"] * 8
    banner = generate_text(99, 31).replace("\n", " ")
    texts = dict(bodies)
    for doc_id in [*range(12), *range(48, 52)]:
        texts[doc_id] = f"{bodies[doc_id]}\n--\n" + f"Page {doc_id % 10}, HOME  page!"
    for doc_id in range(4):
        texts[doc_id] = f"{banner}\n{texts[doc_id]}"
    texts[0] += "\n" + generate_text(98, 4).replace("\n", " ")
    texts |= dict.fromkeys(range(52, 60), bodies[52])

    docs = documents(spark, texts, dict(enumerate(hosts)))
    result = collect_by_doc_id(
        apply_quality_rules(docs, rules=QualityRules(max_line_share=0.1))
    )
    removed_counts = {doc_id: row["n_removed_lines"] for doc_id, row in result.items()}
    # The footer is kept on the blog (only three pages) and the wiki (exactly 10% of its pages).
    expected = dict.fromkeys(range(4), 2) | dict.fromkeys([4, *range(48, 52)], 1)
    assert removed_counts == dict.fromkeys(texts, 0) | expected
    assert result[4]["text"] == f"{bodies[4]}\n--"
    # Document 0 retains exactly half of its words; documents 1-3 retain less than half.
    assert (result[0]["n_kept_words"], result[0]["n_words"]) == (35, 70)
    assert sorted(doc_id for doc_id, row in result.items() if not row["kept"]) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("broadcast_lines", [0, 100])
def test_removes_frequent_footer_regardless_of_host_size(
    spark, monkeypatch, broadcast_lines
):
    monkeypatch.setattr(line_frequency, "MAX_BROADCAST_LINES", broadcast_lines)
    bodies = {
        doc_id: generate_text(doc_id, 30).replace("\n", " ") for doc_id in range(2000)
    }
    footer = generate_text(9999, 40).replace("\n", " ") + "\nAll rights reserved."
    clean = bodies | {doc_id: f"{bodies[doc_id]}\nThank you." for doc_id in range(11)}
    clean |= {
        doc_id: f"{bodies[doc_id]}\nA line on ten pages." for doc_id in range(20, 30)
    }
    texts = clean | {doc_id: f"{clean[doc_id]}\n{footer}" for doc_id in range(11)}
    result = collect_by_doc_id(apply_quality_rules(documents(spark, texts)))
    assert {doc_id: row["text"] for doc_id, row in result.items()} == clean
    assert {doc_id for doc_id, row in result.items() if row["depleted"]} == set(
        range(11)
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_by_doc_id(apply_quality_rules(documents(spark, {}))) == {}
