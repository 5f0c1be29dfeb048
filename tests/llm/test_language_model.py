"""Tests for the hidden Markov model, using exhaustive path enumeration and held-out texts."""

from __future__ import annotations

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from spectadeck.llm import markov
from spectadeck.llm.arrays import lengths_to_offsets
from spectadeck.llm.language_model import TrainingConfig, score_texts
from tests.llm import brute_force
from tests.llm.corpora import (
    make_edge_case_texts,
    collect_by_doc_id,
    documents,
    add_edge_case_rows,
)


def _random_model() -> markov.HiddenMarkovModel:
    dirichlet = np.random.default_rng(0).dirichlet
    return markov.HiddenMarkovModel(
        dirichlet([1] * 3), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T
    )


@pytest.mark.parametrize("sweep", [4, 1000])
@pytest.mark.parametrize("segment", [1, 2, 3, 1000])
def test_likelihoods_and_counts_equal_sums_over_all_paths(monkeypatch, segment, sweep):
    monkeypatch.setattr(markov, "SEGMENT_SYMBOLS", segment)
    monkeypatch.setattr(markov, "SYMBOLS_PER_SWEEP", sweep)
    model = _random_model()
    sequences = [[1, 2], [3, 0, 0, 1, 2], [2], [0, 3, 3], [1, 1]]
    likelihoods, counts = [], np.zeros((8, 3))
    for symbols in sequences:
        path_probs = {
            path: model.initial[path[0]]
            * math.prod(model.transitions[transition] for transition in pairwise(path))
            * math.prod(model.emissions[symbols, path])
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            rows = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in symbols),
            ]
            np.add.at(counts, (rows, path * 2), prob / likelihoods[-1])
    packed = np.concatenate(sequences), lengths_to_offsets(list(map(len, sequences)))
    assert model.log10_likelihoods(*packed) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*packed) == pytest.approx(counts)


def test_scaling_prevents_underflow_on_long_sequence():
    (score,) = _random_model().log10_likelihoods(
        np.arange(20_000) % 4, np.array([0, 20_000])
    )
    assert -40_000 < score < -5_000


def test_single_state_model_matches_unigram_baseline_on_edge_cases(spark):
    texts = make_edge_case_texts()
    docs = add_edge_case_rows(documents(spark, texts))
    config = TrainingConfig(states=1, rounds=1, common_words=50)
    result = collect_by_doc_id(
        score_texts(docs, expr("nullif(doc_id % 4 = 0, false)"), config)
    )
    assert result.keys() == texts.keys()
    for doc_id, baseline in brute_force.compute_unigram_scores(
        texts, lambda doc_id: doc_id % 4 == 0
    ):
        row = result[doc_id]
        assert row.pop("perplexity") == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )
        assert row == baseline | {"score": baseline["base_score"]}


def test_states_learn_two_languages_and_predict_held_out_texts(spark):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(
            f"{rng.choice(languages)}{rng.randrange(30)}" for _ in range(80)
        )
        for doc_id, languages in enumerate(["a", "b"] * 45 + ["ab"])
    }
    result = collect_by_doc_id(
        score_texts(documents(spark, texts), col("doc_id") >= 80)
    )
    gains = [(result[n]["score"] - result[n]["base_score"]) / 81 for n in range(80, 91)]
    # Identifying the language halves the effective vocabulary; a mixed-language text is unlikely.
    assert min(gains[:-1]) > 0.8 * math.log10(2) and gains[-1] < 0


def test_scores_are_finite_with_empty_training_set(spark):
    result = collect_by_doc_id(
        score_texts(documents(spark, {1: "a b", 2: None}), lit(True))
    )
    assert [(row["n_known"], row["base_score"]) for row in result.values()] == [
        (0, 0.0)
    ] * 2
    assert all(-math.inf < row["score"] < 0 for row in result.values())
    assert collect_by_doc_id(score_texts(documents(spark, {}))) == {}
