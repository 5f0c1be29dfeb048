"""Tests for the batch text helpers against row-by-row processing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spectadeck.llm.arrays import from_binary_array, merge_intervals, to_binary_array
from spectadeck.llm.tasks import split_batches
from spectadeck.llm.text import TextBatch
from tests.llm.corpora import words

_PARTS = st.sampled_from(
    ["a", "a" * 8, "a" * 31, "b", "\0", "é", " ", "\n", "\x0b", " "]
)
_TEXTS = st.lists(st.none() | st.lists(_PARTS).map("".join), min_size=1)


@settings(deadline=None)
@given(_TEXTS)
def test_splits_words_and_hashes_match_iff_words_match(texts):
    actual = TextBatch.of(pa.array(texts, pa.string())).words()
    expected = [word for text in texts for word in words(text)]
    assert actual.counts.tolist() == [len(words(text)) for text in texts]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


def test_merges_overlapping_and_adjacent_intervals():
    merged = merge_intervals(np.array([8, 0, 1, 5]), np.array([9, 5, 2, 7]))
    assert [endpoints.tolist() for endpoints in merged] == [[0, 8], [7, 9]]


def test_from_binary_array_respects_slice_offset():
    values, offsets = from_binary_array(
        to_binary_array(np.arange(6), np.array([0, 2, 2, 6]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_split_batches_keeps_all_rows_intact():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d"]})
    assert [chunk.num_rows for chunk in split_batches([batch], size=4)] == [3, 1, 1]
