"""Winnowing prefilter that finds the corpus segments that may contain a long duplicate substring.

Every short window of text selects a content-defined *anchor* (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). All copies of a substring select the same anchors, so a window with a unique
anchor cannot be part of a duplicate. The filter has no false negatives; it only reduces the input
to the suffix sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spectadeck.llm.arrays import (
    from_binary_array,
    concat_ranges,
    rolling_reduce,
    to_binary_array,
    find_true_runs,
)
from spectadeck.llm.corpus import join_by_doc_id, materialize
from spectadeck.llm.repeated_keys import RepeatedKeys, map_repeated_keys
from spectadeck.llm.tasks import Columns, map_texts
from spectadeck.llm.text import Spans, TextBatch, hash_offsets
from spectadeck.sources.scratch import ScratchDir

MAX_ANCHOR_BYTES = 32
# Longer segments are split into overlapping segments with at most this many window starts each.
MAX_SEGMENT_WINDOWS = 1 << 15


def find_candidate_segments(
    texts: DataFrame, n_bytes: int, min_length: int, scratch: ScratchDir
) -> DataFrame:
    """Return candidate segments (`doc_id`, `start`, `content`) of texts totalling about `n_bytes`.

    Each occurrence of a repeated `min_length`-byte string is fully contained in exactly one segment.
    """
    winnower = _Winnower(min_length, min(MAX_ANCHOR_BYTES, (min_length + 1) // 2))
    with ScratchDir(texts.sparkSession) as temp_dir:
        expected_keys = 2 * n_bytes // (winnower.size + 1)
        schema = "doc_id long, anchors binary"
        repeated = map_repeated_keys(
            texts, winnower.keys, expected_keys, _group_anchors_by_document, schema
        )
        candidates = join_by_doc_id(
            texts, materialize(repeated.where("length(anchors) > 0"), temp_dir)
        )
        segments = map_texts(
            candidates, winnower.stretches, "doc_id long, start long, content binary"
        )
        return materialize(segments, scratch)


def _group_anchors_by_document(block: RepeatedKeys) -> Columns:
    return {
        "doc_id": block.doc_ids,
        "anchors": to_binary_array(block.keys, block.bounds),
    }


@dataclass(frozen=True)
class _Winnower:
    """Selects anchors of `size` bytes from the `size` candidate positions in each window."""

    min_length: int
    size: int

    @property
    def window_bytes(self) -> int:
        return 2 * self.size - 1

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        anchors, _, _ = self._anchors(TextBatch.of(texts))
        return anchors.hashes, anchors.counts

    def stretches(self, rows: pa.RecordBatch) -> Columns:
        batch = TextBatch.of(rows["text"])
        anchors, hashes, min_hashes = self._anchors(batch)
        repeated_keys, _ = from_binary_array(rows["anchors"], np.uint64)
        repeated_starts = anchors.starts[
            np.asarray(pc.is_in(anchors.hashes, pa.array(repeated_keys)))
        ]
        masked_hashes = np.full_like(hashes, np.iinfo(hashes.dtype).max)
        masked_hashes[repeated_starts] = hashes[repeated_starts]
        is_candidate = np.zeros(len(batch.content), bool)
        is_candidate[: len(min_hashes)] = (
            rolling_reduce(np.minimum, masked_hashes, self.size) == min_hashes
        )
        tail_lengths = np.minimum(np.diff(batch.bounds), self.window_bytes)
        is_candidate[concat_ranges(batch.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )

        starts, ends = find_true_runs(is_candidate)
        ends += self.window_bytes - 1
        meets_min_length = ends - starts >= self.min_length
        segment_ranges = [
            (offset, min(offset + MAX_SEGMENT_WINDOWS + self.min_length - 1, end))
            for start, end in zip(
                starts[meets_min_length].tolist(), ends[meets_min_length].tolist()
            )
            for offset in range(start, end - self.min_length + 1, MAX_SEGMENT_WINDOWS)
        ]
        segments = batch.spans(*np.array(segment_ranges, np.int64).reshape(-1, 2).T)
        return {
            "doc_id": rows["doc_id"].take(segments.owners),
            "start": segments.starts - batch.bounds[segments.owners],
            "content": [batch.content[start:end] for start, end in segment_ranges],
        }

    def _anchors(self, batch: TextBatch) -> tuple[Spans, np.ndarray, np.ndarray]:
        """Return the anchors at all window minima, each offset's hash and each window's minimum."""
        hashes = hash_offsets(batch.content, min(self.size, 8))
        hashes = hashes[: max(len(hashes) - self.size + 1, 0)]
        min_hashes = rolling_reduce(np.minimum, hashes, self.size)
        max_of_minima = rolling_reduce(
            np.maximum, np.pad(min_hashes, self.size - 1), self.size
        )
        starts = np.flatnonzero(max_of_minima[: len(hashes)] == hashes)
        return batch.spans(starts, starts + self.size), hashes, min_hashes
