"""Vectorized word splitting, line splitting and hashing for batches of texts."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from spectadeck.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
    find_true_runs,
)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONGEST_VECTORIZED_SPAN = 4 * _LANE_BYTES


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a regex class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
_WITHIN_LINE = build_byte_class_table(rb"[^\n]")


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in a batch. `bounds` holds the offsets that group the spans by text."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes."""
        lengths = self.ends - self.starts
        lanes = read_leading_bytes(self.content)
        first_lane = mask_low_bytes(lanes[self.starts], lengths)
        hashes = mix64(first_lane + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONGEST_VECTORIZED_SPAN, _LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = mask_low_bytes(lanes[self.starts[pending] + offset], remaining_bytes)
            hashes[pending] = mix64(hashes[pending] + lane)
            pending = pending[remaining_bytes > _LANE_BYTES]
        ranges = zip(self.starts[pending].tolist(), self.ends[pending].tolist())
        hashes[pending] = [
            xxh3_64_intdigest(self.content[start:end]) for start, end in ranges
        ]
        return hashes

    def windows(self, offsets: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window that fits within one text.

        A window consists of the spans at `offsets` from its start. Offsets must be ascending.
        """
        offsets = list(offsets)
        num_windows = max(len(self.starts) - offsets[-1], 0)
        hashes = np.zeros(num_windows, np.uint64)
        for offset in offsets:
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        window_starts = np.flatnonzero(
            self.owners[:num_windows] == self.owners[offsets[-1] :]
        )
        return window_starts, mix64(hashes[window_starts])

    def run_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each run of consecutive spans, given as the index range `[start, end)`."""
        hashes = memoryview(self.hashes)
        runs = zip(starts.tolist(), ends.tolist())
        return np.array(
            [xxh3_64_intdigest(hashes[start:end]) for start, end in runs], np.uint64
        )


@dataclass(frozen=True)
class TextBatch:
    """Texts in one UTF-8 buffer, each newline-terminated so no word or line spans two texts."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBatch:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return cls(
            b"\n".join([*encoded, b""]),
            lengths_to_offsets([len(text) + 1 for text in encoded]),
        )

    def lowered(self) -> TextBatch:
        """Return a copy with only ASCII letters lowercased, which preserves all byte offsets."""
        return TextBatch(self.content.lower(), self.bounds)

    def flags(self, byte_class: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in `byte_class` (see `build_byte_class_table`)."""
        return np.frombuffer(self.content.translate(byte_class), bool)

    def count(self, byte_class: bytes) -> np.ndarray:
        """Count each text's bytes in `byte_class`, which must exclude the newline."""
        return np.add.reduceat(self.flags(byte_class), self.bounds[:-1], dtype=np.int64)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(self.content, starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, byte_class: bytes = NON_SPACE) -> Spans:
        return self.spans(*find_true_runs(self.flags(byte_class)))

    def lines(self) -> Spans:
        """Return the spans of non-empty lines, excluding their newlines."""
        return self.words(_WITHIN_LINE)


def read_leading_bytes(content: bytes, num_bytes: int = _LANE_BYTES) -> np.ndarray:
    """Read up to 8 bytes at each offset as a little-endian integer, zero-padding past the end."""
    lanes = np.ndarray(len(content), "<u8", content + bytes(_LANE_BYTES), strides=1)
    return lanes if num_bytes == _LANE_BYTES else mask_low_bytes(lanes, num_bytes)


def mask_low_bytes(lanes: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Keep the lowest `num_bytes` bytes of each lane, clamping `num_bytes` to [0, 8]."""
    return lanes & _LANE_MASKS.take(num_bytes, mode="clip")


def hash_offsets(content: bytes, num_bytes: int) -> np.ndarray:
    """Compute a 32-bit hash of the `num_bytes` bytes starting at each offset."""
    return (
        (read_leading_bytes(content, num_bytes) * GOLDEN_GAMMA)
        .view(np.uint32)[1::2]
        .copy()
    )


def remove_ranges(content: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Return `content` without the given byte ranges, which must be sorted and disjoint."""
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(content)])
    return b"".join(content[start:end] for start, end in retained_ranges)
