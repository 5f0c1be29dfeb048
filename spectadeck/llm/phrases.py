"""Content-defined chunking into short phrases. Each boundary depends only on the bytes after it.

A phrase starts at every closed syncmer (Edgar, 2021): a position where the minimum of the next few
hashes is the first or the last. All copies of a string are therefore split identically, and a
suffix array over phrases finds the same repeats as one over bytes, with an eighth of the suffixes.

A *window* is a string of `length` bytes. It belongs to the first phrase that starts in it, and has
three parts: a *prefix* before that phrase; a *core* of whole phrases, split identically wherever
the window occurs; and a *tail*.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from spectadeck.llm.arrays import GOLDEN_GAMMA, mix64, rolling_reduce
from spectadeck.llm.text import Spans, read_leading_bytes, mask_low_bytes, hash_offsets

MAX_PHRASE_BYTES = 16
MAX_CORE_PHRASES = 27

_SCORED_BYTES = 4


@dataclass(frozen=True)
class PhraseScheme:
    """Phrase chunking and core hashing for windows of `length` bytes."""

    length: int

    @property
    def longest(self) -> int:
        return min(max((self.length - 2) // 6, 1), MAX_PHRASE_BYTES)

    @property
    def core_bytes(self) -> int:
        """Target core size. A core ends with the phrase that reaches it, or after `depth` phrases.

        This leaves room in the window for a prefix, the rest of the last phrase, and the lookahead
        bytes that determine where that phrase ends. Single-byte phrases need none of these.
        """
        return max(self.length - 3 * self.longest - _SCORED_BYTES + 2, 1)

    @property
    def depth(self) -> int:
        return min(self.core_bytes, MAX_CORE_PHRASES)

    def cut(self, content: bytes) -> Spans:
        hashes = np.pad(hash_offsets(content, _SCORED_BYTES), (0, self.longest))
        edge_min = np.minimum(hashes[: -self.longest], hashes[self.longest :])
        starts = np.flatnonzero(
            edge_min == rolling_reduce(np.minimum, hashes, self.longest + 1)
        )
        ends = np.append(starts[1:], len(content))[: len(starts)]
        return Spans(content, starts, ends, np.array([0, len(starts)]))

    def cores(
        self, phrases: Spans, first_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash the core at each phrase in `first_idx`, and flag whether it reaches `core_bytes`."""
        end_idx = (
            np.searchsorted(phrases.ends, phrases.starts[first_idx] + self.core_bytes)
            + 1
        )
        hashes = np.zeros(len(first_idx), np.uint64)
        active = np.arange(len(first_idx))
        for step in range(self.depth):
            active = active[first_idx[active] + step < end_idx[active]]
            hashes[active] = mix64(
                hashes[active] + phrases.hashes[first_idx[active] + step]
            )
        return hashes, end_idx - first_idx <= self.depth

    def surroundings(
        self, content: bytes, starts: np.ndarray, is_full: np.ndarray
    ) -> np.ndarray:
        """Return the context that distinguishes windows with equal cores, as rows of uint64.

        Each row holds the longest prefix followed by the longest tail. The last value is a hash of
        the bytes between them, and is needed only when the core does not cover all of those bytes.
        """
        prefix_len = self.longest - 1
        tail_len = self.length - self.core_bytes
        padded = np.frombuffer(
            bytes(prefix_len) + content + bytes(self.length), np.uint8
        )
        contexts = np.zeros(
            (len(starts), -(-(prefix_len + tail_len) // 8) * 8 + 8), np.uint8
        )
        contexts[:, :prefix_len] = sliding_window_view(padded, prefix_len)[starts]
        tails = sliding_window_view(padded[prefix_len + self.core_bytes :], tail_len)
        contexts[:, prefix_len : prefix_len + tail_len] = tails[starts]
        partial_starts = starts[~is_full]
        middle_spans = Spans(
            content + bytes(self.length),
            partial_starts,
            partial_starts + self.core_bytes,
            np.array([0]),
        )
        contexts.view(np.uint64)[~is_full, -1] = middle_spans.hashes
        return contexts.view(np.uint64)

    def window_keys(
        self,
        core_hashes: np.ndarray,
        contexts: np.ndarray,
        rows: np.ndarray,
        prefix_lens: np.ndarray,
    ) -> np.ndarray:
        """Hash all bytes of each window, identified by its phrase's row and its prefix length."""
        middle_hashes = mix64(core_hashes + contexts[:, -1])
        keys = mix64(middle_hashes[rows] + prefix_lens.view(np.uint64) * GOLDEN_GAMMA)
        chunks = read_leading_bytes(contexts.tobytes())
        starts = rows * (8 * contexts.shape[1]) + (self.longest - 1 - prefix_lens)
        context_len = self.length - self.core_bytes
        for offset in range(0, context_len, 8):
            keys = mix64(
                keys + mask_low_bytes(chunks[starts + offset], context_len - offset)
            )
        return keys
