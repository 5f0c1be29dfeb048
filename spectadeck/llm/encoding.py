"""Encode text with a `tokenizers` model, caching token ids per word to avoid repeated work."""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from spectadeck.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    mix64,
    to_binary_array,
)
from spectadeck.llm.text import (
    build_byte_class_table,
    read_leading_bytes,
    mask_low_bytes,
)

# Number of short words cached per worker (about 100 MB). The cache is direct-mapped: each word
# hashes to one slot and evicts the existing entry on a miss.
MAX_CACHED_WORDS = 1 << 21

_CACHE_KEY_BYTES = 15
_TOKEN_IDS_PER_SLOT = 8
_WORDS_PER_CALL = 128
# UTF-8 leading bytes of characters that are neither whitespace nor ASCII punctuation.
_IS_WORD_START = np.frombuffer(
    build_byte_class_table(rb"[0-9A-Za-z\xC3-\xE0\xE4-\xFF]"), bool
)


class Encoder:
    """Caching encoder that returns the same ids as `tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE starts a new pre-token at each space that precedes a word. Text is split at those
    boundaries, and only cache misses are tokenized. Other tokenizers receive the full text.
    """

    def __init__(self, tokenizer: Tokenizer, slots: int = MAX_CACHED_WORDS) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._by_word = _supports_word_splitting(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        # Cache keys hold a word's bytes and length. Ids are stored as id + 1, with 0 as padding.
        self._keys = np.zeros((slots, 2), np.uint64)
        self._ids = np.zeros(
            (slots, _TOKEN_IDS_PER_SLOT), np.min_scalar_type(len(self._token_bytes))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all `texts` as a flat uint32 array, with per-text offsets."""
        if not self._by_word:
            return self._call(texts.to_pylist())
        data, text_offsets = from_binary_array(texts, np.uint8)
        is_pretoken_start = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_pretoken_start[spaces] = _IS_WORD_START[data[spaces + 1]]
        is_boundary = is_pretoken_start.copy()
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        keys = _keys(data, word_offsets)
        slots = (mix64(keys[:, 0] * GOLDEN_GAMMA + keys[:, 1]) % len(self._keys)).view(
            np.int64
        )
        key_mismatch = self._keys.take(slots, axis=0) != keys
        misses = np.flatnonzero(key_mismatch[:, 0] | key_mismatch[:, 1])
        cached_ids = self._ids.take(slots, axis=0)
        cached_ids[misses] = 0
        uncached_words = to_binary_array(data, word_offsets).take(misses)
        new_ids, new_offsets = self._encode_words(
            uncached_words, is_pretoken_start[word_offsets[misses]]
        )
        self._remember(slots[misses], keys[misses], new_ids, new_offsets)

        cached_positions = np.flatnonzero(cached_ids.ravel() > 0)
        insert_positions = np.repeat(
            np.searchsorted(cached_positions, misses * _TOKEN_IDS_PER_SLOT),
            np.diff(new_offsets),
        )
        ids = np.insert(
            (cached_ids.ravel()[cached_positions] - 1).astype(np.uint32),
            insert_positions,
            new_ids,
        )
        first_word_idx = np.searchsorted(word_offsets, text_offsets)
        cached_offsets = np.searchsorted(
            cached_positions, first_word_idx * _TOKEN_IDS_PER_SLOT
        )
        return (
            ids,
            cached_offsets + new_offsets[np.searchsorted(misses, first_word_idx)],
        )

    def _encode_words(
        self, words: pa.Array, is_pretoken_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word once.

        Words that start a new pre-token are concatenated with the previous word, which is much
        faster. The resulting ids are split back into words using each token's byte length.
        """
        words = words.dictionary_encode()
        data, offsets = from_binary_array(words.dictionary, np.uint8)
        is_chunk_start = np.arange(len(offsets) - 1) % _WORDS_PER_CALL == 0
        is_chunk_start[words.indices.to_numpy()[~is_pretoken_start]] = True
        chunks = to_binary_array(data, offsets[np.append(is_chunk_start, True)])
        ids, _ = self._call(chunks.cast(pa.large_string()).to_pylist())
        encoded = to_binary_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )
        return from_binary_array(encoded.take(words.indices), np.uint32)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        token_counts = np.diff(offsets)
        word_lengths = keys[:, 1] >> 56
        cacheable = np.flatnonzero(
            (token_counts <= _TOKEN_IDS_PER_SLOT) & (word_lengths <= _CACHE_KEY_BYTES)
        )
        selected = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        entries = np.zeros((len(selected), _TOKEN_IDS_PER_SLOT), self._ids.dtype)
        token_mask = np.arange(_TOKEN_IDS_PER_SLOT) < token_counts[selected, None]
        entries[token_mask] = (
            ids[concat_ranges(offsets[selected], token_counts[selected])] + 1
        )
        self._keys[slots[selected]], self._ids[slots[selected]] = (
            keys[selected],
            entries,
        )

    def _call(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        results = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [result.ids for result in results]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON, reused across tasks to keep its cache warm."""
    return Encoder(Tokenizer.from_str(definition))


def _keys(data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Build a cache key from each word's first 15 bytes and its length, capped at 16."""
    leading_bytes = read_leading_bytes(data.tobytes() + bytes(8))
    starts = word_offsets[:-1]
    lengths = np.minimum(np.diff(word_offsets), _CACHE_KEY_BYTES + 1)
    head = mask_low_bytes(leading_bytes[starts], lengths)
    tail = mask_low_bytes(
        leading_bytes[starts + 8], np.minimum(lengths, _CACHE_KEY_BYTES) - 8
    )
    return np.column_stack([head, tail | (lengths << 56).view(np.uint64)])


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Check that splitting before words preserves the ids and tokens map directly to input bytes."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            re.fullmatch(r"[<\[][!-~]*", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
