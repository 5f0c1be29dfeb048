"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A mask such as `1101` hashes the words at its 1 positions and skips those at its 0 positions, so a
substitution invalidates only some of the surrounding seeds. Benchmark seeds are joined to corpus
seeds, and each hit is then verified by comparing its context word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, make_valid_utf8

from spectadeck.llm.arrays import from_binary_array, to_binary_array
from spectadeck.llm.corpus import select_document_texts, materialize
from spectadeck.llm.tasks import Columns, map_partitions, split_batches
from spectadeck.llm.text import ALPHANUMERIC, Spans, TextBatch
from spectadeck.sources.scratch import ScratchDir

# Maximum number of 64-bit blocks in the broadcast Bloom filter (32 MB). Saturating the filter
# only lets more false positives through to the join.
MAX_BLOOM_FILTER_BLOCKS = 1 << 22
# Each seed sets three bits in one block, selected by the six-bit fields at these offsets.
_BLOOM_HASH_SHIFTS = (40, 48, 56)

_SEED_SCHEMA = "id long, seed long, place long, n_words long, context binary"
_MATCH_SCHEMA = "doc_id long, item_id long, shift long, first_word long, end_word long, changed long"


@dataclass(frozen=True)
class SpacedSeeds:
    """Seed configuration for matching `window` aligned words with up to `substitutions` mismatches.

    Items shorter than the window but with at least `min_words` words must match in full, with at
    most one mismatch. These items are seeded with `short_masks`.

    The masks must be lossless: for any set of substitutions, some mask placement avoids them all.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2
    short_masks: tuple[str, ...] = ("11111", "110111", "111011")
    min_words: int = 7

    def __post_init__(self) -> None:
        _validate_lossless_masks(self.masks, self.window, self.substitutions)
        if self.min_words < self.window:
            _validate_lossless_masks(
                self.short_masks, self.min_words, self.short_substitutions
            )

    @property
    def short_substitutions(self) -> int:
        return min(self.substitutions, 1)

    @property
    def offsets(self) -> list[list[int]]:
        """Word offsets hashed by each mask, for `masks` followed by `short_masks`."""
        return [_mask_offsets(mask) for mask in (*self.masks, *self.short_masks)]

    @property
    def lead(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, (*self.masks, *self.short_masks)))

    def is_short(self, n_words: np.ndarray | Column) -> np.ndarray | Column:
        return (n_words >= self.min_words) & (n_words < self.window)


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _validate_lossless_masks(
    masks: tuple[str, ...], window: int, substitutions: int
) -> None:
    if not all(
        re.fullmatch("1([01]*1)?", mask) and len(mask) <= window for mask in masks
    ):
        raise ValueError(
            "Masks must fit the window, hold 0 and 1, and start and end with 1"
        )
    placements = [
        {shift + offset for offset in offsets}
        for offsets in map(_mask_offsets, masks)
        for shift in range(window - offsets[-1])
    ]
    for substituted in combinations(range(window), substitutions):
        if not any(placement.isdisjoint(substituted) for placement in placements):
            raise ValueError(
                f"The masks miss a window whose words {substituted} are substituted"
            )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find overlaps with `benchmark` items (`item_id`, `text`), allowing word substitutions.

    Matching ignores case and ASCII punctuation. Returns one row per document, item and alignment:
    `doc_id`, `item_id`, the span of the matching windows in the document (`first_word`,
    `end_word`), its start in the item (`item_first_word`), and the minimum `substitutions` in any
    window.

    Items shorter than the window must match in full, with at most one substitution. By default,
    items with no text or fewer than seven words are not specific enough to match. Items with null
    or duplicate ids are all included. Documents are deduplicated by id, and null ids are dropped.
    """
    return _compute_overlaps(select_document_texts(docs), benchmark, seeds)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_overlaps` and `longest_overlap` (in words) per document.

    See `find_overlaps` for the matching rules. Null or empty text is never flagged.
    """
    texts = select_document_texts(docs)
    overlap_stats = (
        _compute_overlaps(texts, benchmark, seeds)
        .groupBy("doc_id")
        .agg(
            count("*").alias("overlaps"), expr("max(end_word - first_word) AS longest")
        )
    )
    return texts.join(overlap_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "overlaps IS NOT NULL AS contaminated",
        "coalesce(overlaps, 0) AS n_overlaps",
        "coalesce(longest, 0) AS longest_overlap",
    )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    spark = texts.sparkSession
    with ScratchDir(spark) as scratch:
        item_seeds = materialize(_extract_seeds(benchmark, "item_id", seeds), scratch)
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        item_seeds = item_seeds.toDF(
            "item_id", "seed", "item_place", "item_words", "item_context"
        )
        has_short_items = not item_seeds.where(
            seeds.is_short(col("item_words"))
        ).isEmpty()
        hits = _extract_seeds(
            texts, "doc_id", seeds, bloom_filter, has_short_items
        ).join(item_seeds, "seed")
        matches = map_partitions(
            hits, partial(map, partial(_verify_seed_hits, seeds)), _MATCH_SCHEMA
        )
        alignments = matches.groupBy("doc_id", "item_id", "shift").agg(
            F.min("first_word").alias("first_word"),
            F.max("end_word").alias("end_word"),
            expr("min(first_word - shift) AS item_first_word"),
            F.min("changed").alias("substitutions"),
        )
        overlaps = materialize(alignments.drop("shift"))
    bloom_filter.destroy()
    return overlaps


def _extract_seeds(
    df: DataFrame,
    id_col: str,
    seeds: SpacedSeeds,
    bloom_filter: Broadcast | None = None,
    has_short_items: bool = True,
) -> DataFrame:
    """Extract seeds and their word contexts, prefiltering document seeds with `bloom_filter`.

    Short masks apply only to short benchmark items, and to documents only if `has_short_items`.
    """
    masks = seeds.offsets if has_short_items else seeds.offsets[: len(seeds.masks)]

    def hash_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            words = TextBatch.of(pc.utf8_lower(batch["text"])).words(ALPHANUMERIC)
            for mask_idx, offsets in enumerate(masks):
                positions, hashes = words.windows(offsets)
                hashes += np.uint64(mask_idx)
                if bloom_filter is not None:
                    candidates = _probe_bloom_filter(bloom_filter.value, hashes)
                    positions = positions[candidates]
                    hashes = hashes[candidates]
                elif mask_idx >= len(seeds.masks):
                    is_short = seeds.is_short(words.counts)[words.owners[positions]]
                    positions = positions[is_short]
                    hashes = hashes[is_short]
                row_idx = words.owners[positions]
                yield {
                    "id": batch["id"].take(row_idx),
                    "seed": hashes.view(np.int64),
                    "place": positions - words.bounds[row_idx],
                    "n_words": words.counts[row_idx],
                    "context": _hash_contexts(words, positions, seeds),
                }

    text = make_valid_utf8(col("text").cast("string"))
    texts = df.select(col(id_col).cast("long").alias("id"), text.alias("text"))
    return map_partitions(texts, hash_seeds, _SEED_SCHEMA)


def _hash_contexts(words: Spans, positions: np.ndarray, seeds: SpacedSeeds) -> pa.Array:
    """Return odd 32-bit hashes of the words around each position, zero-padded outside the text."""
    context_idx = positions[:, None] + np.arange(-seeds.lead, seeds.window)
    row_idx = words.owners[positions, None]
    in_bounds = (context_idx >= words.bounds[row_idx]) & (
        context_idx < words.bounds[row_idx + 1]
    )
    contexts = (
        words.hashes.take(context_idx, mode="clip").astype(np.uint32) | 1
    ) * in_bounds
    return to_binary_array(
        contexts.ravel(), np.arange(len(positions) + 1) * context_idx.shape[1]
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of benchmark seeds to drop most non-matching seeds before the shuffle."""
    num_blocks = min(
        1 << (8 * item_seeds.count()).bit_length(), MAX_BLOOM_FILTER_BLOCKS
    )
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    by_block = item_seeds.groupBy(expr(f"seed & {num_blocks - 1} AS cell"))
    block_bits = by_block.agg(expr(f"bit_or({bits_expr}) AS bits")).toArrow()
    blocks = np.zeros(num_blocks, np.int64)
    blocks[block_bits["cell"].to_numpy()] = block_bits["bits"].to_numpy()
    return blocks


def _probe_bloom_filter(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    block_bits = blocks[hashes & (len(blocks) - 1)]
    candidates = np.flatnonzero(block_bits)
    for shift in _BLOOM_HASH_SHIFTS:
        candidates = candidates[
            (block_bits[candidates] >> ((hashes[candidates] >> shift) & 63)) & 1 == 1
        ]
    return candidates


def _verify_seed_hits(seeds: SpacedSeeds, hits: pa.RecordBatch) -> Columns:
    """Return the seed hits that are part of an overlap, with the span of their matching windows."""
    doc_context, item_context = (
        from_binary_array(hits[name], np.uint32)[0].reshape(
            -1, seeds.lead + seeds.window
        )
        for name in ("context", "item_context")
    )
    doc_position, item_position, item_length = (
        hits[name].to_numpy() for name in ("place", "item_place", "item_words")
    )
    both_present = (doc_context != 0) & (item_context != 0)
    num_aligned = sliding_window_view(both_present, seeds.window, axis=1).sum(axis=2)
    mismatches = sliding_window_view(
        both_present & (doc_context != item_context), seeds.window, axis=1
    ).sum(axis=2)
    match_length = np.minimum(item_length, seeds.window)
    max_mismatches = np.where(match_length == seeds.window, seeds.substitutions, 0)
    max_mismatches[seeds.is_short(match_length)] = seeds.short_substitutions
    is_match = (num_aligned == match_length[:, None]) & (
        mismatches <= max_mismatches[:, None]
    )

    shift = doc_position - item_position
    first_window = doc_position - seeds.lead + is_match.argmax(axis=1)
    last_window = doc_position - is_match[:, ::-1].argmax(axis=1)
    verified = is_match.any(axis=1)
    return {
        "doc_id": hits["id"].filter(verified),
        "item_id": hits["item_id"].filter(verified),
        "shift": shift[verified],
        "first_word": np.maximum(first_window, shift)[verified],
        "end_word": np.minimum(last_window + seeds.window, shift + item_length)[
            verified
        ],
        "changed": np.where(is_match, mismatches, seeds.window).min(axis=1)[verified],
    }
