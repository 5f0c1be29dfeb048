"""Exact corpus-wide counts of hashed keys, joined back to the documents that contain them.

A text has about as many shingles as words, which is too many to shuffle as one row each. They are
shuffled as packed binary arrays instead, in three steps:

1. Each block of documents pre-aggregates its keys and sends each distinct key, with a count, to its
   hash bucket. A hot key in a third of all documents therefore costs one entry per block.
2. Each bucket sums the counts and returns totals only for the keys that occur more than once.
3. Each block joins the totals with its manifest, which lists its documents and the duplicate
   occurrences that it did not send for counting.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spectadeck.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    is_run_start,
    to_binary_array,
)
from spectadeck.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    split_batches,
    estimate_task_count,
)

BLOCK_TEXT_BYTES = 1 << 22
KEYS_PER_BUCKET = 1_000_000

# `owners` are document indices within the block, which has at most 2 ** 16 documents. In a manifest
# row, `counts` holds the number of keys per document; in all other rows, `doc_ids` is null.
_SHUFFLE_SCHEMA = (
    "bucket int, block long, keys binary, owners binary, counts binary, doc_ids binary"
)


@dataclass(frozen=True)
class RepeatedKeys:
    """The key count and the repeated keys of each document in a block.

    `bounds` holds each document's offsets into the repeated `keys`, and `counts` holds the
    corpus-wide frequency of each key.
    """

    doc_ids: np.ndarray
    n_keys: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray


def map_repeated_keys(
    texts: DataFrame,
    extract_keys: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    expected_keys: int,
    process_block: Callable[[RepeatedKeys], Columns],
    schema: str,
) -> DataFrame:
    """Count the keys of all `texts`, and apply `process_block` to each block's repeated keys.

    `extract_keys` returns the texts' uniformly distributed uint64 keys as one flat array, and the
    number of keys per text. `expected_keys` is only used to choose the number of buckets.
    """
    n_buckets = estimate_task_count(texts.sparkSession, expected_keys, KEYS_PER_BUCKET)

    def emit_key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_block = TaskContext.get().partitionId() << 32
        for block, docs in enumerate(
            split_batches(batches, BLOCK_TEXT_BYTES), first_block
        ):
            extracted = [extract_keys(chunk["text"]) for chunk in split_batches([docs])]
            keys, n_keys = map(np.concatenate, zip(*extracted))
            yield from _partition_block_keys(
                block, docs["doc_id"].to_numpy(), keys, n_keys, n_buckets
            )

    # Sort so that a retried task produces identical blocks.
    partial_counts = map_partitions(
        texts.sortWithinPartitions("doc_id"), emit_key_counts, _SHUFFLE_SCHEMA
    )
    total_counts = map_partitions(
        partial_counts.repartitionById(n_buckets, "bucket"),
        _find_repeated_keys,
        _SHUFFLE_SCHEMA,
    )
    return map_groups(
        total_counts,
        ["block"],
        lambda rows: process_block(_assemble_repeated_keys(rows)),
        schema,
    )


def _partition_block_keys(
    block: int,
    doc_ids: np.ndarray,
    keys: np.ndarray,
    n_keys: np.ndarray,
    n_buckets: int,
) -> Iterator[Columns]:
    order = np.argsort(keys)
    keys = keys[order]
    doc_indices = np.repeat(np.arange(len(doc_ids), dtype=np.uint16), n_keys)[order]
    is_first = is_run_start(keys)
    run_starts = np.flatnonzero(is_first)
    distinct_keys = keys[run_starts]
    bucket_ids = ((distinct_keys >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(
        32
    )
    bucket_bounds = np.append(np.flatnonzero(is_run_start(bucket_ids)), len(bucket_ids))
    yield {
        "bucket": bucket_ids[bucket_bounds[:-1]].astype(np.int32),
        "block": np.full(len(bucket_bounds) - 1, block),
        "keys": to_binary_array(distinct_keys, bucket_bounds),
        "owners": to_binary_array(doc_indices[run_starts], bucket_bounds),
        "counts": to_binary_array(
            np.diff(run_starts, append=len(keys)).astype(np.uint32), bucket_bounds
        ),
        "doc_ids": pa.nulls(len(bucket_bounds) - 1),
    }
    yield {
        "bucket": [hash(divmod(block, 1 << 32)) % n_buckets],
        "block": [block],
        "keys": [keys[~is_first].tobytes()],
        "owners": [doc_indices[~is_first].tobytes()],
        "counts": [n_keys.astype(np.uint32).tobytes()],
        "doc_ids": [doc_ids.tobytes()],
    }


def _find_repeated_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    count_batches = []
    for batch in batches:
        yield batch.filter(batch["doc_ids"].is_valid())
        count_batches.append(batch.filter(batch["doc_ids"].is_null()))
    if not count_batches:
        return
    rows = pa.Table.from_batches(count_batches)
    keys, bounds = from_binary_array(rows["keys"], np.uint64)
    order = np.argsort(keys)
    run_starts = np.flatnonzero(is_run_start(keys[order]))
    sums = np.add.reduceat(
        from_binary_array(rows["counts"], np.uint32)[0][order],
        run_starts,
        dtype=np.int64,
    )
    totals = np.empty(len(keys), np.int64)
    totals[order] = np.repeat(sums, np.diff(run_starts, append=len(keys)))
    repeated = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(repeated, bounds)
    has_repeated_keys = np.diff(bounds) > 0
    bounds = np.unique(bounds)
    yield {
        "bucket": rows["bucket"].to_numpy()[has_repeated_keys],
        "block": rows["block"].to_numpy()[has_repeated_keys],
        "keys": to_binary_array(keys[repeated], bounds),
        "owners": to_binary_array(
            from_binary_array(rows["owners"], np.uint16)[0][repeated], bounds
        ),
        "counts": to_binary_array(totals[repeated], bounds),
        "doc_ids": pa.nulls(len(bounds) - 1),
    }


def _assemble_repeated_keys(rows: pa.Table) -> RepeatedKeys:
    manifest = rows.filter(rows["doc_ids"].is_valid())
    totals = rows.filter(rows["doc_ids"].is_null()).sort_by("bucket")
    keys = from_binary_array(totals["keys"], np.uint64)[0]
    counts = from_binary_array(totals["counts"], np.int64)[0]
    # Keys are range-partitioned into buckets, so sorting by bucket also sorts them.
    duplicate_keys = from_binary_array(manifest["keys"], np.uint64)[0]
    counts = np.concatenate([counts, counts[np.searchsorted(keys, duplicate_keys)]])
    doc_indices = np.concatenate(
        [from_binary_array(t["owners"], np.uint16)[0] for t in (totals, manifest)]
    )
    order = np.argsort(doc_indices, kind="stable")
    doc_ids = from_binary_array(manifest["doc_ids"], np.int64)[0]
    return RepeatedKeys(
        doc_ids,
        from_binary_array(manifest["counts"], np.uint32)[0].astype(np.int64),
        np.concatenate([keys, duplicate_keys])[order],
        counts[order],
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(doc_ids))),
    )
