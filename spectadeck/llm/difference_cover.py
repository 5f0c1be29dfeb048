"""Distributed suffix sorting with the difference cover modulo 3 (DC3) algorithm.

The method is from Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), distributed with sample sort as in Kulla and Sanders (2007):

1. Sort and rank the triples at positions 1 and 2 modulo 3 (the *sample*).
2. Recurse on the reduced string of triple ranks to rank the sample suffixes.
3. Merge in the remaining suffixes. Any comparison needs at most two symbols and one sample rank.

The input is a set of strings, one per node. Each node builds its triples locally, while sorts and
merges are global and range-partitioned by key. Suffixes are ordered by their first `depth` symbols
only, so the recursion depth is fixed regardless of repeat length. Strings are implicitly padded
with trailing zeros.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from spectadeck.llm.arrays import is_run_start
from spectadeck.llm.corpus import materialize
from spectadeck.llm.parcels import (
    PACKED_RECORDS_TYPE,
    RoutedRecords,
    ShuffleNetwork,
    Records,
    pack_records,
    unpack,
)
from spectadeck.llm.tasks import Columns, map_partitions, iter_rows
from spectadeck.sources.scratch import ScratchDir

Row = dict[str, Any]

# Keys sampled per node to choose range splitters. Affects load balance only, not results.
SAMPLE_KEYS_PER_NODE = 64
# One splitter per node is broadcast, so this caps them at 84 MB. Larger inputs need longer strings.
MAX_NODES = 1 << 21

_SPLITTERS_PER_TASK = 1 << 14
# A rank is a range id followed by this many bits for the position within that range.
_POSITION_BITS = 28
_MAX_POSITION = (1 << _POSITION_BITS) - 1


@dataclass(frozen=True)
class DistributedStrings:
    """Integer strings stored as one row per network `node` and extracted with `symbols_of`."""

    network: ShuffleNetwork
    rows: DataFrame
    symbols_of: Callable[[Row], np.ndarray] = lambda row: unpack(row["numbers"])[0]


def visit_sorted_suffixes(
    strings: DistributedStrings,
    depth: int,
    select_suffixes: Callable[[Row, int], tuple[np.ndarray, Records]],
    visitor: Callable[[int, Records], RoutedRecords],
    scratch: ScratchDir,
) -> DataFrame:
    """Apply `visitor` to each range of the suffix array and return its packed, routed output.

    `select_suffixes` takes a row and its string length, and returns the suffix positions to sort
    and a payload record for each. `visitor` receives a range id and those records in suffix order.
    Suffixes that share their first `depth` symbols are adjacent, in arbitrary order, and may span
    range boundaries.
    """
    ranks = _rank_sample_suffixes(strings, depth, scratch).withColumnRenamed(
        "numbers", "sample_ranks"
    )
    ranked_df = strings.rows.join(ranks, "node")
    get_symbols = strings.symbols_of

    def build_suffix_records(row: Row, for_splitters: bool = False) -> Records:
        symbols = get_symbols(row)
        positions, records = select_suffixes(row, len(symbols))
        if for_splitters:
            positions = _sample_positions(positions[positions % 3 == 1])
            records = []
        return [
            *_build_merge_keys(symbols, unpack(row["sample_ranks"])[0], positions),
            *records,
        ]

    splitters = _compute_splitters(
        ranked_df,
        partial(build_suffix_records, for_splitters=True),
        5,
        strings.network.nodes,
        slice(3, 4),
    )

    def route_suffixes(row: Row) -> RoutedRecords:
        records = build_suffix_records(row)
        return RoutedRecords(
            _assign_merge_ranges(splitters.value, *records[:5]), records
        )

    def merge_range(range_id: int, records: Records) -> RoutedRecords:
        order = compute_merge_order(*records[:5])
        return visitor(range_id, [column[order] for column in records[5:]])

    return strings.network.reply(
        strings.network.send(ranked_df, route_suffixes), merge_range
    )


def compute_suffix_ranks(
    strings: DistributedStrings, depth: int, scratch: ScratchDir
) -> DataFrame:
    """Rank all suffixes by their first `depth` symbols, returning packed `numbers` per `node`."""
    if depth <= 3:
        return _rank_triples(strings, np.arange, scratch)

    def select_all_suffixes(row: Row, length: int) -> tuple[np.ndarray, Records]:
        return np.arange(length), _build_origin_keys(row, length)

    def assign_ranks(range_id: int, origin_keys: Records) -> RoutedRecords:
        nodes, slots = origin_keys
        return RoutedRecords(
            nodes, [slots, np.arange(len(slots)) + (range_id << _POSITION_BITS)]
        )

    with ScratchDir(strings.rows.sparkSession) as level_scratch:
        ranked_df = visit_sorted_suffixes(
            strings, depth, select_all_suffixes, assign_ranks, level_scratch
        )
        return _materialize_in_slot_order(strings.network, ranked_df, scratch)


def compute_merge_order(
    residue: np.ndarray,
    symbol1: np.ndarray,
    symbol2: np.ndarray,
    rank1: np.ndarray,
    rank2: np.ndarray,
) -> np.ndarray:
    """Return the indices that sort the suffixes, given keys from `_build_merge_keys`.

    Sample suffixes are ordered by their existing ranks. Each non-sample suffix is inserted after
    all smaller sample suffixes, which are counted separately for residues 1 and 2.
    """
    mod0, mod1, mod2 = (np.flatnonzero(residue == value) for value in range(3))
    mod01_keys = _build_joint_sort_keys(
        [symbol1[mod0], rank1[mod0]], [symbol1[mod1], rank2[mod1]]
    )
    mod0_order = np.argsort(mod01_keys[0])
    mod0 = mod0[mod0_order]
    num_smaller = np.searchsorted(np.sort(mod01_keys[1]), mod01_keys[0][mod0_order])
    mod02_keys = _build_joint_sort_keys(
        *([symbol1[idx], symbol2[idx], rank2[idx]] for idx in (mod0, mod2))
    )
    num_smaller += np.searchsorted(np.sort(mod02_keys[1]), mod02_keys[0])
    sample = np.flatnonzero(residue)
    return np.insert(
        sample[np.argsort(rank1[sample])], np.maximum.accumulate(num_smaller), mod0
    )


def _rank_sample_suffixes(
    strings: DistributedStrings, depth: int, scratch: ScratchDir
) -> DataFrame:
    """Return the ranks of the residue-1 suffixes, followed by those of the residue-2 suffixes."""
    reduced_depth = -(-depth // 3)

    def get_cover_positions(length: int) -> np.ndarray:
        # Pad past the end so residue-1 suffixes cannot reach the reduced string's residue-2 half.
        mod0 = np.arange(0, length + 3 * reduced_depth + 2, 3)
        return np.concatenate([mod0 + 1, mod0 + 2])

    with ScratchDir(strings.rows.sparkSession) as level_scratch:
        reduced_strings = DistributedStrings(
            strings.network, _rank_triples(strings, get_cover_positions, level_scratch)
        )
        return compute_suffix_ranks(reduced_strings, reduced_depth, scratch)


def _rank_triples(
    strings: DistributedStrings,
    get_positions: Callable[[int], np.ndarray],
    scratch: ScratchDir,
) -> DataFrame:
    """Rank the triples at the selected positions lexicographically. Equal triples share a rank."""
    get_symbols = strings.symbols_of

    def build_triples(row: Row, for_splitters: bool = False) -> Records:
        symbols = get_symbols(row)
        positions = get_positions(len(symbols))
        positions = _sample_positions(positions) if for_splitters else positions
        padded = np.append(symbols, np.uint64(0))
        return [padded.take(positions + offset, mode="clip") for offset in range(3)]

    splitters = _compute_splitters(
        strings.rows,
        partial(build_triples, for_splitters=True),
        3,
        strings.network.nodes,
        slice(3),
    )

    def route_triples(row: Row) -> RoutedRecords:
        keys = build_triples(row)
        return RoutedRecords(
            _assign_ranges(splitters.value, keys),
            [*keys, *_build_origin_keys(row, len(keys[0]))],
        )

    def assign_ranks(_: int, records: Records) -> RoutedRecords:
        *keys, nodes, slots = records
        # Triples equal to a splitter span several ranges, so derive their rank from the splitter.
        low, high = _search_splitters(splitters.value, keys)
        local_ranks = np.where(
            high > low, _MAX_POSITION, _dense_rank(_build_sort_key(keys)).view(np.int64)
        )
        return RoutedRecords(nodes, [slots, low << _POSITION_BITS | local_ranks])

    ranked_df = strings.network.reply(
        strings.network.send(strings.rows, route_triples), assign_ranks
    )
    return _materialize_in_slot_order(strings.network, ranked_df, scratch)


def _build_merge_keys(
    symbols: np.ndarray, sample_ranks: np.ndarray, positions: np.ndarray
) -> Records:
    """Return each suffix's residue, first two symbols, and ranks at its first two sample positions."""
    ranks = sample_ranks.reshape(2, -1).T.ravel()
    triple_idx, residues = np.divmod(positions, 3)
    rank_idx = 2 * triple_idx + (residues == 2)
    # Residue-1 comparisons never use the second symbol, so zero it to reduce shuffle size.
    symbol2 = np.append(symbols, np.uint64(0))[positions + 1] * (residues != 1)
    rank1 = ranks[rank_idx]
    rank2 = ranks[rank_idx + 1]
    return [residues.view(np.uint64), symbols[positions], symbol2, rank1, rank2]


def _assign_merge_ranges(splitters: Records, *keys: np.ndarray) -> np.ndarray:
    """Assign each suffix to a range. Splitters have residue 1, so they compare with any suffix."""
    residue, symbol1, _, rank1, _ = keys
    _, splitter_symbol1, _, splitter_rank1, splitter_rank2 = splitters
    range_ids = np.empty(len(residue), np.int64)
    mod0 = np.flatnonzero(residue == 0)
    sample = np.flatnonzero(residue)
    range_ids[sample] = _assign_ranges([splitter_rank1], [rank1[sample]])
    order = np.lexsort((splitter_rank2, splitter_symbol1))
    range_ids[mod0] = _assign_ranges(
        [splitter_symbol1[order], splitter_rank2[order]], [symbol1[mod0], rank1[mod0]]
    )
    return range_ids


def _build_origin_keys(row: Row, count: int) -> Records:
    return [np.full(count, row["node"]), np.arange(count)]


def _materialize_in_slot_order(
    network: ShuffleNetwork, routed_df: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Materialize the ranks routed back to each node as a `numbers` column, ordered by slot."""

    def order_by_slot(node: int, records: Records) -> Columns:
        slots, ranks = records
        ordered_ranks = np.empty_like(ranks)
        ordered_ranks[slots.view(np.int64)] = ranks
        return {"node": [node], "numbers": [pack_records([ordered_ranks])]}

    return materialize(
        network.receive(
            routed_df, order_by_slot, f"node long, numbers {PACKED_RECORDS_TYPE}"
        ),
        scratch,
    )


def _sample_positions(positions: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(len(positions))
    return rng.choice(positions, min(len(positions), SAMPLE_KEYS_PER_NODE))


def _compute_splitters(
    df: DataFrame,
    sample_keys: Callable[[Row], Records],
    num_columns: int,
    num_ranges: int,
    order_by: slice,
) -> Broadcast:
    """Broadcast splitters that divide the sampled keys into `num_ranges` evenly sized ranges."""
    key_cols = [f"key_{column}" for column in range(num_columns)]

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (dict(zip(key_cols, sample_keys(row))) for row in iter_rows(batches))

    sample_df = map_partitions(
        df, sample_partition, ", ".join(f"{name} long" for name in key_cols)
    )
    partitioned_df = sample_df.repartitionByRange(
        -(-num_ranges // _SPLITTERS_PER_TASK), *key_cols[order_by]
    )
    # Offset the index per partition so that even very small ones yield their share of splitters.
    row_idx = monotonically_increasing_id() + 1 + 27 * spark_partition_id()
    candidates = partitioned_df.sortWithinPartitions(*key_cols[order_by]).where(
        row_idx % SAMPLE_KEYS_PER_NODE == 0
    )
    candidates = candidates if num_ranges > 1 else sample_df.limit(0)
    keys = [
        column.to_numpy().astype(np.uint64) for column in candidates.toArrow().columns
    ]
    order = np.lexsort(keys[order_by][::-1])
    splitter_idx = (
        order[(np.arange(1, num_ranges) * len(order) - 1) // num_ranges]
        if len(order)
        else order
    )
    return df.sparkSession.sparkContext.broadcast(
        [column[splitter_idx] for column in keys]
    )


def _assign_ranges(splitters: Records, keys: Records) -> np.ndarray:
    """Assign each key to a range, spreading hot keys over the ranges of all splitters they equal."""
    low, high = _search_splitters(splitters, keys)
    tied = np.flatnonzero(high > low)
    low[tied] = np.random.default_rng(len(low)).integers(low[tied], high[tied] + 1)
    return low


def _search_splitters(
    splitters: Records, keys: Records
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right insertion points of each key in the sorted `splitters`."""
    low = np.searchsorted(splitters[0], keys[0])
    high = low.copy()
    if len(splitters[0]):
        tied = np.flatnonzero(splitters[0].take(low, mode="clip") == keys[0])
        splitter_keys, tied_keys = _build_joint_sort_keys(
            splitters, [column[tied] for column in keys]
        )
        low[tied] = np.searchsorted(splitter_keys, tied_keys, "left")
        high[tied] = np.searchsorted(splitter_keys, tied_keys, "right")
    return low, high


def _build_joint_sort_keys(left: Records, right: Records) -> list[np.ndarray]:
    """Build sort keys that are comparable within and across two sets of records."""
    return np.split(
        _build_sort_key(list(map(np.concatenate, zip(left, right)))), [len(left[0])]
    )


def _build_sort_key(columns: Records) -> np.ndarray:
    """Pack the columns into one integer key per record, preserving lexicographic order."""
    key = columns[0]
    for column in columns[1:]:
        if _max_bit_length(key) + _max_bit_length(column) > 64:
            key = _dense_rank(key)
        if _max_bit_length(key) + _max_bit_length(column) > 64:
            column = _dense_rank(column)
        key = key << np.uint64(_max_bit_length(column)) | column
    return key


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _dense_rank(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    ranks = np.empty(len(values), np.uint64)
    ranks[order] = np.cumsum(is_run_start(values[order]), dtype=np.uint64)
    return ranks
