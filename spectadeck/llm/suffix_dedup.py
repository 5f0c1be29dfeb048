"""Exact substring deduplication with a suffix array, based on Lee et al. (2022).

Suffixes with a common prefix are adjacent in a suffix array, so comparing adjacent suffixes finds
every duplicate. The array is built over short phrases rather than bytes. The few bytes by which a
duplicate extends past its phrase boundaries are then compared among those adjacent suffixes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from spectadeck.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    merge_intervals,
    is_run_start,
    to_list_array,
)
from spectadeck.llm.corpus import (
    select_document_texts,
    join_by_doc_id,
    materialize,
    with_group_aggregates,
)
from spectadeck.llm.difference_cover import (
    MAX_NODES,
    Row,
    DistributedStrings,
    visit_sorted_suffixes,
)
from spectadeck.llm.parcels import (
    PACKED_RECORDS_TYPE,
    RoutedRecords,
    ShuffleNetwork,
    Records,
    pack_records,
    unpack,
)
from spectadeck.llm.phrases import PhraseScheme
from spectadeck.llm.shared_stretches import find_candidate_segments
from spectadeck.llm.tasks import Columns, map_groups, map_texts, estimate_task_count
from spectadeck.llm.text import remove_ranges
from spectadeck.sources.scratch import ScratchDir

BYTES_PER_NODE = 1 << 21

_MATCHES_SCHEMA = "doc_id long, start long, end long, open_window long"
_RESULT_SCHEMA = """doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>,
    kept binary"""


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, node_bytes: int = BYTES_PER_NODE
) -> DataFrame:
    """Remove every `min_length`-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by document id and then by offset. They may overlap, never span two
    documents, and are matched against the original input, not the deduplicated text.

    Returns each document's `doc_id`, `n_bytes` and `n_removed`, the maximal removed `spans`, and
    the `kept` bytes, which may not be valid UTF-8 because a span can split a character.
    A null text is treated as empty. Rows with a null id are dropped, rows that share an id are
    treated as one document, and other columns are ignored.

    Exact duplicate documents, which are removed entirely, and segments that cannot contain a
    duplicate are both filtered out before the suffix sort. This does not change the result.
    """
    if min_length < 1:
        raise ValueError("Repeats must be at least one byte long")
    texts = select_document_texts(docs)
    eligible_texts = texts.where(octet_length("text") >= min_length)
    with ScratchDir(docs.sparkSession) as scratch:
        digests = eligible_texts.selectExpr(
            "doc_id",
            "unhex(sha2(text, 256)) AS digest",
            "bigint(octet_length(text)) AS end",
        )
        digests = materialize(digests, scratch)
        duplicate_docs = materialize(_find_duplicate_documents(digests), scratch)
        distinct_docs = join_by_doc_id(eligible_texts, duplicate_docs, "left_anti")
        n_bytes = digests.agg(F.sum("end")).first()[0] or 0
        phrasing = PhraseScheme(min_length)
        with ScratchDir(docs.sparkSession) as temp_dir:
            segments = find_candidate_segments(
                distinct_docs, n_bytes, min_length, temp_dir
            )
            strings = _partition_segments(segments, phrasing, node_bytes, scratch)
        duplicates = _find_duplicate_ranges(strings, phrasing, scratch).unionByName(
            duplicate_docs
        )
        removal_ranges = duplicates.groupBy("doc_id").agg(
            collect_list(struct("start", "end")).alias("cuts")
        )
        removal_ranges = materialize(removal_ranges)
    return map_texts(
        join_by_doc_id(texts, removal_ranges, "left"),
        _remove_byte_ranges,
        _RESULT_SCHEMA,
    )


def _find_duplicate_documents(digests: DataFrame) -> DataFrame:
    repeated = with_group_aggregates(
        digests,
        ["digest"],
        [F.min("doc_id").alias("first_doc_id"), count("*").alias("copies")],
        lambda groups: groups.where("copies > 1"),
    )
    return repeated.where("doc_id > first_doc_id").selectExpr(
        "doc_id", "0L AS start", "end"
    )


def _partition_segments(
    stretches: DataFrame, phrasing: PhraseScheme, node_bytes: int, scratch: ScratchDir
) -> DistributedStrings:
    """Hash-partition the segments and concatenate them into one string of phrases per node."""
    n_bytes = stretches.agg(F.sum(length("content"))).first()[0] or 0
    n_nodes = min(
        estimate_task_count(stretches.sparkSession, n_bytes, node_bytes), MAX_NODES
    )
    assigned_segments = stretches.withColumn(
        "node", pmod(xxhash64("doc_id", "start"), lit(n_nodes))
    )
    schema = f"node long, content binary, origins {PACKED_RECORDS_TYPE}"
    rows = materialize(
        map_groups(assigned_segments, ["node"], _concat_segments, schema), scratch
    )
    return DistributedStrings(
        ShuffleNetwork(n_nodes),
        rows,
        lambda row: phrasing.cut(row["content"]).hashes >> 1,
    )


def _find_duplicate_ranges(
    strings: DistributedStrings, phrasing: PhraseScheme, scratch: ScratchDir
) -> DataFrame:
    """Return byte ranges (`doc_id`, `start`, `end`) covering all duplicates of earlier text."""
    build_records = partial(_build_suffix_records, phrasing)
    compare_suffixes = partial(_compare_adjacent_suffixes, phrasing)
    match_records = visit_sorted_suffixes(
        strings, phrasing.depth, build_records, compare_suffixes, scratch
    )
    matches = materialize(
        strings.network.receive(match_records, _merge_matches, _MATCHES_SCHEMA), scratch
    )
    unresolved = with_group_aggregates(
        matches.where("open_window IS NOT NULL"),
        ["open_window"],
        [
            F.min(struct("doc_id", "start")).alias("earliest"),
            count("*").alias("copies"),
        ],
        lambda windows: windows.where("copies > 1"),
    )
    boundary_duplicates = unresolved.where("(doc_id, start) > earliest").select(
        *matches.columns
    )
    return (
        matches.where("open_window IS NULL")
        .union(boundary_duplicates)
        .drop("open_window")
    )


def _concat_segments(stretches: pa.Table) -> Columns:
    content, bounds = from_binary_array(stretches["content"], np.uint8)
    origins = [
        stretches["doc_id"].to_numpy(),
        stretches["start"].to_numpy(),
        np.diff(bounds),
    ]
    node = stretches["node"][0].as_py()
    return {
        "node": [node],
        "content": [content.tobytes()],
        "origins": [pack_records(origins)],
    }


def _build_suffix_records(
    phrasing: PhraseScheme, row: Row, _: int
) -> tuple[np.ndarray, Records]:
    """Select the phrases with a full window inside their segment and build comparison records."""
    doc_ids, doc_offsets, lengths = (
        column.view(np.int64) for column in unpack(row["origins"])
    )
    bounds = lengths_to_offsets(lengths)
    phrases = phrasing.cut(row["content"])
    segment_ids = np.searchsorted(bounds, phrases.starts, "right") - 1
    min_lookbacks = np.maximum(
        phrases.starts + phrasing.length - bounds[segment_ids + 1], 0
    )
    lookback_limits = np.minimum(
        np.diff(phrases.starts, prepend=-1), phrases.starts - bounds[segment_ids] + 1
    )
    selected = np.flatnonzero(lookback_limits > min_lookbacks)
    starts = phrases.starts[selected]
    segment_ids = segment_ids[selected]
    cores, is_full = phrasing.cores(phrases, selected)
    return selected, [
        np.full(len(selected), row["node"]),
        doc_ids[segment_ids],
        starts + (doc_offsets - bounds[:-1])[segment_ids],
        min_lookbacks[selected],
        (lookback_limits - min_lookbacks)[selected],
        cores,
        *phrasing.surroundings(row["content"], starts, is_full).T,
    ]


def _compare_adjacent_suffixes(
    phrasing: PhraseScheme, _: int, suffixes: Records
) -> RoutedRecords:
    """Find runs of adjacent suffixes with equal cores, and emit their duplicate windows.

    The first and last runs may continue in other range partitions. The first occurrences of their
    windows are emitted as unresolved, with the key used to compare them across partitions later.
    """
    nodes, doc_ids, starts, min_lookbacks, n_windows = (
        c.view(np.int64) for c in suffixes[:5]
    )
    cores, *context_columns = suffixes[5:]
    run_ids = np.cumsum(is_run_start(cores)) - 1
    in_boundary_run = (run_ids == 0) | (run_ids == run_ids[-1])
    candidates = np.flatnonzero(in_boundary_run | (np.bincount(run_ids)[run_ids] > 1))
    candidates = candidates[
        np.lexsort((starts[candidates], doc_ids[candidates], run_ids[candidates]))
    ]
    rows = np.repeat(candidates, n_windows[candidates])
    lookbacks = concat_ranges(min_lookbacks[candidates], n_windows[candidates])
    keys = phrasing.window_keys(
        cores, np.column_stack(context_columns), rows, lookbacks
    )
    is_first = _first_occurrence_mask(keys)

    emitted = np.flatnonzero(~is_first | in_boundary_run[rows])
    # The duplicate windows of one phrase overlap, so merge them into a single range.
    is_range_start = is_run_start(rows[emitted], is_first[emitted]) | is_first[emitted]
    rightmost = emitted[is_range_start]
    leftmost = emitted[np.roll(is_range_start, -1)]
    rows = rows[rightmost]
    unresolved = is_first[rightmost].astype(np.uint64)
    sizes = lookbacks[leftmost] - lookbacks[rightmost] + phrasing.length
    ranges = [doc_ids[rows], starts[rows] - lookbacks[leftmost], sizes]
    return RoutedRecords(
        nodes[rows], [*ranges, unresolved, keys[rightmost] * unresolved]
    )


def _first_occurrence_mask(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    is_first = np.zeros(len(keys), bool)
    is_first[np.minimum.reduceat(order, np.flatnonzero(is_run_start(keys[order])))] = (
        True
    )
    return is_first


def _merge_matches(_: int, reports: Records) -> Columns:
    """Merge a node's overlapping match ranges, leaving unresolved ones separate."""
    order = np.lexsort((reports[1], reports[0]))
    doc_ids, starts, sizes, unresolved, keys = (
        column.view(np.int64)[order] for column in reports
    )
    ends = starts + sizes
    is_group_start = (
        is_run_start(doc_ids, unresolved)
        | (unresolved == 1)
        | (starts > np.roll(ends, 1))
    )
    group_starts = np.flatnonzero(is_group_start)
    return {
        "doc_id": doc_ids[group_starts],
        "start": starts[group_starts],
        "end": np.maximum.reduceat(ends, group_starts),
        "open_window": pa.array(keys[group_starts], mask=unresolved[group_starts] == 0),
    }


def _remove_byte_ranges(rows: pa.RecordBatch) -> Columns:
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    deduped_texts = list(texts)
    spans = [np.zeros((2, 0), np.int64)] * len(texts)
    for row in np.flatnonzero(rows["cuts"].is_valid()):
        removal_ranges = (
            field.to_numpy() for field in rows["cuts"][row].values.flatten()
        )
        spans[row] = np.stack(merge_intervals(*removal_ranges))
        deduped_texts[row] = remove_ranges(texts[row], *spans[row])
    span_structs = pa.StructArray.from_arrays(list(np.hstack(spans)), ["start", "end"])
    return {
        "doc_id": rows["doc_id"],
        "n_bytes": list(map(len, texts)),
        "n_removed": [
            len(text) - len(deduped) for text, deduped in zip(texts, deduped_texts)
        ],
        "spans": to_list_array(
            span_structs,
            lengths_to_offsets([doc_spans.shape[1] for doc_spans in spans]),
        ),
        "kept": deduped_texts,
    }
