"""Substring deduplication using sliding spans of sentences, based on C4 (Raffel et al., 2020).

Spans catch most duplicate text, but a duplicate passage may start and end mid-sentence and contain
no complete span. A second pass therefore searches the remaining text for duplicate word windows.
Each window selects a content-defined *anchor*, and only windows that share an anchor are compared.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, flatten, struct
from xxhash import xxh3_128_digest

from spectadeck.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    is_run_start,
    rolling_reduce,
    find_true_runs,
)
from spectadeck.llm.corpus import (
    select_document_texts,
    join_by_doc_id,
    materialize,
    with_group_aggregates,
)
from spectadeck.llm.tasks import Columns, map_texts
from spectadeck.llm.text import Spans, TextBatch, build_byte_class_table, remove_ranges
from spectadeck.sources.scratch import ScratchDir

# A sentence with more words than this is treated as run-on text and split into clauses.
RUN_ON_WORDS = 50
CLAUSE_WORDS = 8

_IS_TERMINATOR = np.frombuffer(build_byte_class_table(rb"[.!?]"), bool)
_IS_CLOSING_PUNCTUATION = np.frombuffer(build_byte_class_table(rb"""["')\]]"""), bool)

_SPANS_SCHEMA = "doc_id long, high long, low int, first int, size int, again boolean"
_ANCHORS_SCHEMA = (
    "doc_id long, anchor long, first int, size int, uncut boolean, twice boolean"
)
_RESULT_SCHEMA = """doc_id long, n_sentences long, n_removed_sentences long, n_removed_words long,
    text string"""


@dataclass(frozen=True)
class SpanRule:
    """Span length settings. A span starts at every sentence and covers `sentences` sentences.

    It is extended until it has `min_words`, because a few short sentences can recur by chance. It
    ends early once it has `enough_words`, so that one or two long sentences are also detected.

    A duplicate of at least `passage_words` is removed in full, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 51


def remove_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Deduplicate spans and long passages, keeping the first by `doc_id` and then by position.

    A sentence ends at a line feed, or with a word that ends in `.`, `!` or `?` and an optional quote
    or bracket. Spans are compared word by word, ignoring ASCII case, against the original input and
    not the deduplicated text. A word is removed with its trailing whitespace; all else is preserved.

    Transcripts and lists may lack punctuation. In a sentence of over 50 words, the longest of any
    eight consecutive words (the first on ties) therefore starts a new sentence, so duplicates are
    split the same way at any position. A sentence that a passage only partly covers keeps its other
    words and is not counted as removed.

    Returns each document's `doc_id`, `n_sentences`, `n_removed_sentences`, `n_removed_words` and
    remaining `text`, which may be empty. A null text is treated as empty. Rows with a null id are
    dropped, rows that share an id are treated as one document, and other columns are ignored.
    """
    texts = select_document_texts(docs)
    with ScratchDir(docs.sparkSession) as scratch:
        span_ranges = _find_duplicate_ranges(
            map_texts(texts, partial(_hash_spans, rule), _SPANS_SCHEMA), scratch
        )
        candidates = join_by_doc_id(
            texts, _find_candidate_windows(texts, span_ranges, rule, scratch)
        )
        windows = map_texts(candidates, partial(_hash_windows, rule), _SPANS_SCHEMA)
        ranges_by_doc = span_ranges.union(
            _find_duplicate_ranges(windows, scratch)
        ).groupBy("doc_id")
        removal_ranges = materialize(
            ranges_by_doc.agg(flatten(collect_list("ranges")).alias("ranges"))
        )
    return map_texts(
        join_by_doc_id(texts, removal_ranges, "left"), _remove_words, _RESULT_SCHEMA
    )


def _find_duplicate_ranges(hashed_runs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return, per document, the `ranges` of the hashed word runs that also occur earlier."""
    with ScratchDir(hashed_runs.sparkSession) as temp_dir:
        repeated = with_group_aggregates(
            materialize(hashed_runs, temp_dir),
            ["high", "low"],
            [F.min("doc_id").alias("first_doc_id"), count("*").alias("occurrences")],
            lambda groups: groups.where("occurrences > 1"),
        )
        return materialize(
            _collect_ranges_by_document(
                repeated.where("again OR doc_id > first_doc_id")
            ),
            scratch,
        )


def _find_candidate_windows(
    texts: DataFrame, removal_ranges: DataFrame, rule: SpanRule, scratch: ScratchDir
) -> DataFrame:
    """Return, per document, the `ranges` of word positions at which candidate windows start.

    Equal windows have equal anchors, so the candidates include every duplicate that
    `removal_ranges` does not already cover, and all the windows equal to it.
    """
    anchors = map_texts(
        join_by_doc_id(texts, removal_ranges, "left"),
        partial(_select_anchors, rule),
        _ANCHORS_SCHEMA,
    )
    with ScratchDir(texts.sparkSession) as temp_dir:
        shared_anchors = with_group_aggregates(
            materialize(anchors, temp_dir),
            ["anchor"],
            [
                F.min("doc_id").alias("first_doc_id"),
                expr("max(if(uncut, doc_id, NULL)) AS last_uncut_doc_id"),
                expr("bool_or(uncut AND twice) AS within_text"),
            ],
            lambda groups: groups.where(
                "within_text OR last_uncut_doc_id > first_doc_id"
            ),
        )
        return materialize(_collect_ranges_by_document(shared_anchors), scratch)


def _collect_ranges_by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(
        collect_list(struct("first", "size")).alias("ranges")
    )


def _find_sentence_bounds(
    batch: TextBatch, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as word indices, and document boundaries as sentence indices."""
    content = np.frombuffer(batch.content, np.uint8)
    last_byte = content[words.ends - 1]
    prev_byte = content[words.ends - 2]
    is_boundary = np.append(
        True,
        _IS_TERMINATOR[last_byte]
        | (_IS_CLOSING_PUNCTUATION[last_byte] & _IS_TERMINATOR[prev_byte]),
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(content == ord("\n")))] = (
        True
    )
    is_boundary[_find_clause_starts(words, np.flatnonzero(is_boundary))] = True
    sentence_bounds = np.flatnonzero(is_boundary)
    return sentence_bounds, np.searchsorted(sentence_bounds, words.bounds)


def _find_clause_starts(words: Spans, sentence_bounds: np.ndarray) -> np.ndarray:
    """Return the word indices that split run-on sentences. Each depends only on nearby words."""
    word_counts = np.diff(sentence_bounds)
    run_on = np.flatnonzero(word_counts > RUN_ON_WORDS)
    window_starts = concat_ranges(
        sentence_bounds[run_on], word_counts[run_on] - CLAUSE_WORDS + 1
    )
    lengths = (words.ends - words.starts)[
        window_starts[:, None] + np.arange(CLAUSE_WORDS)
    ]
    return window_starts + lengths.argmax(axis=1)


def _hash_spans(rule: SpanRule, rows: pa.RecordBatch) -> Columns:
    batch = TextBatch.of(rows["text"]).lowered()
    words = batch.words()
    sentence_bounds, doc_bounds = _find_sentence_bounds(batch, words)
    starts = sentence_bounds[:-1]
    sentence_indices = np.arange(len(starts))
    ends = np.minimum(
        np.maximum(
            sentence_indices + rule.sentences,
            np.searchsorted(sentence_bounds, starts + rule.min_words),
        ),
        np.searchsorted(sentence_bounds, starts + rule.enough_words),
    )
    in_bounds = ends <= doc_bounds[words.owners[starts] + 1]
    return _hash_runs(rows, words, starts[in_bounds], sentence_bounds[ends[in_bounds]])


def _hash_windows(rule: SpanRule, rows: pa.RecordBatch) -> Columns:
    words = TextBatch.of(rows["text"]).lowered().words()
    starts = np.flatnonzero(_build_range_mask(rows, words))
    return _hash_runs(rows, words, starts, starts + rule.passage_words)


def _hash_runs(
    rows: pa.RecordBatch, words: Spans, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    hashes = memoryview(words.hashes)
    doc_indices = words.owners[starts]
    runs = zip(starts.tolist(), ends.tolist())
    digests = b"".join([xxh3_128_digest(hashes[start:end]) for start, end in runs])
    high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    is_duplicate_in_doc = np.ones(len(starts), bool)
    is_duplicate_in_doc[
        np.unique(high + doc_indices.view(np.uint64) * GOLDEN_GAMMA, return_index=True)[
            1
        ]
    ] = False
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "high": high.astype(np.int64),
        "low": low.astype(np.int32),
        "first": starts - words.bounds[doc_indices],
        "size": ends - starts,
        "again": is_duplicate_in_doc,
    }


def _select_anchors(rule: SpanRule, rows: pa.RecordBatch) -> Columns:
    """Return one row per run of consecutive windows with the same anchor (minimum shingle hash).

    `uncut` is true if any word in those windows is outside `ranges`, and `twice` is true if the
    anchor's shingle occurs more than once in the document.
    """
    words = TextBatch.of(rows["text"]).lowered().words()
    shingles_per_window = rule.passage_words // 3 + 1
    positions, hashes = words.windows(
        range(rule.passage_words - shingles_per_window + 1)
    )
    doc_indices = words.owners[positions]
    min_hashes = rolling_reduce(np.minimum, hashes, shingles_per_window)
    valid_windows = np.flatnonzero(
        doc_indices[: len(min_hashes)] == doc_indices[shingles_per_window - 1 :]
    )
    run_starts = np.flatnonzero(
        is_run_start(doc_indices[valid_windows], min_hashes[valid_windows])
    )
    sizes = np.diff(run_starts, append=len(valid_windows))
    first_windows = valid_windows[run_starts]

    shingle_keys = np.sort(hashes + doc_indices.view(np.uint64) * GOLDEN_GAMMA)
    repeated_keys = shingle_keys[~is_run_start(shingle_keys)]
    starts = positions[first_windows]
    anchors = min_hashes[first_windows]
    doc_indices = doc_indices[first_windows]
    retained_cumsum = lengths_to_offsets(~_build_range_mask(rows, words))
    return {
        "doc_id": rows["doc_id"].take(doc_indices),
        "anchor": anchors.view(np.int64),
        "first": starts - words.bounds[doc_indices],
        "size": sizes,
        "uncut": retained_cumsum[starts + sizes - 1 + rule.passage_words]
        > retained_cumsum[starts],
        "twice": np.isin(
            anchors + doc_indices.view(np.uint64) * GOLDEN_GAMMA, repeated_keys
        ),
    }


def _build_range_mask(rows: pa.RecordBatch, words: Spans) -> np.ndarray:
    """Return a boolean mask of the words covered by their document's `ranges`."""
    counts = rows["ranges"].value_lengths().fill_null(0).to_numpy()
    offsets, sizes = (field.to_numpy() for field in rows["ranges"].flatten().flatten())
    starts = np.repeat(words.bounds[:-1], counts) + offsets
    n_bins = len(words.starts) + 1
    deltas = np.bincount(starts, minlength=n_bins) - np.bincount(
        starts + sizes, minlength=n_bins
    )
    return np.cumsum(deltas[:-1]) > 0


def _remove_words(rows: pa.RecordBatch) -> Columns:
    batch = TextBatch.of(rows["text"])
    words = batch.words()
    sentence_bounds, doc_bounds = _find_sentence_bounds(batch, words)
    is_word_removed = _build_range_mask(rows, words)
    removed_cumsum = lengths_to_offsets(is_word_removed)
    is_sentence_removed = np.diff(removed_cumsum[sentence_bounds]) == np.diff(
        sentence_bounds
    )
    n_removed_words = np.diff(removed_cumsum[words.bounds])
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    for row in np.flatnonzero(n_removed_words):
        doc_slice = slice(words.bounds[row], words.bounds[row + 1])
        offsets = np.append(
            words.starts[doc_slice] - batch.bounds[row], len(texts[row])
        )
        starts, ends = find_true_runs(is_word_removed[doc_slice])
        texts[row] = remove_ranges(texts[row], offsets[starts], offsets[ends])
    return {
        "doc_id": rows["doc_id"],
        "n_sentences": np.diff(doc_bounds),
        "n_removed_sentences": np.diff(
            lengths_to_offsets(is_sentence_removed)[doc_bounds]
        ),
        "n_removed_words": n_removed_words,
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }
