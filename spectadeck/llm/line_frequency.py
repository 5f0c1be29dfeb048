"""Quality rules: remove per-host boilerplate lines and flag documents with too little text left."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count_distinct,
    inline,
    xxhash64,
)

from spectadeck.llm.arrays import (
    GOLDEN_GAMMA,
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
from spectadeck.llm.tasks import Columns, map_texts
from spectadeck.llm.text import ALPHANUMERIC, Spans, TextBatch, build_byte_class_table
from spectadeck.operators.joins import join_null_safe
from spectadeck.sources.scratch import ScratchDir

REPEAT_WINDOW_WORDS = 8
# Broadcast up to this many boilerplate lines (8 MB of hashes) to avoid shuffling the text. Above
# this threshold, fall back to joining them to their documents, which gives the same result.
MAX_BROADCAST_LINES = 1_000_000

_SYMBOLS = build_byte_class_table(rb"[#*$%&|<>]")
# Exclude UTF-8 continuation bytes so that each code point counts once.
_WORD_CHARACTERS = build_byte_class_table(rb"[^\x20\x09-\x0D\x80-\xBF]")
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")

_METRICS_SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, n_removed_lines long, n_kept_words long, text string"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it appears in more than `max_line_documents` of a host's documents and in
    more than `max_line_share` of them. A line with at least `long_line_words` words is also
    removed, regardless of share, if it appears in more than `max_long_line_documents` documents.
    Shorter lines are exempt from that rule because they recur by chance on a large host.

    A document must have at least `min_words` words before and after removal, retain at least
    `min_kept_percent` of its words, and have at most `max_repeat_percent` in repeated n-grams.
    """

    max_line_documents: int = 3
    max_line_share: float = 0.01
    min_words: int = 20
    min_kept_percent: int = 50
    max_repeat_percent: int = 30
    long_line_words: int = 3
    max_long_line_documents: int = 10


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove each host's boilerplate lines and evaluate every document against `rules`.

    Lines are compared by their alphanumeric words, after lowercasing ASCII letters and normalizing
    digits to 0; a line without such words is never removed. Exact duplicate documents count once.
    Otherwise, every copy of a heavily duplicated page would be dropped, when deduplication should
    keep one.

    Returns one row per document, with
    - metrics of the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (duplicates
      of an earlier line) and `n_repeat_words` (words in an 8-gram that repeats within the text);
    - `n_removed_lines`, and the `n_kept_words` and `text` after removal;
    - `base_failed` (original text is too short or repetitive), `depleted` (too few words remain
      after removal), and `kept` if neither applies.

    Null hosts are grouped as one host. A null or empty text has no words and fails. Rows with a
    null id are dropped, rows that share an id are one document, and other columns are ignored.
    """
    texts = select_document_texts(docs, xxhash64(host).alias("host"))
    with ScratchDir(docs.sparkSession) as scratch:
        annotated_texts, get_boilerplate = _find_boilerplate(texts, rules, scratch)
    n_words = col("n_words")
    n_kept = col("n_kept_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    too_few_kept = (n_kept < rules.min_words) | (
        100 * n_kept < rules.min_kept_percent * n_words
    )
    return (
        map_texts(
            annotated_texts,
            partial(_measure_and_clean, get_boilerplate),
            _METRICS_SCHEMA,
        )
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .withColumn("depleted", (n_kept < n_words) & too_few_kept)
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def _find_boilerplate(
    texts: DataFrame, rules: QualityRules, scratch: ScratchDir
) -> tuple[DataFrame, Callable[[pa.RecordBatch], np.ndarray]]:
    """Find boilerplate lines, and return the texts along with a lookup function.

    Given a batch of those texts, the function returns sorted hashes that include its boilerplate.
    """
    schema = "doc_id long, host long, content long, line array<long>, words array<int>"
    hashed = map_texts(
        texts.withColumn("content", xxhash64("text")), _extract_line_hashes, schema
    )
    hashed = materialize(hashed, scratch)
    host_counts = hashed.groupBy("host").agg(
        count_distinct("content").alias("host_documents")
    )
    lines = hashed.select(
        "doc_id", "host", "content", inline(arrays_zip("line", "words"))
    )
    keys = ["host", "line", "words"]
    doc_count = count_distinct("content").alias("documents")

    def filter_frequent(line_counts: DataFrame) -> DataFrame:
        count = col("documents")
        is_long = col("words") >= rules.long_line_words
        exceeds_cap = is_long & (count > rules.max_long_line_documents)
        repeated = line_counts.where(exceeds_cap | (count > rules.max_line_documents))
        repeated = join_null_safe(repeated, host_counts, ["host"])
        return repeated.where(
            exceeds_cap | (count > rules.max_line_share * col("host_documents"))
        )

    frequent_lines = materialize(
        filter_frequent(lines.groupBy(*keys).agg(doc_count)), scratch
    )
    if frequent_lines.count() <= MAX_BROADCAST_LINES:
        hashes = np.sort(frequent_lines.select("line").toArrow()["line"].to_numpy())
        broadcast_hashes = texts.sparkSession.sparkContext.broadcast(hashes)
        return texts, lambda _: broadcast_hashes.value
    matches = with_group_aggregates(lines, keys, [doc_count], filter_frequent)
    per_doc = materialize(
        matches.groupBy("doc_id").agg(collect_set("line").alias("boilerplate"))
    )
    return join_by_doc_id(texts, per_doc, "left"), lambda rows: np.sort(
        rows["boilerplate"].flatten()
    )


def _hash_lines(
    raw_batch: TextBatch, hosts: pa.Array
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return candidate boilerplate lines, their hashes (of host and words) and word counts."""
    batch = TextBatch(
        raw_batch.content.lower().translate(_DIGITS_AS_ZERO), raw_batch.bounds
    )
    words = batch.words(ALPHANUMERIC)
    lines = _filter_lines_with_words(batch, words)
    first_words, end_words = np.searchsorted(words.starts, [lines.starts, lines.ends])
    hashes = words.run_hashes(first_words, end_words)
    return (
        lines,
        hashes.view(np.int64) ^ hosts.to_numpy()[lines.owners],
        end_words - first_words,
    )


def _extract_line_hashes(rows: pa.RecordBatch) -> Columns:
    lines, hashes, n_words = _hash_lines(TextBatch.of(rows["text"]), rows["host"])
    return {
        **{name: rows[name] for name in ("doc_id", "host", "content")},
        "line": to_list_array(hashes, lines.bounds),
        "words": to_list_array(n_words, lines.bounds),
    }


def _measure_and_clean(
    boilerplate: Callable[[pa.RecordBatch], np.ndarray], rows: pa.RecordBatch
) -> Columns:
    batch = TextBatch.of(rows["text"])
    words = batch.words()
    lines, hashes, _ = _hash_lines(batch, rows["host"])
    blocklist = boilerplate(rows)
    is_removed = np.searchsorted(blocklist, hashes) < np.searchsorted(
        blocklist, hashes, "right"
    )
    removed = batch.spans(lines.starts[is_removed], lines.ends[is_removed])
    texts = rows["text"].cast(pa.large_binary()).to_pylist()
    n_kept_words = words.counts
    for row in np.flatnonzero(removed.counts):
        starts = (
            removed.starts[removed.bounds[row] : removed.bounds[row + 1]]
            - batch.bounds[row]
        )
        texts[row], n_removed_words = _remove_lines(texts[row], set(starts.tolist()))
        n_kept_words[row] -= n_removed_words
    return {
        "doc_id": rows["doc_id"],
        "n_words": words.counts,
        "word_chars": batch.count(_WORD_CHARACTERS),
        "n_symbols": batch.count(_SYMBOLS),
        "n_dup_lines": _count_duplicates(_filter_lines_with_words(batch, words)),
        "n_repeat_words": _count_words_in_repeats(words),
        "n_removed_lines": removed.counts,
        "n_kept_words": n_kept_words,
        "text": pa.array(texts, pa.binary()).view(pa.string()),
    }


def _filter_lines_with_words(batch: TextBatch, words: Spans) -> Spans:
    lines = batch.lines()
    first_words, end_words = np.searchsorted(words.starts, [lines.starts, lines.ends])
    has_words = end_words > first_words
    return batch.spans(lines.starts[has_words], lines.ends[has_words])


def _remove_lines(text: bytes, line_offsets: set[int]) -> tuple[bytes, int]:
    kept_lines, n_removed_words, offset = [], 0, 0
    for line in text.split(b"\n"):
        if offset in line_offsets:
            n_removed_words += len(line.split())
        else:
            kept_lines.append(line)
        offset += len(line) + 1
    return b"\n".join(kept_lines), n_removed_words


def _count_duplicates(lines: Spans) -> np.ndarray:
    _, first_idx = np.unique(
        _scope_hashes_to_document(lines.hashes, lines.owners), return_index=True
    )
    return lines.counts - np.bincount(
        lines.owners[first_idx], minlength=len(lines.counts)
    )


def _count_words_in_repeats(words: Spans) -> np.ndarray:
    window_starts, hashes = words.windows(range(REPEAT_WINDOW_WORDS))
    keys = _scope_hashes_to_document(hashes, words.owners[window_starts])
    order = np.argsort(keys)
    is_first = is_run_start(keys[order])
    repeat_starts = window_starts[order[~(is_first & np.roll(is_first, -1))]]
    starts, ends = merge_intervals(repeat_starts, repeat_starts + REPEAT_WINDOW_WORDS)
    covered_words = concat_ranges(starts, ends - starts)
    return np.bincount(words.owners[covered_words], minlength=len(words.counts))


def _scope_hashes_to_document(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Salt hashes with the document index so that equal content matches only within a document."""
    return hashes + owners.view(np.uint64) * GOLDEN_GAMMA
