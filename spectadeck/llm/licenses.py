"""License detection with ordered regex rules, evaluated only near their keywords."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spectadeck.llm.license_rules import RULES, LicenseRule
from spectadeck.llm.tasks import Columns, map_partitions, split_batches
from spectadeck.llm.text import ALPHANUMERIC, Spans, TextBatch

# No rule may match more words than this.
MAX_RULE_WORDS = 48

_PREFILTER_SIZE = 1 << 16
_RESULT_SCHEMA = """doc_id long, n_words long, detections array<struct<label: string, rule: int,
    first_word: long, end_word: long, confidence: double, suppressed: boolean>>"""


class Detection(NamedTuple):
    label: str
    rule: int
    first_word: int
    end_word: int
    confidence: float
    suppressed: bool = False


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect license notices in each document, in one pass and without a shuffle.

    Returns `doc_id`, `n_words` (alphanumeric word count) and
    - `detections`, in text order: `label`, `rule` (index into `rules`), `first_word`, `end_word`,
      `confidence` and `suppressed`. A detection is suppressed if it is contained in another with
      equal or higher confidence; for identical spans, the earlier rule wins a tie;
    - `licenses`, the sorted distinct labels of the unsuppressed detections;
    - `score`, the highest confidence, or 0 if there are no detections.

    Each row is scanned independently, even if its id is null or duplicated. A null or empty text
    has no words and no detections. Other columns are ignored.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return map(_LicenseScanner(rules).scan, split_batches(batches))

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return map_partitions(
        texts.toDF("doc_id", "text"), scan_partition, _RESULT_SCHEMA
    ).selectExpr(
        "*",
        "array_sort(array_distinct(filter(detections, d -> NOT d.suppressed).label)) AS licenses",
        "coalesce(array_max(detections.confidence), 0) AS score",
    )


def suppress_contained(detections: list[Detection]) -> list[Detection]:
    """Sort detections by position and flag any contained in one of equal or higher confidence."""
    max_end_by_confidence: dict[float, int] = {}
    resolved = []
    ordered = sorted(
        detections, key=lambda d: (d.first_word, -d.end_word, -d.confidence, d.rule)
    )
    for detection in ordered:
        is_contained = any(
            confidence >= detection.confidence and end_word >= detection.end_word
            for confidence, end_word in max_end_by_confidence.items()
        )
        if not is_contained:
            max_end_by_confidence[detection.confidence] = detection.end_word
        resolved.append(detection._replace(suppressed=is_contained))
    return resolved


class _LicenseScanner:
    def __init__(self, rules: Sequence[LicenseRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(f" (?:{rule.pattern})(?= )") for rule in rules]
        keywords = TextBatch.of(
            pa.array([" ".join(rule.keywords) for rule in rules])
        ).words()
        self._rules_by_keyword = defaultdict(list)
        for keyword, rule_idx in zip(
            keywords.hashes.tolist(), keywords.owners.tolist()
        ):
            self._rules_by_keyword[keyword].append(rule_idx)
        self._keywords = keywords.hashes
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[keywords.hashes.astype(np.uint16)] = True

    def scan(self, rows: pa.RecordBatch) -> Columns:
        words = TextBatch.of(rows["text"]).lowered().words(ALPHANUMERIC)
        hits = np.flatnonzero(self._sieve[words.hashes.astype(np.uint16)])
        hits = hits[np.isin(words.hashes[hits], self._keywords)]
        hit_rows = np.searchsorted(words.bounds, hits, "right") - 1
        is_cluster_boundary = (np.diff(hits) > 2 * MAX_RULE_WORDS) | (
            np.diff(hit_rows) > 0
        )
        splits = np.flatnonzero(is_cluster_boundary) + 1
        detections = [[] for _ in range(rows.num_rows)]
        for cluster, cluster_rows in zip(
            np.split(hits, splits), np.split(hit_rows, splits)
        ):
            for row in cluster_rows[:1]:
                detections[row] += self._match_around(cluster, words, row)
        resolved = [matches and suppress_contained(matches) for matches in detections]
        return {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "detections": resolved,
        }

    def _match_around(
        self, hits: np.ndarray, words: Spans, row: int
    ) -> Iterator[Detection]:
        """Match the rules triggered by a cluster of keyword hits against the surrounding words."""
        first = max(hits[0] - MAX_RULE_WORDS, words.bounds[row])
        end = min(hits[-1] + MAX_RULE_WORDS, words.bounds[row + 1])
        ranges = zip(words.starts[first:end].tolist(), words.ends[first:end].tolist())
        passage_bytes = b" ".join(
            [b"", *(words.content[start:stop] for start, stop in ranges), b""]
        )
        passage = passage_bytes.decode(errors="replace")
        keywords = words.hashes[hits].tolist()
        for rule_idx in {
            idx for keyword in keywords for idx in self._rules_by_keyword[keyword]
        }:
            rule = self._rules[rule_idx]
            word_idx = int(first - words.bounds[row])
            char_offset = 0
            for match in self._patterns[rule_idx].finditer(passage):
                word_idx += passage.count(" ", char_offset, match.start())
                char_offset = match.start()
                end_word = word_idx + match[0].count(" ")
                yield Detection(
                    rule.label, rule_idx, word_idx, end_word, rule.confidence
                )
