"""Brute-force reference implementations of the operators, for texts keyed by document id."""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from spectadeck.llm.sentence_dedup import SpanRule
from tests.llm.corpora import lower, words


def compute_quality_metrics(text: str) -> dict:
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def jaccard_groups(texts, shingle_size: int, threshold_pct: int) -> dict[int, dict]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(lower(text))
        starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
        shingles[doc_id] = {tuple(tokens[i : i + shingle_size]) for i in starts}
    degree, component = dict.fromkeys(texts, 0), {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            degree[a], degree[b] = degree[a] + 1, degree[b] + 1
            min_root, max_root = sorted((component[a], component[b]))
            component = {
                doc: min_root if root == max_root else root
                for doc, root in component.items()
            }
    return {
        doc: {
            "n_shingles": len(shingles[doc]),
            "component_id": component[doc],
            "n_links": degree[doc],
        }
        for doc in texts
    }


def remove_duplicate_bytes(texts, length: int):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - length + 1):
            removed_mask[start : start + length] |= (
                content[start : start + length] in seen
            )
            seen.add(content[start : start + length])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(content)), removed_mask.item)
            if is_removed
        ]
        yield doc_id, {
            "n_bytes": len(content),
            "n_removed": removed_mask.sum(),
            "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": np.frombuffer(content, np.uint8)[~removed_mask].tobytes(),
        }


def _split_sentences(text: str) -> list[str]:
    sentences = [[]]
    for word, whitespace in re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        sentences[-1].append((word, whitespace))
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append([])
    return [clause for sentence in sentences for clause in _split_clauses(sentence)]


def _split_clauses(sentence: list[tuple[str, str]]) -> list[str]:
    lengths, boundaries = [len(word.encode()) for word, _ in sentence], {
        0,
        len(sentence),
    }
    if len(sentence) > 50:
        boundaries |= {
            max(range(i, i + 8), key=lengths.__getitem__)
            for i in range(len(sentence) - 7)
        }
    return [
        "".join(map("".join, sentence[start:end]))
        for start, end in pairwise(sorted(boundaries))
    ]


def without_repeated_spans(texts, rule: SpanRule):
    seen_spans, seen_passages = set(), set()
    for doc_id, text in sorted(texts.items()):
        sentences, removed_sentence_ids = _split_sentences(text or ""), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(words(lower("".join(sentences[start:end]))))
                required_words = (
                    rule.min_words
                    if end - start >= rule.sentences
                    else rule.enough_words
                )
                if len(span) >= required_words:
                    removed_sentence_ids.update(
                        range(start, end) if span in seen_spans else ()
                    )
                    seen_spans.add(span)
                    break
        tokens = words(lower(text))
        token_sentence_ids = [
            sentence_id
            for sentence_id, sentence in enumerate(sentences)
            for _ in words(sentence)
        ]
        retained_positions = {
            i
            for i, sentence_id in enumerate(token_sentence_ids)
            if sentence_id not in removed_sentence_ids
        }
        for i in range(len(tokens) - rule.passage_words + 1):
            passage = tuple(tokens[i : i + rule.passage_words])
            retained_positions.difference_update(
                range(i, i + len(passage)) if passage in seen_passages else ()
            )
            seen_passages.add(passage)
        words_with_whitespace = re.findall(
            r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text or ""
        )
        deduped_text = "".join(
            words_with_whitespace[i] for i in sorted(retained_positions)
        )
        yield doc_id, {
            "n_sentences": len(sentences),
            "n_removed_sentences": len(sentences)
            - len({token_sentence_ids[i] for i in retained_positions}),
            "n_removed_words": len(words(text)) - len(words(deduped_text)),
            "text": re.match(r"[\x20\x09-\x0D]*", text or "")[0] + deduped_text,
        }


def compute_unigram_scores(texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*words(lower(text)), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token for doc in texts if not is_held_out(doc) for token in tokens_by_doc[doc]
    )
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        probabilities = (
            (counts[token] + 1) / (total + len(counts) + 1) for token in tokens
        )
        yield doc_id, {
            "held_out": is_held_out(doc_id),
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": pytest.approx(sum(map(math.log10, probabilities))),
        }
