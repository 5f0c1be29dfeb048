"""Score texts with a hidden Markov language model trained on the corpus itself.

Each state emits an end-of-text symbol, one of the most common words, or a *rare word* symbol. The
specific rare word is independent of the state and distributed according to its smoothed count. The
model therefore covers the full vocabulary, which stays in a DataFrame, while the broadcast part has
a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, explode, expr, lit

from spectadeck.llm.arrays import from_binary_array, to_binary_array, to_list_array
from spectadeck.llm.corpus import select_document_texts, materialize
from spectadeck.llm.markov import HiddenMarkovModel
from spectadeck.llm.tasks import Columns, map_partitions, split_batches
from spectadeck.llm.text import TextBatch
from spectadeck.sources.scratch import ScratchDir

END, RARE, FIRST_WORD = 0, 1, 2
MAX_COMMON_WORDS = (1 << 16) - FIRST_WORD

_BLOCK_BYTES = 1 << 23
_SYMBOL_BYTES = 1 << 24
# Expected counts are split into this many slices, which are summed in parallel.
_NUM_COUNT_SLICES = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the language model.

    Up to `common_words` words that occur at least `min_count` times get their own emission symbol.
    """

    states: int = 8
    rounds: int = 4
    common_words: int = MAX_COMMON_WORDS
    min_count: int = 3
    seed: int = 0


@dataclass(frozen=True)
class _Vocabulary:
    """Hashes of the common `words`, plus the token `counts` and number of word `types` per symbol.

    All out-of-vocabulary words together count as one additional type of the rare symbol.
    """

    words: np.ndarray
    counts: np.ndarray
    types: np.ndarray


def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on all documents that are not `held_out`, and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, and
    - `score`, the model's log10 probability of the text, and its per-token `perplexity`;
    - `base_score`, the log10 probability under a unigram baseline with add-one smoothing.

    A null or empty text has only the end-of-text token. A null `held_out` is treated as false. If all
    documents are held out, scores depend only on the smoothing. Rows with a null id are dropped, rows
    with the same id count as one document, and other columns are ignored.
    """
    if not 0 <= training.common_words <= MAX_COMMON_WORDS:
        raise ValueError(
            f"At most {MAX_COMMON_WORDS} words can have emissions of their own"
        )
    sc = docs.sparkSession.sparkContext
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = select_document_texts(docs, held_out.alias("held_out"))
    with ScratchDir(docs.sparkSession) as scratch:
        partials = map_partitions(
            texts.where("NOT held_out"), _count_words, "word long, count long"
        )
        counts = materialize(
            partials.groupBy("word").agg(F.sum("count").alias("count")), scratch
        )
        vocabulary = _build_vocabulary(
            counts, texts.where("NOT held_out").count(), training
        )
        schema = "doc_id long, held_out boolean, symbols binary, rare_words array<long>"
        vocabulary_bc = sc.broadcast(vocabulary)
        encoded = materialize(
            map_partitions(texts, partial(_encode, vocabulary_bc), schema), scratch
        )
        model = _fit(
            encoded.where("NOT held_out").select("symbols"), vocabulary, training
        )

        schema = """doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long,
            log_counts double, log_symbols double"""
        score_fn = partial(_score_symbols, vocabulary_bc, sc.broadcast(model))
        symbol_scores = map_partitions(encoded.drop("rare_words"), score_fn, schema)
        return materialize(
            _combine_scores(
                symbol_scores, _score_rare_words(encoded, counts), vocabulary
            )
        )


def _hash_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokenized = (
        TextBatch.of(chunk["text"]).lowered().words()
        for chunk in split_batches([batch])
    )
    hashes, counts = zip(*((words.hashes, words.counts) for words in tokenized))
    return np.concatenate(hashes).view(np.int64), np.concatenate(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_batches(batches, _BLOCK_BYTES):
        words, counts = np.unique(_hash_words(batch)[0], return_counts=True)
        yield {"word": words, "count": counts}


def _build_vocabulary(
    counts: DataFrame, n_texts: int, training: TrainingConfig
) -> _Vocabulary:
    frequent = counts.where(col("count") >= training.min_count)
    common = (
        frequent.orderBy(desc("count"), "word").limit(training.common_words).toArrow()
    )
    n_types, n_words = counts.agg(count("*"), expr("coalesce(sum(count), 0)")).first()
    common_counts = common["count"].to_numpy()
    return _Vocabulary(
        common["word"].to_numpy(),
        np.concatenate([[n_texts, n_words - common_counts.sum()], common_counts]),
        np.concatenate(
            [[1, n_types - len(common) + 1], np.ones(len(common), np.int64)]
        ),
    )


def _encode(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    common_words = pa.array(vocabulary.value.words)
    for batch in split_batches(batches, _BLOCK_BYTES):
        words, lengths = _hash_words(batch)
        vocab_indices = (
            pc.index_in(words, common_words).fill_null(RARE - FIRST_WORD).to_numpy()
        )
        rare_positions = np.flatnonzero(vocab_indices < 0)
        offsets = np.append(0, np.cumsum(lengths))
        symbols = np.insert(
            (vocab_indices + FIRST_WORD).astype(np.uint16), offsets[1:], END
        )
        yield {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "symbols": to_binary_array(symbols, offsets + np.arange(len(offsets))),
            "rare_words": to_list_array(
                words[rare_positions], np.searchsorted(rare_positions, offsets)
            ),
        }


def _fit(
    sequences: DataFrame, vocabulary: _Vocabulary, training: TrainingConfig
) -> HiddenMarkovModel:
    """Fit the model with Baum-Welch, summing expected counts across partitions in each iteration."""
    frequencies = vocabulary.counts + vocabulary.types
    model = HiddenMarkovModel.first_guess(frequencies, training.states, training.seed)
    schema = "slice int, counts binary"
    for _ in range(training.rounds):
        model_bc = sequences.sparkSession.sparkContext.broadcast(model)
        partials = map_partitions(
            sequences, partial(_compute_expected_counts, model_bc), schema
        )
        totals = map_partitions(
            partials.repartition("slice"), _sum_count_slices, schema
        ).toArrow()
        model_bc.destroy()
        if not totals.num_rows:
            break
        counts, _ = from_binary_array(totals.sort_by("slice")["counts"], np.float64)
        model = HiddenMarkovModel.from_counts(
            counts.reshape(-1, training.states), vocabulary.types
        )
    return model


def _compute_expected_counts(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sequences = (
        from_binary_array(chunk[0], np.uint16)
        for chunk in _chunk_symbol_batches(batches)
    )
    counts = sum(model.value.expected_counts(*chunk) for chunk in sequences)
    if isinstance(counts, np.ndarray):
        offsets = np.linspace(0, counts.size, _NUM_COUNT_SLICES + 1).astype(np.int64)
        yield {
            "slice": np.arange(_NUM_COUNT_SLICES),
            "counts": to_binary_array(counts.ravel(), offsets),
        }


def _sum_count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, packed_counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = totals.get(slice_id, 0) + np.frombuffer(
                packed_counts.as_py()
            )
    yield {
        "slice": list(totals),
        "counts": [total.tobytes() for total in totals.values()],
    }


def _chunk_symbol_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return split_batches(batches, _SYMBOL_BYTES, "symbols")


def _score_symbols(
    vocabulary: Broadcast, model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    is_rare = np.arange(len(vocabulary.value.counts)) == RARE
    counts = np.where(is_rare, 0, vocabulary.value.counts)
    for chunk in _chunk_symbol_batches(batches):
        symbols, offsets = from_binary_array(chunk["symbols"], np.uint16)
        yield {
            "doc_id": chunk["doc_id"],
            "held_out": chunk["held_out"],
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(
                (counts > 0)[symbols], offsets[:-1], dtype=np.int64
            ),
            "n_rare": np.add.reduceat(symbols == RARE, offsets[:-1], dtype=np.int64),
            "log_counts": np.add.reduceat(np.log10(counts + 1)[symbols], offsets[:-1]),
            "log_symbols": model.value.log10_likelihoods(symbols, offsets),
        }


def _score_rare_words(encoded: DataFrame, counts: DataFrame) -> DataFrame:
    """Look up rare word counts with a join. Common words are excluded, which avoids hot join keys."""
    occurrences = encoded.select("doc_id", explode("rare_words").alias("word"))
    known = occurrences.join(counts, "word").groupBy("doc_id")
    return known.agg(
        count("*").alias("rare_known"), expr("sum(log10(count + 1)) AS rare_logs")
    )


def _combine_scores(
    symbol_scores: DataFrame, rare_scores: DataFrame, vocabulary: _Vocabulary
) -> DataFrame:
    train_tokens = int(vocabulary.counts.sum())
    # With no training data, the end-of-text symbol does not count as an observed type.
    smoothed_tokens = train_tokens + int(vocabulary.types.sum()) - (train_tokens == 0)
    smoothed_rare = int(vocabulary.counts[RARE] + vocabulary.types[RARE])
    joined = symbol_scores.join(rare_scores, "doc_id", "left").fillna(
        0, ["rare_known", "rare_logs"]
    )
    scored = joined.selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known + rare_known AS n_known",
        f"{train_tokens}L AS train_tokens",
        f"log_counts + rare_logs - n_tokens * log10({smoothed_tokens}) AS base_score",
        f"log_symbols + rare_logs - n_rare * log10({smoothed_rare}) AS score",
    )
    return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
