"""A discrete hidden Markov model, using the scaled forward-backward algorithm of Rabiner (1989).

Sequences are batched, so each time step is one small matrix product over all active sequences.
Long sequences are first split into segments, whose boundary probabilities are computed exactly
from their transfer matrices. This bounds the steps and memory per batch for any sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from spectadeck.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_parent_indices,
)

SEGMENT_SYMBOLS = 2048
# Number of symbols whose forward probabilities are held in memory at once.
SYMBOLS_PER_SWEEP = 1 << 19

_SELF_TRANSITION_WEIGHT = 0.95
_JITTER = 0.3


class _TimeMajorBatch(NamedTuple):
    """The `symbols` of a batch of `segments`, ordered by time step.

    `steps` holds the offsets of the time steps, and `lanes` each symbol's index into `segments`.
    """

    segments: np.ndarray
    symbols: np.ndarray
    steps: list[int]
    lanes: np.ndarray


@dataclass(frozen=True)
class _Segments:
    """Consecutive segments of sequences. A segment with a successor (`goes_on`) is full length."""

    symbols: np.ndarray
    bounds: np.ndarray
    sequences: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> _Segments:
        counts = -(-np.diff(offsets) // SEGMENT_SYMBOLS)
        sequences = offsets_to_parent_indices(lengths_to_offsets(counts))
        positions = concat_ranges(0 * counts, counts)
        starts = offsets[sequences] + positions * SEGMENT_SYMBOLS
        return cls(symbols, np.append(starts, offsets[-1]), sequences, positions == 0)

    @property
    def goes_on(self) -> np.ndarray:
        return ~np.roll(self.opens, -1)

    def sweeps(self, mask: np.ndarray | None = None) -> Iterator[_TimeMajorBatch]:
        """Yield size-bounded batches: non-final segments, then the rest by descending length."""
        lengths = np.diff(self.bounds)
        order = np.argsort(-lengths - self.goes_on, kind="stable")
        order = order if mask is None else order[mask[order]]
        batch_ids = lengths_to_offsets(lengths[order])[:-1] // SYMBOLS_PER_SWEEP
        for batch_id in np.unique(batch_ids):
            segments = order[batch_ids == batch_id]
            time_steps = np.arange(lengths[segments[0]])
            n_active = np.searchsorted(-lengths[segments], -time_steps)
            lanes = concat_ranges(0 * n_active, n_active)
            symbols = self.symbols[
                self.bounds[segments][lanes] + np.repeat(time_steps, n_active)
            ]
            yield _TimeMajorBatch(
                segments,
                symbols.astype(np.intp),
                lengths_to_offsets(n_active).tolist(),
                lanes,
            )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM: `initial[state]`, `transitions[state, next state]` and `emissions[symbol, state]`."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def first_guess(
        cls, frequencies: np.ndarray, states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialize a model with sticky states and randomly perturbed `frequencies` as emissions.

        High self-transition probabilities let the states specialize in languages and topics within
        a few training iterations.
        """
        jitter = np.random.default_rng(seed).lognormal(
            0, _JITTER, (len(frequencies), states)
        )
        emissions = frequencies[:, None] * jitter
        transitions = (
            _SELF_TRANSITION_WEIGHT * np.eye(states)
            + (1 - _SELF_TRANSITION_WEIGHT) / states
        )
        return cls(
            np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray, prior: np.ndarray) -> HiddenMarkovModel:
        """Estimate a model from `expected_counts`, smoothed so no sequence has zero probability.

        Each symbol gets `prior` pseudocounts, distributed across states in proportion to occupancy.
        """
        states = counts.shape[1]
        state_probs = counts[: states + 1] + 1 / states
        state_probs /= state_probs.sum(axis=1, keepdims=True)
        emission_counts = counts[states + 1 :]
        occupancy = emission_counts.sum(axis=0) + 1
        emission_counts = emission_counts + np.outer(prior, occupancy / occupancy.sum())
        return cls(
            state_probs[0],
            state_probs[1:],
            emission_counts / emission_counts.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        segments = _Segments.of(symbols, offsets)
        priors, _ = self._links(segments)
        result = np.zeros(len(offsets) - 1)
        for batch in segments.sweeps():
            _, scales = self._forward(batch, priors[batch.segments])
            log_likelihoods = np.bincount(batch.lanes, np.log10(scales[:, 0]))
            np.add.at(result, segments.sequences[batch.segments], log_likelihoods)
        return result

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute Baum-Welch expected counts, with one column per state.

        The first row holds initial counts, followed by the transition rows and one row per symbol.
        """
        states = len(self.initial)
        segments = _Segments.of(symbols, offsets)
        priors, suffix_probs = self._links(segments)
        counts = np.zeros((1 + states + len(self.emissions), states))
        for batch in segments.sweeps():
            non_final = batch.segments[segments.goes_on[batch.segments]]
            posteriors, transition_counts = self._smooth(
                batch, priors[batch.segments], suffix_probs[non_final]
            )
            counts[0] += segments.opens[batch.segments] @ posteriors[: batch.steps[1]]
            counts[1 : states + 1] += transition_counts
            for state in range(states):
                emission_counts = np.bincount(
                    batch.symbols, posteriors[:, state], len(self.emissions)
                )
                counts[states + 1 :, state] += emission_counts
        return counts

    def _links(self, segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward messages at segment boundaries.

        Returns, per segment, the distribution of its first state given all earlier symbols, and the
        relative likelihood of all later symbols given each first state of the next segment.
        """
        priors = np.tile(self.initial, (len(segments.opens), 1))
        suffix_probs, transfers = np.ones_like(priors), {}
        for batch in segments.sweeps(segments.goes_on | ~segments.opens):
            transfers |= zip(batch.segments, self._transfers(batch))
        non_final = np.flatnonzero(segments.goes_on)
        for segment in non_final:
            probs = priors[segment] @ transfers[segment]
            priors[segment + 1] = probs / probs.sum()
        for segment in reversed(non_final):
            probs = transfers[segment + 1] @ suffix_probs[segment + 1]
            suffix_probs[segment] = probs / probs.sum()
        return priors, suffix_probs

    def _transfers(self, batch: _TimeMajorBatch) -> np.ndarray:
        """Compute per-segment transfer matrices, P(symbols, next state | first state) up to scale."""
        states = len(self.initial)
        products = np.tile(np.eye(states), (len(batch.segments), 1, 1))
        evidence = self.emissions.take(batch.symbols, axis=0)
        for start, end in pairwise(batch.steps):
            active = products[: end - start]
            weights = evidence[start:end] / np.einsum("sij->s", active)[:, None]
            weighted = active * weights[:, None]
            np.dot(
                weighted.reshape(-1, states),
                self.transitions,
                out=active.reshape(-1, states),
            )
        return products

    def _forward(
        self, batch: _TimeMajorBatch, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row-normalized forward probabilities and their scaling factors."""
        forward = self.emissions.take(batch.symbols, axis=0)
        scales = np.empty((len(forward), 1))
        ones = np.ones((len(self.initial), 1))
        for start, end in pairwise(batch.steps):
            step_probs = forward[start:end]
            step_probs *= priors[: end - start]
            step_probs /= np.dot(step_probs, ones, out=scales[start:end])
            priors = np.dot(step_probs, self.transitions)
        return forward, scales

    def _smooth(
        self, batch: _TimeMajorBatch, priors: np.ndarray, suffix_probs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return state posteriors given the full sequence, and the expected transition counts."""
        posteriors, scales = self._forward(batch, priors)
        evidence = self.emissions.take(batch.symbols, axis=0)
        evidence /= scales
        transition_weights = np.zeros_like(self.transitions)
        transitions_t = np.ascontiguousarray(self.transitions.T)
        next_priors = (
            posteriors[batch.steps[-2] :][: len(suffix_probs)] @ self.transitions
        )
        next_message = suffix_probs / (next_priors * suffix_probs).sum(
            axis=1, keepdims=True
        )
        for end, start in pairwise(reversed(batch.steps)):
            non_final = slice(start, start + len(next_message))
            forward = posteriors[non_final]
            transition_weights += np.dot(forward.T, next_message)
            backward = np.dot(next_message, transitions_t)
            forward *= backward
            evidence[non_final] *= backward
            next_message = evidence[start:end]
        return posteriors, transition_weights * self.transitions
