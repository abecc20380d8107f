"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Based on Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). Each state represents an n-gram history and has an arc for every word observed after
it. All other words follow a failure (backoff) arc to the same history without its first word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from marketlake.parameters import require_between

_ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class SmoothingConfig:
    """Parameters for interpolated n-gram smoothing.

    Each order is interpolated with the next lower one, down to unigrams, which use additive
    smoothing with pseudocount ``added``. A history seen ``c`` times has the interpolation weight
    ``trust * c / (c + prior)``.
    """

    order: int = 3
    trust: float = 0.5
    prior: float = 1.0
    added: float = 0.5

    def __post_init__(self) -> None:
        require_between("order", self.order, 1, 8)
        require_between("trust", self.trust, 0, 0.999)
        require_between("prior", self.prior, 1e-6, 1e9)
        require_between("added", self.added, 1e-6, 1e3)


@dataclass(frozen=True)
class NGrams:
    """The n-grams of one order. ``words`` holds their last words and ``counts`` their training
    counts; ``histories`` and ``suffixes`` are indices into the next lower order."""

    words: np.ndarray
    counts: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


class BackoffAutomaton:
    """A backoff automaton built from n-gram counts, with log10 probabilities as weights.

    ``word_counts`` is indexed by word ID. ``n_tokens`` and ``n_types`` are the token count and
    vocabulary size of the full training corpus.
    """

    def __init__(
        self,
        word_counts: np.ndarray,
        higher_orders: Sequence[NGrams],
        n_tokens: int,
        n_types: int,
        smoothing: SmoothingConfig,
    ) -> None:
        self._n_words = len(word_counts)
        self._memory = len(higher_orders)
        counts = word_counts
        probs = (counts + smoothing.added) / (
            n_tokens + smoothing.added * (n_types + 1)
        )
        self.word_weights = np.log10(probs)

        # The root has an arc for every word, in ID order, so every backoff chain terminates there.
        first_state = _ROOT + 1
        word_ids = np.arange(self._n_words)
        seen = np.ones(self._n_words, bool)
        backoff_states = np.full(self._n_words, _ROOT)
        arcs = [word_ids]
        weights = [self.word_weights]
        targets = []
        failure_targets = [[_ROOT]]
        failure_weights = [[0.0]]
        for ngrams in higher_orders:
            targets.append(
                np.where(counts > 0, first_state + np.arange(len(counts)), _ROOT)[seen]
            )
            interp_weights = smoothing.trust * counts / (counts + smoothing.prior)
            failure_targets.append(backoff_states)
            failure_weights.append(np.log10(1 - interp_weights))

            mle_probs = ngrams.counts / np.maximum(counts[ngrams.histories], 1)
            interp_weights = interp_weights[ngrams.histories]
            probs = (
                interp_weights * mle_probs
                + (1 - interp_weights) * probs[ngrams.suffixes]
            )
            seen = ngrams.counts > 0
            backoff_states = first_state + ngrams.suffixes
            arcs.append(
                ((first_state + ngrams.histories) * self._n_words + ngrams.words)[seen]
            )
            weights.append(np.log10(probs[seen]))
            first_state = first_state + len(counts)
            counts = ngrams.counts
        # Highest-order n-grams are never histories, so their arcs point to their suffix states.
        targets.append(backoff_states[seen])

        self._arcs = pd.Index(np.concatenate(arcs))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failure_targets)
        self._failure_weights = np.concatenate(failure_weights)

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token from a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so the pass is vectorized over
        fixed-size chunks (lanes). Each lane replays those preceding tokens to initialize its state.
        """
        n_lanes = -(-len(tokens) // _LANE_TOKENS)
        starts = np.arange(n_lanes) * _LANE_TOKENS
        states = np.full(n_lanes, _ROOT)
        for lookback in range(self._memory, 0, -1):
            self._advance(states[1:], tokens[starts[1:] - lookback])
        step_tokens = (
            tokens.take(starts + step, mode="clip") for step in range(_LANE_TOKENS)
        )
        weights = np.column_stack(
            [self._advance(states, word_ids) for word_ids in step_tokens]
        )
        return weights.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Consume one word per lane, update ``states`` in place and return the summed weights."""
        log_probs = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._n_words + word_ids[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            log_probs[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            log_probs[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failures[states[pending]]
        return log_probs
