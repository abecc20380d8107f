"""Ordinal (cumulative-link) regression of grades on hashed text features.

Based on McCullagh, "Regression Models for Ordinal Data" (1980). A single weight vector scores each
text, and ``P(grade >= k) = sigmoid(score - threshold[k])`` with thresholds increasing in ``k``.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from marketlake.llm.batches import find_run_boundaries, boundaries_to_run_ids
from marketlake.llm.words import Words, to_utf8_bytes

_FEATURE_BITS = 31
# Index of the consecutive duplicate word feature. Features 0 to 255 are byte frequencies.
_STUTTER = 256
# A fixed-length prefix approximates the stem, so weights generalize to a word's other forms.
_STEM_BYTES = 5
# Scales the frequency features, which are well below 1, to match the binary word features.
_SHARE_SCALE = 8.0


@dataclass(frozen=True)
class Features:
    """A sparse feature matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Features":
        """Extract binary word and stem features, ignoring case and punctuation, plus the square
        roots of the relative frequencies of each byte and of consecutive duplicate words.
        Feature values do not grow with text length."""
        words = Words.plain(texts)
        rows = boundaries_to_run_ids(words.offsets)
        stem_hashes = (
            xxhash.xxh3_64_intdigest(word[:_STEM_BYTES]) for word in words.spellings
        )
        hashes = np.stack([words.hashes, np.fromiter(stem_hashes, np.uint64)])
        buckets = np.maximum(
            hashes >> np.uint64(64 - _FEATURE_BITS), _STUTTER + 1
        ).view(np.int64)
        coords = np.sort(
            (rows << _FEATURE_BITS) | buckets.take(words.codes, axis=1), axis=None
        )
        coords = coords[find_run_boundaries(coords)[:-1]]

        freqs = np.zeros((len(texts), _STUTTER + 1))
        for row, text in enumerate(to_utf8_bytes(texts)):
            counts = np.bincount(np.frombuffer(text, np.uint8), minlength=_STUTTER)
            freqs[row, :_STUTTER] = counts / max(len(text), 1)
        repeat_rows = rows[1:][
            (words.codes[1:] == words.codes[:-1]) & (rows[1:] == rows[:-1])
        ]
        n_words = np.maximum(np.diff(words.offsets), 1)
        freqs[:, _STUTTER] = np.bincount(repeat_rows, minlength=len(texts)) / n_words
        freq_rows, freq_columns = np.nonzero(freqs)
        return cls(
            len(texts),
            np.concatenate([coords >> _FEATURE_BITS, freq_rows]),
            np.concatenate([coords & ((1 << _FEATURE_BITS) - 1), freq_columns]),
            np.concatenate(
                [np.ones(len(coords)), _SHARE_SCALE * np.sqrt(freqs[freqs > 0])]
            ),
        )

    def restricted(self, columns: np.ndarray) -> "Features":
        """Select the given columns and reindex them by their position in ``columns``."""
        indices = pd.Index(columns).get_indexer(self.columns)
        mask = indices >= 0
        return Features(self.n_rows, self.rows[mask], indices[mask], self.values[mask])

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending ``grades``, the ``thresholds`` between them and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    columns: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: Features, columns: np.ndarray, labels: np.ndarray, penalty: float
    ) -> "OrdinalModel":
        """Fit by maximum likelihood with an L2 penalty.

        ``features`` must already be ``restricted(columns)``. Thresholds are parameterized as the
        first threshold followed by the logarithms of the gaps, which keeps them ordered.
        """
        grades, levels = np.unique(labels, return_inverse=True)
        n_weights = len(columns)
        n_thresholds = max(len(grades) - 1, 0)
        if not n_thresholds:
            return cls(grades, np.zeros(0), columns, np.zeros(n_weights))

        def get_threshold_deltas(params: np.ndarray) -> np.ndarray:
            return np.append(
                params[n_weights], np.exp(params[n_weights + 1 :].clip(-20, 20))
            )

        def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:n_weights]
            deltas = get_threshold_deltas(params)
            cutpoints = np.concatenate([[-np.inf], np.cumsum(deltas), [np.inf]])
            scores = features.times(weights)
            above = scores - cutpoints[levels]
            below = cutpoints[levels + 1] - scores
            # P(grade) = sigmoid(above) * sigmoid(below) * width is numerically stable in the tails.
            width = -np.expm1(-np.diff(cutpoints)[levels])
            nll = (
                np.logaddexp(0, -above) + np.logaddexp(0, -below) - np.log(width)
            ).sum()
            d_lower = _sigmoid(-above) + 1 / width - 1
            d_upper = 1 - _sigmoid(-below) - 1 / width
            d_entries = -(d_lower + d_upper)[features.rows] * features.values
            d_weights = (
                np.bincount(features.columns, d_entries, n_weights) + penalty * weights
            )
            d_cutpoints = (
                np.bincount(levels, d_lower)[1:] + np.bincount(levels, d_upper)[:-1]
            )
            d_deltas = np.cumsum(d_cutpoints[::-1])[::-1] * np.append(1, deltas[1:])
            return nll + penalty * weights @ weights / 2, np.concatenate(
                [d_weights, d_deltas]
            )

        solution = _minimize_lbfgs(
            compute_loss_and_grad, np.zeros(n_weights + n_thresholds)
        )
        return cls(
            grades,
            np.cumsum(get_threshold_deltas(solution)),
            columns,
            solution[:n_weights],
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text."""
        scores = Features.of(texts).restricted(self.columns).times(self.weights)
        tail_probs = _sigmoid(scores[:, None] - self.thresholds)
        return -np.diff(tail_probs, prepend=1.0, append=0.0, axis=1)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize ``loss_fn`` using L-BFGS with a history size of 10 and backtracking line search."""
    loss, gradient = loss_fn(x)
    history = []
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        if history:
            s, y = history[-1]
            direction = direction * (s @ y) / (y @ y)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= 1e-7 * max(loss, 1):
            return x + direction
        if direction @ (trial[1] - gradient) > 1e-12:
            history = [*history[-9:], (direction, trial[1] - gradient)]
        x, (loss, gradient) = x + direction, trial
    return x
