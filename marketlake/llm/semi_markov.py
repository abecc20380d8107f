"""A semi-Markov conditional random field (CRF) for labelling text segments.

Based on Sarawagi and Cohen, "Semi-Markov Conditional Random Fields for Information Extraction"
(2004). A segmentation splits a text into entities of bounded length and single non-entity tokens.
Its score is the sum of its entity scores, plus a transition score for each pair of adjacent
entities. Non-entity tokens score 0.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from marketlake.llm.batches import lengths_to_offsets
from marketlake.llm.segments import ANY_TOKEN, FEATURE_BITS, MAX_ENTITY_TOKENS, Tokens

_TOKENS_PER_BATCH = 2048
_BATCH_EXAMPLES = 32
_EPOCHS = 2
_LEARNING_RATE = 0.4
_LOG_ZERO = -1e9


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


class Example(NamedTuple):
    """A training example: a short text with all of its entity spans."""

    text: str
    spans: Sequence[Span]


class _Path(NamedTuple):
    """A Viterbi path: its score, its last entity (kind, first token, end) and a backpointer."""

    score: float
    entity: tuple[int, int, int] | None = None
    before: "_Path | None" = None


@dataclass(frozen=True)
class SpanModel:
    """A semi-Markov CRF with ``weights[feature, kind]`` and ``transitions[previous, next]``.

    A segment is a candidate entity only if a match of the ``anchor`` regex ends inside it.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    anchor: str = ANY_TOKEN

    @classmethod
    def fit(cls, examples: Sequence[Example], anchor: str = ANY_TOKEN) -> "SpanModel":
        """Maximize the conditional likelihood with AdaGrad, without shuffling the examples.

        Spans that are not candidate segments (too long or without an anchor) are not learned.
        """
        kinds = tuple(
            sorted({span.kind for example in examples for span in example.spans})
        )
        if not kinds:
            raise ValueError("the examples hold no entity")
        weights = np.zeros((1 << FEATURE_BITS, len(kinds)), np.float32)
        model = cls(kinds, weights, np.zeros((len(kinds),) * 2), anchor)
        batch_starts = range(0, len(examples), _BATCH_EXAMPLES)
        weight_acc = np.ones_like(model.weights)
        transition_acc = np.ones_like(model.transitions)
        for start in list(batch_starts) * _EPOCHS:
            batch = _Batch(examples[start : start + _BATCH_EXAMPLES], kinds, anchor)
            weight_grad, transition_grad = batch.gradient(model)
            weight_acc[batch.rows] += weight_grad**2
            model.weights[batch.rows] += (
                _LEARNING_RATE * weight_grad / np.sqrt(weight_acc[batch.rows])
            )
            transition_acc += transition_grad**2
            model.transitions[:] += (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_acc)
            )
        return model

    def decode(self, text: str) -> list[Span]:
        """Return the entities of the best segmentation, decoding boundaries and kinds jointly."""
        tokens = Tokens(text, self.anchor)
        # Prune entities whose negative score two transitions cannot offset: no best path has them.
        min_score = -2 * max(self.transitions.max(), 0)
        entities = []
        for batch_start in range(0, len(tokens), _TOKENS_PER_BATCH):
            segments = tokens.candidates(batch_start, batch_start + _TOKENS_PER_BATCH)
            scores = self.weights[tokens.features(segments)].sum(axis=1)
            rows, kinds = np.nonzero(scores > min_score)
            fields = (
                segments.ends[rows],
                segments.firsts[rows],
                kinds,
                scores[rows, kinds],
            )
            entities += zip(*(field.tolist() for field in fields))
        path = self._best_path(sorted(entities))
        spans = []
        while path.entity:
            kind, start, end = path.entity
            char_range = int(tokens.starts[start]), int(tokens.ends[end - 1])
            spans.append(Span(self.kinds[kind], *char_range))
            path = path.before
        return spans[::-1]

    def _best_path(self, entities: list[tuple[int, int, int, float]]) -> _Path:
        """Run Viterbi over entities sorted by end position. Ties keep the earlier path."""
        transitions = self.transitions.tolist()
        paths_by_end = defaultdict(dict)
        best_paths, best_path_ends = [_Path(0.0)], [-1]
        for end, start, kind, score in entities:
            prev_path = best_paths[bisect_left(best_path_ends, start) - 1]
            prev_score = prev_path.score
            for prev_kind, path in paths_by_end[start].items():
                if path.score + transitions[prev_kind][kind] > prev_score:
                    prev_path = path
                    prev_score = path.score + transitions[prev_kind][kind]
            path = _Path(prev_score + score, (kind, start, end), prev_path)
            if (
                kind not in paths_by_end[end]
                or path.score > paths_by_end[end][kind].score
            ):
                paths_by_end[end][kind] = path
            if path.score > best_paths[-1].score:
                best_paths.append(path)
                best_path_ends.append(end)
        return best_paths[-1]


class _Batch:
    """The candidate segments of a mini-batch, indexed by first token, length and example."""

    def __init__(
        self, examples: Sequence[Example], kinds: Sequence[str], anchor: str
    ) -> None:
        tokens = Tokens("\n".join(example.text for example in examples), anchor)
        offsets = lengths_to_offsets([len(example.text) + 1 for example in examples])
        segments = tokens.candidates()
        boundaries = tokens.starts.searchsorted(offsets)
        example_ids = boundaries.searchsorted(segments.firsts, "right") - 1
        lengths = segments.ends - segments.firsts
        self._places = (
            segments.firsts - boundaries[example_ids],
            lengths - 1,
            example_ids,
        )
        self._shape = (
            np.diff(boundaries).max(),
            MAX_ENTITY_TOKENS,
            len(examples),
            len(kinds),
        )
        self.rows, self._features = np.unique(
            tokens.features(segments), return_inverse=True
        )

        char_ranges = zip(
            tokens.starts[segments.firsts].tolist(),
            tokens.ends[segments.ends - 1].tolist(),
        )
        segment_ids = {char_range: i for i, char_range in enumerate(char_ranges)}
        self._truth = np.zeros((len(segment_ids), len(kinds)), np.int8)
        for example, offset in zip(examples, offsets.tolist()):
            for kind, start, end in example.spans:
                if (offset + start, offset + end) in segment_ids:
                    self._truth[
                        segment_ids[offset + start, offset + end], kinds.index(kind)
                    ] = 1
        gold_ids, labels = np.nonzero(self._truth)
        adjacent = segments.ends[gold_ids[:-1]] == segments.firsts[gold_ids[1:]]
        self._true_transitions = np.zeros((len(kinds),) * 2)
        np.add.at(
            self._true_transitions, (labels[:-1][adjacent], labels[1:][adjacent]), 1
        )

    def gradient(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for the weight ``rows`` and the transitions."""
        scores = np.full(self._shape, _LOG_ZERO)
        scores[self._places] = model.weights[self.rows][self._features].sum(axis=1)
        log_marginals, expected_transitions = forward_backward(
            scores, model.transitions
        )
        errors = self._truth - np.exp(log_marginals[self._places])
        features = self._features.ravel()
        width = self._features.shape[1]
        grads = [
            np.bincount(features, error.repeat(width), len(self.rows))
            for error in errors.T
        ]
        return np.column_stack(grads), self._true_transitions - expected_transitions


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log marginal probability of each entity and the expected transition counts,
    given ``scores[first token, length - 1, example, kind]``."""
    n_tokens, max_length, n_examples, n_kinds = scores.shape
    # Forward pass: log-sum over the segmentations before each boundary, by last and by next label.
    alpha_other = np.zeros((n_examples, 1))
    alpha_end = np.full((n_tokens + max_length, n_examples, n_kinds), _LOG_ZERO)
    alpha_start = np.empty((n_tokens, n_examples, n_kinds))
    for t in range(n_tokens):
        alpha_start[t] = np.logaddexp(
            alpha_other, _logsumexp(alpha_end[t][:, :, None] + transitions, 1)
        )
        alpha_other = np.logaddexp(alpha_other, _logsumexp(alpha_end[t], 1)[:, None])
        lengths = np.arange(min(max_length, t + 1))
        alpha_end[t + 1] = _logsumexp(
            alpha_start[t - lengths] + scores[t - lengths, lengths], 0
        )
    log_z = np.logaddexp(alpha_other, _logsumexp(alpha_end[n_tokens], 1)[:, None])

    # Backward pass: log-sum over the segmentations after each boundary, by preceding label.
    beta_other = np.zeros((n_examples, 1))
    beta_end = np.zeros_like(alpha_end)
    log_marginals = np.empty_like(scores)
    expected_transitions = np.zeros_like(transitions)
    for t in reversed(range(n_tokens)):
        suffix_scores = scores[t] + beta_end[t + 1 : t + 1 + max_length]
        log_marginals[t] = alpha_start[t] + suffix_scores - log_z
        beta_start = _logsumexp(suffix_scores, 0)
        beta_transition = transitions + beta_start[:, None, :]
        expected_transitions += np.exp(
            (alpha_end[t] - log_z)[:, :, None] + beta_transition
        ).sum(axis=0)
        beta_end[t] = np.logaddexp(beta_other, _logsumexp(beta_transition, 2))
        beta_other = np.logaddexp(beta_other, _logsumexp(beta_start, 1)[:, None])
    return log_marginals, expected_transitions


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - max_value).sum(axis=axis)) + max_value.squeeze(axis)
