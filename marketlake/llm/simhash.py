"""Find text windows that are near-duplicates of an item, using SimHash and multi-index hashing.

Based on Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Fingerprints are
split into blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
``radius // blocks`` bits in some block, so indexing each item under all such variants of its blocks
gives no false negatives.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from marketlake.llm.batches import lengths_to_offsets, concat_ranges
from marketlake.llm.words import Words
from marketlake.parameters import require_between

_BITS = 64
_WINDOWS_AT_ONCE, _PAIRS_AT_ONCE = 2048, 1 << 22
_MAX_EXCERPTS_PER_WORD = 4

# A word's weight is its length in bytes, capped at this value. Length is a proxy for rarity and,
# unlike frequency, does not depend on the benchmark or corpus.
_MAX_WORD_WEIGHT = 12


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. A window matches an item if their fingerprints differ in at most
    ``radius`` of 64 bits and their shingles' weighted Jaccard index is at least ``similarity``.

    Items longer than ``excerpt_words`` words are also indexed as overlapping excerpts of that
    length, so a verbatim run that is 25% longer is always found. ``None`` matches whole items only,
    which suits benchmarks whose items share long instructions.
    """

    shingle_words: int = 3
    similarity: float = 0.6
    radius: int = 17
    blocks: int = 6
    excerpt_words: int | None = 20

    def __post_init__(self) -> None:
        require_between("shingle_words", self.shingle_words, 1, 16)
        require_between("similarity", self.similarity, 0.05, 1)
        require_between("blocks", self.blocks, 4, 16)
        require_between("radius", self.radius, 0, 3 * self.blocks - 1)
        if self.excerpt_words is not None:
            require_between(
                "excerpt_words", self.excerpt_words, self.shingle_words, 1 << 16
            )


class Match(NamedTuple):
    """A window of text ``row``, starting at ``first_word``, that matches either the ``whole`` of
    ``item`` or its excerpt starting at word offset ``item_word``."""

    row: int
    item: int
    first_word: int
    n_words: int
    distance: int
    similarity: float
    whole: bool
    item_word: int


@dataclass(frozen=True)
class Shingles:
    """The weighted shingles of a batch of texts, ignoring case and punctuation."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingles of ``width`` words. Shorter texts produce no shingles."""
        words = Words.plain(texts)
        hashes, offsets = words.shingles(width)
        counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
        starts = concat_ranges(words.offsets[:-1], counts)
        cum_weights = lengths_to_offsets(
            np.minimum(words.lengths, _MAX_WORD_WEIGHT)[words.codes]
        )
        weights = cum_weights[starts + width] - cum_weights[starts]
        return cls(
            hashes[concat_ranges(offsets[:-1], counts)],
            weights,
            lengths_to_offsets(counts),
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash from prefix sums of bit votes. Windows must be sorted."""
        disjoint_starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
        covered = concat_ranges(disjoint_starts, ends - disjoint_starts)
        bits = (
            np.unpackbits(self.hashes[covered].view(np.uint8))
            .reshape(-1, _BITS)
            .view(np.int8)
        )
        votes = np.zeros((len(covered) + 1, _BITS), np.int32)
        np.multiply(
            2 * bits - 1, self.weights[covered, None].astype(np.int32), out=votes[1:]
        )
        np.cumsum(votes, axis=0, out=votes)
        window_votes = (
            votes[covered.searchsorted(ends)] - votes[covered.searchsorted(starts)]
        )
        return np.packbits(window_votes > 0).view(np.uint64)

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a window."""
        bag, window = Counter(), slice(start, end)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


class _Multimap:
    """Maps each key to the positions at which it occurs in an array."""

    def __init__(self, keys: np.ndarray) -> None:
        self._places = keys.argsort().astype(np.int32)
        self._keys = keys[self._places]

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and the array position for every occurrence of a queried key."""
        starts = self._keys.searchsorted(queries)
        counts = self._keys.searchsorted(queries, "right") - starts
        return (
            np.repeat(np.arange(len(queries)), counts),
            self._places[concat_ranges(starts, counts)],
        )


class _BlockTable:
    """Finds fingerprints within Hamming distance ``radius`` of a query on bits ``low`` to ``high``.
    Bit-flip variants are stored once per distinct block value rather than per fingerprint.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        groups: np.ndarray,
        low: int,
        high: int,
        radius: int,
    ) -> None:
        flip_masks = np.arange(1 << (high - low))
        flip_masks = flip_masks[np.bitwise_count(flip_masks) <= radius]
        keys = _block_keys(fingerprints, groups, low, high)
        self._bits = (low, high)
        self._n_flips = len(flip_masks)
        self._values = np.unique(keys)
        self._variants = _Multimap((self._values[:, None] ^ flip_masks).ravel())
        self._holders = _Multimap(keys)

    def find(self, queries: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
        query_ids, variant_ids = self._variants.find(
            _block_keys(queries, group, *self._bits)
        )
        hit_ids, entry_ids = self._holders.find(
            self._values[variant_ids // self._n_flips]
        )
        return query_ids[hit_ids], entry_ids


class HammingIndex:
    """Finds every fingerprint in a query's group that is within the configured Hamming radius."""

    def __init__(
        self, fingerprints: np.ndarray, groups: np.ndarray, config: MatchConfig
    ) -> None:
        self._fingerprints = fingerprints
        self._radius = config.radius
        boundaries = np.linspace(0, _BITS, config.blocks + 1, dtype=int).tolist()
        self._tables = [
            _BlockTable(fingerprints, groups, low, high, config.radius // config.blocks)
            for low, high in pairwise(boundaries)
        ]

    def search(self, queries: np.ndarray, group: int) -> np.ndarray:
        """Return one row per hit: query index, stored fingerprint index and Hamming distance."""
        hits = []
        for table in self._tables:
            query_ids, entry_ids = table.find(queries, group)
            distances = np.bitwise_count(
                queries[query_ids] ^ self._fingerprints[entry_ids]
            )
            in_radius = distances <= self._radius
            hits.append(
                np.column_stack(
                    [query_ids[in_radius], entry_ids[in_radius], distances[in_radius]]
                )
            )
        return np.unique(np.concatenate(hits), axis=0)


class ItemIndex:
    """Searches texts with sliding windows of every item and excerpt size, one word at a time.

    The index entries are the whole items in input order, followed by the excerpts.
    """

    def __init__(self, texts: pa.Array, config: MatchConfig) -> None:
        self._matching, self._n_items = config, len(texts)
        self._items = items = Shingles.of(texts, config.shingle_words)
        whole_items = np.column_stack(
            [np.arange(len(texts)), items.offsets[:-1], items.offsets[1:]]
        )
        excerpts = _build_excerpts(items, config)
        self._owners, self._starts, self._ends = np.concatenate(
            [whole_items, excerpts]
        ).T
        chunks = [
            *_chunks(whole_items, _WINDOWS_AT_ONCE),
            *_chunks(excerpts, _WINDOWS_AT_ONCE),
        ]
        fingerprints = [
            items.fingerprints(chunk[:, 1], chunk[:, 2]) for chunk in chunks
        ]
        fingerprints = np.concatenate([np.zeros(0, np.uint64), *fingerprints])
        sizes = self._ends - self._starts
        cum_weights = lengths_to_offsets(items.weights)
        self._hamming = HammingIndex(fingerprints, sizes, config)
        self._known = pd.Index(items.hashes).unique()
        self._weights = cum_weights[self._ends] - cum_weights[self._starts]
        groups = pd.Series(self._weights).groupby(sizes).agg(["min", "size"])
        self._longest_first = list(groups[groups.index > 0][::-1].itertuples(name=None))

    def matches(self, texts: pa.Array) -> list[Match]:
        """Return the best matching window for each text and item. Whole-item matches rank above
        excerpt matches, then higher similarity wins, and ties go to the earliest window.

        Candidates are verified best first, and skipped if they cannot beat the current best match.
        """
        shingles = Shingles.of(texts, self._matching.shingle_words)
        best_matches = {}
        for candidate in self._candidates(shingles):
            current_best = best_matches.get(candidate[:2])
            if current_best is None or _match_rank_key(candidate) > _match_rank_key(
                current_best
            ):
                match = candidate._replace(
                    similarity=self._similarity(shingles, candidate)
                )
                if match.similarity >= self._matching.similarity:
                    best_matches[match[:2]] = max(
                        match, current_best or match, key=_match_rank_key
                    )
        return sorted(best_matches.values())

    def _candidates(self, shingles: Shingles) -> Iterator[Match]:
        """Yield windows within an entry's Hamming radius, each with a similarity upper bound."""
        hit_positions = np.flatnonzero(self._known.get_indexer(shingles.hashes) >= 0)
        cum_weights = lengths_to_offsets(shingles.weights)
        for size, min_weight, n_entries in self._longest_first:
            min_overlap = int(self._matching.similarity * min_weight)
            windows = _candidate_windows(shingles, hit_positions, size, min_overlap)
            for chunk in _chunks(
                windows, min(_PAIRS_AT_ONCE // n_entries + 1, _WINDOWS_AT_ONCE)
            ):
                fingerprints = shingles.fingerprints(chunk[:, 1], chunk[:, 2])
                query_ids, entry_ids, distances = self._hamming.search(
                    fingerprints, size
                ).T
                rows, starts, ends, overlap = chunk[query_ids].T
                overlap = np.minimum(overlap, self._weights[entry_ids])
                item_ids = self._owners[entry_ids]
                union = (
                    cum_weights[ends]
                    - cum_weights[starts]
                    + self._weights[entry_ids]
                    - overlap
                )
                fields = Match(
                    row=rows,
                    item=item_ids,
                    first_word=starts - shingles.offsets[rows],
                    n_words=ends - starts + self._matching.shingle_words - 1,
                    distance=distances,
                    similarity=overlap / union,
                    whole=entry_ids < self._n_items,
                    item_word=self._starts[entry_ids] - self._items.offsets[item_ids],
                )
                meets_threshold = fields.similarity >= self._matching.similarity
                candidates = map(
                    Match, *(field[meets_threshold].tolist() for field in fields)
                )
                yield from sorted(candidates, key=_match_rank_key, reverse=True)

    def _similarity(self, shingles: Shingles, candidate: Match) -> float:
        extra_words = self._matching.shingle_words - 1
        start = shingles.offsets[candidate.row] + candidate.first_word
        window_bag = shingles.bag(start, start + candidate.n_words - extra_words)
        start, end = self._items.offsets[candidate.item :][:2]
        if not candidate.whole:
            start += candidate.item_word
            end = start + self._matching.excerpt_words - extra_words
        item_bag = self._items.bag(start, end)
        overlap = (window_bag & item_bag).total()
        return overlap / (window_bag.total() + item_bag.total() - overlap)


def _match_rank_key(match: Match) -> tuple[bool, float, int, int]:
    return match.whole, match.similarity, -match.first_word, -match.item_word


def _chunks(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _build_excerpts(items: Shingles, config: MatchConfig) -> np.ndarray:
    """Return (item, start, end) for every excerpt. The last excerpt is aligned to the item's end.
    Excerpts of an item that have the same shingles are deduplicated, keeping the first.
    """
    if config.excerpt_words is None:
        return np.zeros((0, 3), np.int64)
    size = config.excerpt_words - config.shingle_words + 1
    stride = max(config.excerpt_words // _MAX_EXCERPTS_PER_WORD, 1)
    max_shifts = np.diff(items.offsets) - size
    counts = np.where(max_shifts > 0, -(-max_shifts // stride) + 1, 0)
    item_ids = np.repeat(np.arange(len(counts)), counts)
    shifts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * stride, max_shifts[item_ids]
    )
    starts = items.offsets[item_ids] + shifts
    cum_hashes = np.concatenate([np.zeros(1, np.uint64), np.cumsum(items.hashes)])
    digests = pd.DataFrame(
        {"item": item_ids, "digest": cum_hashes[starts + size] - cum_hashes[starts]}
    )
    return np.column_stack([item_ids, starts, starts + size])[
        ~digests.duplicated().to_numpy()
    ]


def _candidate_windows(
    shingles: Shingles, hit_positions: np.ndarray, size: int, min_overlap: int
) -> np.ndarray:
    """Return (row, start, end, weight) for windows with a hit weight of at least ``min_overlap``.

    A hit is a shingle that also occurs in an indexed item. No other window can pass exact
    verification, so skipping their fingerprints loses no matches. A text shorter than the window
    size is treated as a single window.
    """
    cum_weights = lengths_to_offsets(shingles.weights[hit_positions])
    # Enumerate each window once, from its first hit.
    seeds = np.flatnonzero(
        cum_weights[hit_positions.searchsorted(hit_positions + size)] - cum_weights[:-1]
        >= min_overlap
    )
    prev_hit = np.concatenate([[-1], hit_positions])[seeds]
    first_hit = hit_positions[seeds]
    rows = shingles.offsets.searchsorted(first_hit, "right") - 1
    text_start = shingles.offsets[rows]
    text_end = shingles.offsets[rows + 1]
    min_start = np.maximum.reduce([prev_hit + 1, first_hit - size + 1, text_start])
    max_start = np.minimum(first_hit, np.maximum(text_end - size, text_start))
    counts = np.maximum(max_start - min_start + 1, 0)
    rows = np.repeat(rows, counts)
    starts = concat_ranges(min_start, counts)
    ends = np.minimum(starts + size, shingles.offsets[rows + 1])
    weights = (
        cum_weights[hit_positions.searchsorted(ends)]
        - cum_weights[hit_positions.searchsorted(starts)]
    )
    return np.column_stack([rows, starts, ends, weights])[weights >= min_overlap]


def _block_keys(
    fingerprints: np.ndarray, groups: np.ndarray | int, low: int, high: int
) -> np.ndarray:
    return (groups << 16) | (
        (fingerprints.view(np.int64) >> low) & ((1 << (high - low)) - 1)
    )
