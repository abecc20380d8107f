"""Two task-level optimizations for the Jaccard join: index skipping and overlap reuse.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join"
(2017). A set is an ascending array of token IDs, with the rarest tokens first.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from marketlake.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    boundaries_to_run_ids,
)

SIGNATURE_BYTES = 32

Sizes = np.ndarray | int


@dataclass(frozen=True)
class Threshold:
    """A Jaccard threshold of ``part / whole``, with filter bounds in exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        """Build a threshold from a decimal value, removing floating-point representation error."""
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def smallest_partner(self, size: Sizes) -> Sizes:
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-size * self.part // self.whole)

    def largest_partner(self, size: Sizes, position: Sizes) -> Sizes:
        """Return the maximum size of a matching set, given the first shared token's position."""
        return (size - position) * (self.part + self.whole) // self.part - size

    def prefix_length(self, size: Sizes) -> Sizes:
        """Return the prefix filter length. Matching sets always share a token in their prefixes."""
        return size - self.smallest_partner(size) + 1

    def needed_overlap(self, size: Sizes, other_size: Sizes) -> Sizes:
        """Return the number of tokens that two sets of these sizes must share to match."""
        return -(-(size + other_size) * self.part // (self.part + self.whole))


def signature(tokens: np.ndarray) -> bytes:
    """Return a set's token counts per hash bucket, modulo 256. The total distance between two
    signatures is a lower bound on the size of the sets' symmetric difference."""
    return (
        np.bincount(tokens % SIGNATURE_BYTES, minlength=SIGNATURE_BYTES)
        .astype("u1")
        .tobytes()
    )


def candidate_pair_mask(
    list_ids: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    signatures: np.ndarray,
    threshold: Threshold,
) -> np.ndarray:
    """Flag the index entries that may be the first shared token of a match in their posting list.

    Entries must be sorted by posting list, set size and position. Within a list, entries with the
    same set size form a block. All entries scan their lists in one vectorized loop. When a scan
    reaches a position too large for the required overlap, it skips the rest of that block, where
    positions only increase.
    """
    block_keys = (list_ids << 32) + sizes
    block_ends = block_keys.searchsorted(block_keys, "right")
    max_sizes = np.minimum(threshold.largest_partner(sizes, positions), sizes.max())
    cursors = block_keys.searchsorted(
        (list_ids << 32) + threshold.smallest_partner(sizes)
    )
    stops = block_keys.searchsorted((list_ids << 32) + max_sizes, "right")
    mask = np.zeros(len(sizes), bool)
    active = np.flatnonzero(cursors < stops)
    while len(active):
        probed = cursors[active]
        min_overlap = threshold.needed_overlap(sizes[active], sizes[probed])
        passes_position_filter = sizes[probed] - positions[probed] >= min_overlap
        deltas = signatures[active] - signatures[probed]
        distance = np.minimum(deltas, -deltas).sum(axis=1, dtype=np.int64)
        max_distance = sizes[active] + sizes[probed] - 2 * min_overlap
        is_candidate = (
            passes_position_filter & (probed != active) & (distance <= max_distance)
        )
        mask[active[is_candidate]] = mask[probed[is_candidate]] = True
        cursors[active] = np.where(
            passes_position_filter, probed + 1, block_ends[probed]
        )
        active = active[~mask[active] & (cursors[active] < stops[active])]
    return mask


class PivotOverlapIndex:
    """Computes exact overlaps within a group of highly similar sets.

    Overlaps are computed in full only for a pivot set. The pivot holds the tokens found in a
    majority of members, which minimizes its total distance to them. A member's overlaps are derived
    from the pivot's, adjusted using the posting lists of the few tokens in which the two differ.
    """

    def __init__(self, sets: Sequence[np.ndarray], threshold: Threshold) -> None:
        self._threshold = threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        self._offsets = lengths_to_offsets(self._sizes)
        member_ids = boundaries_to_run_ids(self._offsets)
        tokens, self._codes, token_counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        in_pivot = 2 * token_counts > len(sets)
        self.pivot = tokens[in_pivot]
        self._index_differences(member_ids, in_pivot)
        self._index_prefixes(member_ids, len(token_counts))

    def overlaps(self, member: int) -> np.ndarray:
        """Return the number of tokens that ``member`` shares with each member."""
        diff_tokens = self._differences[self._difference_offsets[member] :][
            : self._distances[member]
        ]
        postings = self._listed[
            concat_ranges(
                self._list_offsets[diff_tokens], self._list_lengths[diff_tokens]
            )
        ]
        n_missing = len(self.pivot) - self._pivot_overlaps[member]
        return (
            self._pivot_overlaps
            - n_missing
            + np.bincount(postings, minlength=len(self._sizes))
        )

    def linked_with(self, member: int) -> np.ndarray:
        """Return a mask of the members that meet the threshold with ``member``, itself included."""
        min_overlap = self._threshold.needed_overlap(self._sizes[member], self._sizes)
        return self.overlaps(member) >= min_overlap

    def core(self) -> np.ndarray:
        """Return a mask of the members so close to the pivot that any two such sets must match.

        This also holds for sets outside this index. The overlap of two sets is at least the pivot
        size minus the pivot tokens that each is missing, and a core member uses at most half of the
        slack in that bound.
        """
        min_overlap = self._threshold.needed_overlap(self._sizes, self._sizes)
        return 2 * self._pivot_overlaps - len(self.pivot) >= min_overlap

    def links(
        self, sides: np.ndarray | None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each member, the later members it matches, and the position in its own set of the
        first token shared with each. If ``sides`` is given, only match across join sides.
        """
        for member in range(len(self._sizes) - 1):
            is_match = self.linked_with(member)
            if sides is not None:
                is_match &= sides != sides[member]
            matches = np.flatnonzero(is_match[member + 1 :]) + member + 1
            if len(matches):
                prefix_length = self._threshold.prefix_length(self._sizes[member])
                rows = self._prefix_rows[
                    self._codes[self._offsets[member] :][:prefix_length]
                ]
                shared_positions = np.flatnonzero(rows)
                has_token = self._holds[rows[shared_positions]][:, matches]
                yield member, matches, shared_positions[has_token.argmax(axis=0)]

    def _index_differences(self, member_ids: np.ndarray, in_pivot: np.ndarray) -> None:
        """Index each member's symmetric difference with the pivot, by member and by token."""
        pivot = np.flatnonzero(in_pivot)
        is_pivot_entry = in_pivot[self._codes]
        present = np.zeros((len(self._sizes), len(pivot)), bool)
        present[
            member_ids[is_pivot_entry],
            (np.cumsum(in_pivot) - 1)[self._codes[is_pivot_entry]],
        ] = True
        self._pivot_overlaps = present.sum(axis=1)
        missing_rows, missing_cols = np.nonzero(~present)
        members = np.concatenate([missing_rows, member_ids[~is_pivot_entry]])
        tokens = np.concatenate([pivot[missing_cols], self._codes[~is_pivot_entry]])
        self._differences, self._listed = (
            tokens[members.argsort()],
            members[tokens.argsort()],
        )
        self._distances = np.bincount(members, minlength=len(self._sizes))
        self._list_lengths = np.bincount(tokens, minlength=len(in_pivot))
        self._difference_offsets = lengths_to_offsets(self._distances)
        self._list_offsets = lengths_to_offsets(self._list_lengths)

    def _index_prefixes(self, member_ids: np.ndarray, n_tokens: int) -> None:
        """Build a membership matrix for tokens in multiple prefixes. Other tokens map to row 0."""
        entries = concat_ranges(
            self._offsets[:-1], self._threshold.prefix_length(self._sizes)
        )
        is_shared = np.bincount(self._codes[entries], minlength=n_tokens) > 1
        self._prefix_rows = np.cumsum(is_shared) * is_shared
        self._holds = np.zeros((is_shared.sum() + 1, len(self._sizes)), bool)
        self._holds[self._prefix_rows[self._codes[entries]], member_ids[entries]] = True
