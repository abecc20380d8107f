"""Arrow batch slicing that bounds task memory by slice size rather than partition size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21


def compute_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return row slices that each hold at most ``size`` bytes, excluding their last text."""
    lengths = pc.binary_length(texts).to_numpy()
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    return [
        slice(*bounds)
        for bounds in pairwise(find_run_boundaries(starts // size).tolist())
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``compute_text_slices`` to ``column``."""
    for batch in batches:
        for row_slice in compute_text_slices(batch[column], size):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by integer keys so that no group spans two batches.

    Yields each batch with its group boundaries, as returned by ``find_run_boundaries``. The caller
    must bound the group size.
    """
    remainder = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        boundaries = find_run_boundaries(*(batch[key].to_numpy() for key in keys))[:-1]
        remainder = batch[boundaries[-1] :]
        if len(boundaries) > 1:
            yield batch[: boundaries[-1]], boundaries
    if remainder is not None:
        yield remainder, np.array([0, len(remainder)])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to offsets: their cumulative sum with a leading 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def boundaries_to_run_ids(boundaries: np.ndarray) -> np.ndarray:
    """Return the index of the run that each row belongs to."""
    return np.repeat(np.arange(len(boundaries) - 1), np.diff(boundaries))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
