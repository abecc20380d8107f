"""Pack tokenized documents into training sequences with shortest-pack-first histogram packing.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The plan is
computed from the histogram of piece lengths, whose size is independent of the corpus size. Each
piece is then assigned a slot in the plan by its rank among pieces of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from marketlake.functions.literals import quoted
from marketlake.llm.batches import lengths_to_offsets, concat_ranges, slice_batches
from marketlake.llm.byte_pairs import BytePairVocabulary
from marketlake.llm.quotas import Quota, assign_quotas
from marketlake.llm.tables import write_staging_table
from marketlake.llm.words import sanitize_utf8
from marketlake.parameters import require_between

MAX_SEQUENCE_LENGTH = 1 << 15

# Token ids are serialized as little-endian uint32, the layout that data loaders memory-map.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


class _PackingPattern(NamedTuple):
    """``count`` consecutive sequences, starting at id ``first``, with identical piece lengths."""

    used: int
    first: int
    count: int


def tokenize_and_split(
    documents: DataFrame, vocabulary: BytePairVocabulary, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of up to ``max_length`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each piece. A null or
    empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a null
    ``doc_id`` are processed like any other.
    """
    require_between("max_length", max_length, 1, MAX_SEQUENCE_LENGTH)
    texts = documents.select("doc_id", sanitize_utf8("text").alias("text"))
    return texts.mapInArrow(
        partial(_tokenize_and_split_batches, vocabulary, max_length, end_id),
        _PIECE_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, max_length: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` in that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. A length outside 1 to ``max_length``
    raises ``ValueError``. Other columns pass through one shuffle, so drop ``ids`` if only the
    layout is needed. Pieces of equal length are ordered by a hash of ``doc_id`` and ``start``, so
    the result is independent of partitioning. Empty input returns an empty DataFrame.
    """
    require_between("max_length", max_length, 1, MAX_SEQUENCE_LENGTH)
    pieces = write_staging_table(pieces.drop("sequence_id", "offset"), "pieces").rows
    valid_length = when(col("length").between(1, max_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {max_length}"
        )
    binned = pieces.select(
        struct("*").alias("piece"),
        col("length").alias("bin"),
        xxhash64("doc_id", "start").alias("salt"),
        struct("doc_id", "start").alias("order"),
    )
    return assign_quotas(binned, plan_packing(histogram, max_length)).select(
        *(f"piece.{quoted(name)}" for name in pieces.columns),
        col("number").alias("sequence_id"),
        col("target").alias("offset"),
    )


def assemble_sequences(packed: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``max_length``, the unpadded ``n_tokens``,
    and the ordered ``pieces``, which a trainer uses to mask cross-document attention.
    """
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part_ids: concat(acc, part_ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, max_length * ID_TYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def plan_packing(histogram: Mapping[int, int], max_length: int) -> Iterator[Quota]:
    """Assign piece lengths in descending order, each to the least-filled pattern that has room.

    Each quota places pieces of one length at the same offset in consecutive sequences. If no
    pattern has room, the minimum number of sequences needed for the remaining pieces of that length
    is opened. Each length adds at most two patterns, and a pattern holds at most ``max_length``
    pieces.
    """
    patterns, n_sequences = [], 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if patterns and patterns[0].used + length <= max_length:
                used, first, count = heapq.heappop(patterns)
            else:
                used = 0
                first = n_sequences
                count = -(-remaining // (max_length // length))
                n_sequences += count
            assigned = min(remaining, count)
            yield Quota(length, assigned, used, first)
            heapq.heappush(patterns, _PackingPattern(used + length, first, assigned))
            if assigned < count:
                heapq.heappush(
                    patterns, _PackingPattern(used, first + assigned, count - assigned)
                )
            remaining -= assigned


def _tokenize_and_split_batches(
    vocabulary: BytePairVocabulary,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = vocabulary.encoder()
    eos = np.array([end_id], ID_TYPE)
    for batch in slice_batches(batches):
        encoded = [encode(text) for text in batch["text"].to_pylist()]
        ids = np.concatenate(
            [part for tokens in encoded for part in (tokens, eos)], dtype=ID_TYPE
        )
        doc_tokens = np.array([len(tokens) + 1 for tokens in encoded])
        n_pieces = -(-doc_tokens // max_length)
        row_indices = np.repeat(np.arange(len(batch)), n_pieces)
        starts = concat_ranges(np.zeros_like(n_pieces), n_pieces) * max_length
        lengths = np.minimum(doc_tokens[row_indices] - starts, max_length)
        pieces = [
            piece.tobytes()
            for piece in np.split(ids, lengths_to_offsets(lengths)[1:-1])
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices).cast(pa.int64()),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[row_indices],
                "ids": pieces,
            }
        )
