"""Score a corpus with a distributed n-gram model trained on it, too large for a single machine.

Counts are sharded by n-gram hash and looked up in batches, as in Brants et al., "Large Language
Models in Machine Translation" (2007). Each block of a few megabytes of text sends its distinct
n-grams and their local training counts to the shards. Each shard sums the counts and responds with
the totals in request order. The block then builds and traverses only the part of the automaton that
its own texts can reach. Nothing is pruned or broadcast, and an n-gram is shuffled once per block
regardless of its frequency. If there are too many blocks for one task to receive all requests, they
are merged by tree aggregation through relays, and the totals are fanned back out to the blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
    zeroifnull,
)

from marketlake.llm.automaton import BackoffAutomaton, NGrams, SmoothingConfig
from marketlake.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    slice_batches,
)
from marketlake.llm.tables import write_staging_table
from marketlake.llm.words import Words, extend_hash, sanitize_utf8
from marketlake.parameters import require_between
from marketlake.sources.parquet import WriteResult
from marketlake.sources.scratch import release_materialized

BLOCK_BYTES = 1 << 22
SHARD_TOKENS = 1 << 20
FAN_IN = 1 << 16

# Boundary tokens wrap every text. Their names contain a space, so they cannot clash with a word.
_START, _END = 0, 1
_BOUNDARY_TOKEN_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(name) for name in (b" start", b" end")], np.uint64
)

_BLOCK_SCHEMA = """doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, hashes binary,
    tokens binary, n_tokens bigint, n_training bigint"""
_REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
_RESPONSE_SCHEMA = "block bigint, shard bigint, counts binary, n_seen bigint"
_SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""


def score_documents(
    documents: DataFrame,
    held_out: Column,
    smoothing: SmoothingConfig = SmoothingConfig(),
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, and score every row.

    A text is tokenized into its ASCII-lowercased words plus an end token; a null or empty text has
    only the end token. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, the log10 probabilities ``base_score`` (unigrams only) and
    ``score`` (full model), and the full model's ``perplexity``. To score a corpus against trusted
    reference texts, union the two and mark the corpus as held out.

    Duplicate rows are counted and scored once per occurrence. Without training rows every token has
    probability 1, and empty input returns an empty DataFrame. N-grams are identified by 64-bit
    hashes. Results do not depend on ``block_bytes`` or on ``fan_in``, the approximate maximum
    number of requests aggregated at once.
    """
    require_between("fan_in", fan_in, 2, 1 << 24)
    texts_df = documents.select(
        col("doc_id").cast("bigint"),
        (~held_out.eqNullSafe(True)).alias("training"),
        sanitize_utf8("text").alias("text"),
    )
    encoded_df = texts_df.mapInArrow(
        partial(_encode_blocks, block_bytes), _BLOCK_SCHEMA
    )
    blocks = write_staging_table(
        encoded_df.withColumn("block", monotonically_increasing_id()),
        "blocks",
        tokens=zeroifnull(F.sum("n_tokens")),
        training=zeroifnull(F.sum("n_training")),
    )
    unigrams, *higher_orders = [
        _look_up_ngram_counts(blocks, order, fan_in)
        for order in range(1, smoothing.order + 1)
    ]
    responses_df = unigrams.rows
    for ngram_counts in higher_orders:
        responses_df = responses_df.unionByName(ngram_counts.rows)
    # Exclude the start token from the vocabulary: it is counted as a unigram but never predicted.
    n_tokens = blocks.totals["training"]
    n_types = max(unigrams.totals["seen"] - 1, 0)

    def score_cogroup(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_block(block, responses, n_tokens, n_types, smoothing)

    cogrouped = blocks.rows.groupBy("block").cogroup(responses_df.groupBy("block"))
    scores_df = write_staging_table(
        cogrouped.applyInArrow(score_cogroup, _SCORE_SCHEMA), "scores"
    ).rows
    for staged_table in (blocks, unigrams, *higher_orders):
        release_materialized(staged_table)
    return scores_df.withColumn("perplexity", expr("power(10, -score / n_tokens)"))


class _TokenBlock:
    """A block of documents as one flat token array, dictionary-encoded against its word hashes."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row: int) -> None:
        self.hashes = np.frombuffer(rows["hashes"][row].as_py(), np.uint64)
        self.tokens = _decompress_ints(rows["tokens"][row].as_py())
        self.lengths = rows["lengths"][row].values.to_numpy()
        self.training = rows["training"][row].values.to_numpy(zero_copy_only=False)
        self.starts = lengths_to_offsets(self.lengths)[:-1]

    def grams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram keys, the end position of each n-gram occurrence, and
        the index of each occurrence's key."""
        ends = concat_ranges(
            self.starts + order - 1, np.maximum(self.lengths - order + 1, 0)
        )
        if order == 1:
            keys, key_indices = np.unique(self.hashes, return_inverse=True)
            return keys, ends, key_indices[self.tokens]
        keys = self.hashes[self.tokens[ends - order + 1]]
        for lag in reversed(range(order - 1)):
            keys = extend_hash(keys, self.hashes[self.tokens[ends - lag]])
        keys, key_indices = np.unique(keys, return_inverse=True)
        return keys, ends, key_indices


def _look_up_ngram_counts(blocks: WriteResult, order: int, fan_in: int) -> WriteResult:
    """Look up the training counts of each block's n-grams of one order, per block and shard."""
    shuffle_partitions = int(
        blocks.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(shuffle_partitions, blocks.totals["tokens"] // SHARD_TOKENS)
    requests_df = blocks.rows.mapInArrow(
        partial(_build_count_requests, order, n_shards), _REQUEST_SCHEMA
    )
    responses_df = _resolve_requests(requests_df, blocks.written, fan_in)
    total_seen = zeroifnull(F.sum("n_seen"))
    return write_staging_table(
        responses_df.withColumn("order", lit(order)), "counts", seen=total_seen
    )


def _resolve_requests(requests: DataFrame, n_blocks: int, fan_in: int) -> DataFrame:
    """Return one response per request. Each relay acts as a block at the next level of the tree."""
    if n_blocks <= fan_in:
        return requests.groupBy("shard").applyInArrow(
            _serve_count_requests, _RESPONSE_SCHEMA
        )
    n_relays = -(-n_blocks // fan_in)
    relay_requests = requests.withColumn(
        "relay", pmod(xxhash64("block"), lit(n_relays))
    )
    relay_requests = relay_requests.groupBy("shard", "relay")
    relay_responses = _resolve_requests(
        relay_requests.applyInArrow(_merge_requests, _REQUEST_SCHEMA), n_relays, fan_in
    )
    relay_responses = write_staging_table(relay_responses, "relayed").rows.groupBy(
        "shard", "block"
    )
    return relay_requests.cogroup(relay_responses).applyInArrow(
        _fan_out_response, _RESPONSE_SCHEMA
    )


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, size=block_bytes):
        words = Words.of(batch["text"])
        n_words = np.diff(words.offsets)
        doc_offsets = lengths_to_offsets(n_words + 2)
        tokens = np.full(doc_offsets[-1], _END)
        tokens[doc_offsets[:-1]] = _START
        tokens[concat_ranges(doc_offsets[:-1] + 1, n_words)] = words.codes + len(
            _BOUNDARY_TOKEN_HASHES
        )
        is_training = batch["training"].to_numpy(zero_copy_only=False)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "training": [is_training],
                "lengths": [np.diff(doc_offsets)],
                "hashes": [
                    np.concatenate([_BOUNDARY_TOKEN_HASHES, words.hashes]).tobytes()
                ],
                "tokens": [_compress_ints(tokens)],
                "n_tokens": [len(tokens)],
                "n_training": [(n_words + 1)[is_training].sum()],
            }
        )


def _build_count_requests(
    order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            block = _TokenBlock(batch, row)
            keys, ends, key_indices = block.grams(order)
            if not len(keys):
                continue
            is_training = np.repeat(block.training, block.lengths)[ends]
            counts = np.bincount(key_indices[is_training], minlength=len(keys))
            # Keys are range-partitioned, so responses sorted by shard are also sorted by key.
            shards = ((keys >> np.uint64(32)).view(np.int64) * n_shards) >> 32
            boundaries = find_run_boundaries(shards)
            shard_slices = [slice(*bounds) for bounds in pairwise(boundaries.tolist())]
            yield pa.record_batch(
                {
                    "block": np.full(len(shard_slices), block_id),
                    "shard": shards[boundaries[:-1]],
                    "keys": [
                        keys[shard_slice].tobytes() for shard_slice in shard_slices
                    ],
                    "counts": [
                        _compress_ints(counts[shard_slice])
                        for shard_slice in shard_slices
                    ],
                }
            )


def _serve_count_requests(requests: pa.Table) -> pa.Table:
    key_indices, keys = pd.factorize(_get_requested_keys(requests))
    totals = _sum_request_counts(requests, key_indices, len(keys))
    return _build_responses(requests, totals[key_indices], np.count_nonzero(totals))


def _merge_requests(requests: pa.Table) -> pa.Table:
    keys, key_indices = np.unique(_get_requested_keys(requests), return_inverse=True)
    return pa.table(
        {
            "block": requests["relay"][:1],
            "shard": requests["shard"][:1],
            "keys": [keys.tobytes()],
            "counts": [
                _compress_ints(_sum_request_counts(requests, key_indices, len(keys)))
            ],
        }
    )


def _fan_out_response(requests: pa.Table, answer: pa.Table) -> pa.Table:
    _, key_indices = np.unique(_get_requested_keys(requests), return_inverse=True)
    totals = _decompress_ints(answer["counts"][0].as_py())
    return _build_responses(requests, totals[key_indices], answer["n_seen"][0].as_py())


def _get_requested_keys(requests: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(requests["keys"].to_pylist()), np.uint64)


def _sum_request_counts(
    requests: pa.Table, key_indices: np.ndarray, n_keys: int
) -> np.ndarray:
    totals = np.zeros(n_keys, np.int64)
    np.add.at(
        totals,
        key_indices,
        np.concatenate(list(map(_decompress_ints, requests["counts"].to_pylist()))),
    )
    return totals


def _build_responses(requests: pa.Table, counts: np.ndarray, n_seen: int) -> pa.Table:
    """Split ``counts`` into one response per request. Only the first response holds ``n_seen``."""
    keys_per_request = (
        pc.binary_length(requests["keys"]).to_numpy() // np.uint64().itemsize
    )
    return pa.table(
        {
            "block": requests["block"],
            "shard": requests["shard"],
            "counts": list(
                map(
                    _compress_ints,
                    np.split(counts, lengths_to_offsets(keys_per_request)[1:-1]),
                )
            ),
            "n_seen": np.pad([n_seen], (0, len(requests) - 1)),
        }
    )


def _score_block(
    rows: pa.Table,
    responses: pa.Table,
    n_tokens: int,
    n_types: int,
    smoothing: SmoothingConfig,
) -> pa.Table:
    block = _TokenBlock(rows, 0)
    responses = responses.sort_by([("order", "ascending"), ("shard", "ascending")])
    counts = np.concatenate(
        [_decompress_ints(packed) for packed in responses["counts"].to_pylist()]
    )
    keys, key_indices = np.unique(block.hashes, return_inverse=True)
    word_counts = counts[key_indices]
    counts = counts[len(keys) :]
    higher_orders, lower_order_ids = [], block.tokens
    for order in range(2, smoothing.order + 1):
        keys, ends, key_indices = block.grams(order)
        end_by_key = np.empty(len(keys), np.int64)
        end_by_key[key_indices] = ends
        ngram_counts, counts = np.split(counts, [len(keys)])
        higher_orders.append(
            NGrams(
                block.tokens[end_by_key],
                ngram_counts,
                lower_order_ids[end_by_key - 1],
                lower_order_ids[end_by_key],
            )
        )
        lower_order_ids = np.zeros_like(lower_order_ids)
        lower_order_ids[ends] = key_indices
    automaton = BackoffAutomaton(
        word_counts, higher_orders, n_tokens, n_types, smoothing
    )

    def sum_per_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.where(block.tokens == _START, 0, values), block.starts
        )

    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "held_out": ~block.training,
            "n_tokens": block.lengths - 1,
            "n_known": sum_per_document(word_counts[block.tokens] > 0),
            "train_tokens": np.full(len(block.lengths), n_tokens),
            "base_score": sum_per_document(automaton.word_weights[block.tokens]),
            "score": sum_per_document(automaton.traverse(block.tokens)),
        }
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, since the high planes are nearly constant."""
    byte_width = max(-(-int(values.max()).bit_length() // 8), 1)
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : len(planes)] = planes.T
    return values.view("<i8").ravel()
