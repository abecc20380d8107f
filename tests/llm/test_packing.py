import json
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import queries
from marketlake.llm.byte_pairs import BytePairVocabulary
from marketlake.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_packing,
)
from marketlake.llm.tables import get_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import rows_of, table

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.load(get_tokenizer_path(queries.PACKING_VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.PACKING_VOCABULARY)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces, max_length):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


def test_token_ids_match_tokenizers_library(vocabulary, ids_of):
    rng = random.Random(6)
    fragments = [
        *" \n\t\r\xa0\x85\x1c　'sdé語1²!\0\U0001f600",
        "  ",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [" a".join(map(chr, range(start, 0xD800, 7))) for start in range(2)]
    texts += [" " * 1_100_000 + "x", "ab" * 100_000, "\n" * 100_001]
    encode = vocabulary.encoder()
    assert [text for text in texts if encode(text).tolist() != ids_of(text)] == []


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer_config = json.loads(
        get_tokenizer_path(queries.PACKING_VOCABULARY).read_text()
    )
    (tmp_path / "lowered.json").write_text(
        json.dumps({**tokenizer_config, "normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairVocabulary.load(tmp_path / "lowered.json")


def test_packing_plan_uses_worst_fit_decreasing():
    assert list(map(tuple, plan_packing({7: 2, 6: 1, 3: 2, 1: 1}, 10))) == [
        (7, 2, 0, 0),
        (6, 1, 0, 2),
        (3, 1, 6, 2),
        (3, 1, 7, 0),
        (1, 1, 7, 1),
    ]


def test_plan_size_is_bounded_and_equal_length_pieces_share_sequences():
    quotas = list(plan_packing({100: 10**12}, 1024))
    assert len(quotas) == 10 and {quota.size for quota in quotas} == {10**11}


def test_packed_sequences_round_trip_every_document(spark, vocabulary, ids_of):
    rows = [
        *make_edge_case_rows(),
        *((n, "a " * n) for n in range(58, 68)),
        *((n, "hot") for n in range(50)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), vocabulary, 64, 50256), 64
    )
    get_sequence_lengths(packed_df.collect(), 64)

    actual_pieces = Counter()
    for sequence in assemble_sequences(packed_df, 64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        actual_pieces.update(
            (p.doc_id, p.start, *ids[p.offset :][: p.length]) for p in sequence.pieces
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 50256]) for doc_id, text in rows]
    expected_pieces = (
        (doc_id, start, *ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )
    assert actual_pieces == Counter(expected_pieces)


def test_packing_is_independent_of_partitioning_and_preserves_extra_columns(spark):
    pieces_df = table(
        spark, PIECES_SCHEMA, *((n, 0, 1 + n * n % 16) for n in range(400))
    )
    wide_df = pack_pieces(with_conflicting_columns(pieces_df.repartition(5)), 16)
    narrow_df = pack_pieces(pieces_df.coalesce(1), 16)
    assert (
        rows_of(wide_df, *narrow_df.columns) == rows_of(narrow_df)
        and "a.b c" in wide_df.columns
    )


def test_rejects_invalid_lengths_and_handles_empty_input(spark, vocabulary):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(
            table(spark, PIECES_SCHEMA, (1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)),
            8,
        )
    assert pack_pieces(
        tokenize_and_split(documents(spark, []), vocabulary, 8, 0), 8
    ).isEmpty()


def test_query_packs_every_token_once_with_little_padding(spark, market, ids_of):
    pieces = queries.sequence_packing(spark, market.folder).collect()
    tokens_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_sample_rows(market, "documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = np.array(tokens_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids[piece.start :][: piece.length])
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert np.mean(get_sequence_lengths(pieces, 1024)) > 0.99 * 1024
