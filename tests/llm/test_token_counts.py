import random
import struct

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from marketlake.llm import queries
from marketlake.llm.tables import get_tokenizer_path
from marketlake.llm.token_counts import PieceCounter, UnigramVocabulary, count_tokens
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    sort_rows,
    read_sample_rows,
)
from tests.support import rows_of


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.load(get_tokenizer_path("piece_bpe_32k.model"))


def build_reference_token_counter(vocabulary):
    """Return a function that counts tokens using the ``tokenizers`` unigram model."""
    min_score = min(vocabulary.scores.values())
    fallback_pieces = [
        (f"<0x{byte:02X}>", min_score) for byte in range(256 * vocabulary.byte_fallback)
    ]
    pieces = [("<unk>", min_score), *fallback_pieces, *vocabulary.scores.items()]
    tokenizer, normalize = Tokenizer(Unigram(pieces, 0, vocabulary.byte_fallback)), str
    if vocabulary.normalizer:
        normalize = sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.normalizer
        ).normalize
    return lambda text: len(tokenizer.encode(normalize(text or "")).ids)


def make_tied_paths_case(seed):
    """Return synthetic piece scores that often produce tied segmentations, and texts with
    out-of-vocabulary characters."""
    rng = random.Random(seed)
    pieces = ["".join(rng.choices("abcé▁", k=rng.randint(1, 4))) for _ in range(30)]
    texts = [
        "".join(rng.choices("aabbcé▁ x語", k=rng.randrange(30))) for _ in range(200)
    ]
    return {piece: -float(len(piece) + rng.randrange(2)) for piece in pieces}, texts


def serialize_unigram_model(scores):
    """Serialize a SentencePiece model to protobuf, with the text, score and type of each piece."""

    def encode_field(payload):
        return b"\x0a" + bytes([len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            encode_field(text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + bytes([0x18, piece_type])
        )

    return encode_piece("<unk>", 0, 2) + b"".join(
        encode_piece(*entry, 1) for entry in scores.items()
    )


@pytest.mark.parametrize("seed", range(20))
def test_ties_and_unknown_characters_match_reference_tokenizer(seed):
    scores, texts = make_tied_paths_case(seed)
    vocabulary = UnigramVocabulary(scores, byte_fallback=seed % 2 == 0)
    expected = list(map(build_reference_token_counter(vocabulary), texts))
    assert list(PieceCounter(vocabulary).count(texts)) == expected


def test_breaks_ties_by_longest_last_piece():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "abc": -3.0, "cd": -2.0}
    assert list(PieceCounter(UnigramVocabulary(scores)).count(["abcd"])) == [3]


@pytest.mark.parametrize("seed", range(10))
def test_loaded_unigram_model_counts_match_sentencepiece_encoder(tmp_path, seed):
    scores, texts = make_tied_paths_case(seed)
    (model_path := tmp_path / "made-up.model").write_bytes(
        serialize_unigram_model(scores)
    )
    encoded = sentencepiece.SentencePieceProcessor(model_file=str(model_path)).encode(
        texts
    )
    assert list(PieceCounter(UnigramVocabulary.load(model_path)).count(texts)) == list(
        map(len, encoded)
    )


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark, vocabulary):
    reference_counter = build_reference_token_counter(vocabulary)
    expected = sort_rows(
        (doc_id, reference_counter(text), len((text or "").encode()))
        for doc_id, text in make_edge_case_rows()
    )
    assert (
        rows_of(count_tokens(documents(spark, make_edge_case_rows()), vocabulary))
        == expected
    )
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_invalid_bytes_count_as_replacement_characters(spark, vocabulary):
    # Synthetic text that is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF62') AS text")
    assert rows_of(count_tokens(invalid_df, vocabulary)) == [
        (1, build_reference_token_counter(vocabulary)("a�b"), 3)
    ]


def test_token_counts_query_matches_reference_for_every_document(
    spark, market, vocabulary
):
    reference_counter = build_reference_token_counter(vocabulary)
    expected = sorted(
        (row["doc_id"], reference_counter(row["text"]))
        for row in read_sample_rows(market, "documents")
    )
    assert (
        rows_of(queries.token_counts(spark, market.folder), "doc_id", "n_tokens")
        == expected
    )
