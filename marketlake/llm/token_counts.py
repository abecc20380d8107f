"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds all pieces that end at each character. A Viterbi pass over the
matches tracks only the best score and its piece count, so no lattice or backtracking is needed.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, octet_length

from marketlake.functions.literals import ColumnOrName
from marketlake.llm.batches import lengths_to_offsets, compute_text_slices
from marketlake.llm.words import sanitize_utf8

# Unigram tokenizers score an unknown character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

_REMEMBERED_SEGMENTS = 1 << 19
_LONGEST_REMEMBERED = 64


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram model and their scores.

    With ``byte_fallback``, an unknown character counts as one token per UTF-8 byte. Without it, a
    run of unknown characters counts as one token. ``normalizer`` is a serialized SentencePiece
    model whose normalization rules are applied before tokenization.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def load(cls, path: str | Path) -> "UnigramVocabulary":
        """Load the normal pieces, scores and normalizer from a SentencePiece model file.

        The pieces are always treated as a unigram model. For a model trained with BPE, counts
        therefore reflect the highest-scoring segmentation rather than the BPE merges.
        """
        model_proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        normal_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in normal_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)), model_proto)


def count_tokens(documents_df: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``doc_id``, the full text's ``n_tokens`` and its UTF-8 ``n_bytes`` for each row.

    Both counts are 0 for null or empty text. Rows are counted independently, including duplicates
    and rows with a null id. Empty input produces empty output. No shuffle is required.
    """
    return documents_df.select(
        "doc_id",
        token_count("text", vocabulary).alias("n_tokens"),
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
    )


def token_count(text: ColumnOrName, vocabulary: UnigramVocabulary) -> Column:
    """Return the number of pieces in the highest-scoring segmentation of a text.

    Ties between paths ending at the same character are broken by the longest last piece, as in
    SentencePiece and ``tokenizers``. Scores are summed in double precision, as in ``tokenizers``.
    """

    @arrow_udf("bigint")
    def viterbi_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary)
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for text_slice in compute_text_slices(texts):
                counts[text_slice] = counter.count(texts[text_slice].to_pylist())
            yield pa.array(counts)

    return viterbi_count(sanitize_utf8(text))


class PieceCounter:
    """Counts the pieces in batches of texts.

    If two bytes are never adjacent within a piece, every segmentation has a boundary between them.
    Texts are split at those boundaries, so repeated segments (most words) are computed only once.
    """

    def __init__(self, vocabulary: UnigramVocabulary) -> None:
        scores = vocabulary.scores
        if not scores:
            raise ValueError("the vocabulary has no pieces")
        self._byte_fallback = vocabulary.byte_fallback
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._joinable = _build_byte_pair_mask(vocabulary)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._remembered = lru_cache(_REMEMBERED_SEGMENTS)(self._viterbi)
        self._normalize = str
        if vocabulary.normalizer:
            model = sentencepiece.SentencePieceProcessor(
                model_proto=vocabulary.normalizer
            )
            self._normalize = model.normalize

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of pieces in each text."""
        encoded = [self._normalize(text).encode() for text in texts]
        text_offsets = lengths_to_offsets(list(map(len, encoded)))
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        counts = [
            (
                self._remembered(text)
                if len(text) <= _LONGEST_REMEMBERED
                else self._viterbi(text)
            )
            for text in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        prefix_sums = lengths_to_offsets(
            np.array(counts, np.int64)[segments.indices.to_numpy()]
        )
        return np.diff(prefix_sums[boundaries.searchsorted(text_offsets)])

    def _viterbi(self, segment: str) -> int:
        # Matches are ordered by end position, longest first, so a strict comparison breaks ties.
        matches = self._automaton.iter(segment)
        if not self._characters.issuperset(segment):
            unknown_positions = (
                end for end, char in enumerate(segment) if char not in self._characters
            )
            fallbacks = ((end, (1, self._unknown, True)) for end in unknown_positions)
            matches = heapq.merge(matches, fallbacks, key=itemgetter(0))
        # The extra trailing entry in each list is a sentinel for the empty prefix, at index -1.
        best_scores = [-math.inf] * len(segment) + [0.0]
        counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if not is_unknown:
                    added_tokens = 1
                elif self._byte_fallback:
                    added_tokens = len(segment[end].encode())
                else:
                    added_tokens = not ends_with_unknown[end - 1]
                best_scores[end], ends_with_unknown[end] = score, is_unknown
                counts[end] = counts[end - length] + added_tokens
        return counts[-2]


def _build_byte_pair_mask(vocabulary: UnigramVocabulary) -> np.ndarray:
    """Build a mask of byte pairs that may occur in one token, indexed by ``256 * first + second``."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {
        pair for piece in vocabulary.scores for pair in pairwise(piece.encode())
    }:
        joinable[pair] = True
    if not vocabulary.byte_fallback:
        maybe_unknown_bytes = [
            byte
            for byte in range(256)
            if byte > 0x7F or chr(byte) not in vocabulary.scores
        ]
        joinable[np.ix_(maybe_unknown_bytes, maybe_unknown_bytes)] = True
    return joinable.ravel()
