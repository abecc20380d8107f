"""Vectorized word tokenization and shingling, using arrays of 64-bit hashes."""

import string
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, sha2, unhex

from marketlake.functions.literals import ColumnOrName
from marketlake.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    boundaries_to_run_ids,
)

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Non-ASCII rules: remove invisible format characters, treat punctuation, symbols and spaces as word
# separators, and treat each character as a word in scripts written without spaces.
_NORMALIZATION_RULES = {
    r"\p{Cf}": "",
    r"[^\x00-\x7F\pL\pN\pM]": " ",
    r"[\p{Han}\p{Hiragana}\p{Katakana}]": r" \0 ",
}


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid bytes with U+FFFD so Python can decode it."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_key(text: ColumnOrName) -> Column:
    """Return a text's SHA-256 digest for use as a join key. Null and empty texts share a key."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False)


def extend_hash(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one element."""
    return (hashes ^ (hashes >> np.uint64(29))) * _HASH_MULTIPLIER + next_values


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text ``i`` is
    ``codes[offsets[i]:offsets[i + 1]]``. Each code indexes the distinct words' UTF-8
    ``spellings``, ``hashes`` and ``lengths``."""

    codes: np.ndarray
    offsets: np.ndarray
    spellings: list[bytes]
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool = False) -> "Words":
        """Split on ASCII whitespace and lowercase A-Z. ``fold_case`` case-folds all letters."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        encoded = word_lists.flatten().dictionary_encode()
        spellings = encoded.dictionary.to_numpy(zero_copy_only=False)
        if fold_case:
            spellings = map(str.casefold, spellings)
        spellings = list(map(str.encode, spellings))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )
        lengths = np.fromiter(map(len, spellings), np.int64, len(spellings))
        # Drop the empty strings produced by leading or trailing whitespace.
        codes = encoded.indices.to_numpy()
        offsets = word_lists.offsets.to_numpy()
        empty_indices = np.flatnonzero(lengths[codes] == 0)
        offsets = offsets - empty_indices.searchsorted(offsets)
        return cls(np.delete(codes, empty_indices), offsets, spellings, hashes, lengths)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize after normalizing case, typography and Unicode form and removing punctuation."""
        normalized = [unicodedata.normalize("NFKC", text) for text in texts.to_pylist()]
        texts = pa.array(normalized, pa.string())
        for pattern, replacement in _NORMALIZATION_RULES.items():
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        cleaned = [
            text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(texts)
        ]
        return cls.of(pa.array(cleaned, pa.binary()).view(pa.string()), fold_case=True)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offsets into them.

        A text shorter than ``width`` yields one shingle of all its words. A text with no words
        yields none.
        """
        word_counts = np.diff(self.offsets)
        padding = width - 1
        padded = np.zeros(len(self.codes) + padding * (len(word_counts) + 1), np.uint64)
        positions = np.arange(len(self.codes)) + padding * boundaries_to_run_ids(
            self.offsets
        )
        padded[positions] = self.hashes[self.codes]
        window_hashes = padded[: len(padded) - padding]
        for shift in range(1, width):
            window_hashes = extend_hash(
                window_hashes, padded[shift : shift + len(window_hashes)]
            )
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        starts = self.offsets[:-1] + padding * np.arange(len(word_counts))
        return window_hashes[concat_ranges(starts, shingle_counts)], lengths_to_offsets(
            shingle_counts
        )
