"""Generate candidate segments from a text and extract segment-level features."""

import re
import zlib
from dataclasses import dataclass

import numpy as np

from marketlake.llm.batches import lengths_to_offsets
from marketlake.llm.words import extend_hash

MAX_ENTITY_TOKENS = 16
FEATURE_BITS = 17

# An entity must contain the last character of an anchor match. This default allows any token.
ANY_TOKEN = r"\S"

_TOKEN = re.compile(r"[^\W_]+|\S|\n")
# Long alphabetic tokens with a capital after the first letter are treated as alphanumeric.
_ALPHABETIC_KEY = re.compile("(?=.[a-z]*+[A-Z])[A-Za-z]{16,}")
_LUHN_DOUBLED = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
# Newlines of padding on each side of the text, so the first and last tokens have context.
_MARGIN = 3


@dataclass(frozen=True)
class Segments:
    """Token ranges from ``firsts`` (inclusive) to ``ends`` (exclusive)."""

    firsts: np.ndarray
    ends: np.ndarray


class Tokens:
    """A text tokenized into alphanumeric runs, single symbols and newlines."""

    def __init__(self, text: str, anchor: str = ANY_TOKEN) -> None:
        padded = "\n" * _MARGIN + text + "\n" * _MARGIN
        matches = list(_TOKEN.finditer(padded))
        starts, ends = np.array([match.span() for match in matches]).T
        self.starts = starts - _MARGIN
        self.ends = ends - _MARGIN
        tokens = [match[0] for match in matches]
        token_features = {
            token: _extract_token_features(token) for token in set(tokens)
        }
        words, classes, shapes, is_large = np.array(
            list(map(token_features.get, tokens)), np.uint64
        ).T
        space_before = starts > np.roll(ends, 1)
        self._words = words
        self._classes = classes
        self._shapes = shapes
        self._spaced = space_before.astype(np.uint64)

        anchor_positions = [match.end() - 1 for match in re.finditer(anchor, padded)]
        self._anchors = np.searchsorted(
            anchor_positions, np.append(starts, len(padded))
        )
        self._breaks = lengths_to_offsets([token == "\n" for token in tokens])
        self._spaces = lengths_to_offsets(space_before)
        self._large = lengths_to_offsets(is_large.astype(bool))
        self._at_signs = lengths_to_offsets([token == "@" for token in tokens])
        self._worded = lengths_to_offsets(
            [token.isalnum() and not token.isdigit() for token in tokens]
        )

        char_values = np.frombuffer(padded.encode("utf-32-le"), "<u4") - np.uint32(
            ord("0")
        )
        digit_positions = np.flatnonzero(char_values < 10)
        digits = char_values[digit_positions].astype(np.int64)
        is_odd = np.arange(len(digit_positions)) % 2 == 1
        self._digits = digit_positions.searchsorted(np.append(starts, len(padded)))
        doubled = _LUHN_DOUBLED[digits]
        self._luhn = np.stack(
            [
                lengths_to_offsets(np.where(mask, digits, doubled))
                for mask in (is_odd, ~is_odd)
            ]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(self, start: int = 0, stop: int | None = None) -> Segments:
        """Return the single-line segments that begin in a token range and contain an anchor."""
        firsts = np.arange(len(self))[start:stop].repeat(MAX_ENTITY_TOKENS)
        ends = np.minimum(
            firsts + np.arange(len(firsts)) % MAX_ENTITY_TOKENS + 1, len(self)
        )
        has_anchor = self._anchors[ends] > self._anchors[firsts]
        is_valid = has_anchor & (self._breaks[ends] == self._breaks[firsts])
        return Segments(firsts[is_valid], ends[is_valid])

    def features(self, segments: Segments) -> np.ndarray:
        """Return each segment's hashed features as row indices into the weight matrix."""
        first = segments.firsts
        end = segments.ends
        last = segments.ends - 1
        words = self._words
        classes = self._classes
        shapes = self._shapes
        space_before = self._spaced

        def count_in_segment(prefix_sums: np.ndarray, max_count: int) -> np.ndarray:
            return np.minimum(prefix_sums[end] - prefix_sums[first], max_count)

        n_digits = count_in_segment(self._digits, 24)
        n_words = count_in_segment(self._worded, 3)
        n_spaces = np.minimum(self._spaces[end] - self._spaces[first + 1], 5)
        parity = self._digits[end] % 2
        n_at_signs = count_in_segment(self._at_signs, 2)
        checksum = (
            self._luhn[parity, self._digits[end]]
            - self._luhn[parity, self._digits[first]]
        )
        class_pattern = self._sequence(classes, segments)
        templates = [
            [end - first],
            [class_pattern],
            [class_pattern, count_in_segment(self._large, 1)],
            [self._sequence(shapes, segments)],
            [n_digits, checksum % 10 == 0, n_words],
            [n_spaces, n_at_signs, n_words],
            [
                np.log2(self.ends[last] - self.starts[first]).astype(int),
                n_spaces,
                n_digits > 0,
            ],
            [words[first]],
            [shapes[first], shapes[last]],
            [classes[first - 1], space_before[first], classes[first]],
            [classes[last], space_before[end], classes[end]],
            [
                space_before[first],
                classes[first - 1],
                space_before[first - 1],
                classes[first - 2],
            ],
            [space_before[end], classes[end], space_before[end + 1], classes[end + 1]],
            [classes[first], space_before[first + 1], end - first > 1],
            [classes[last], space_before[last], end - first > 1],
            [words[first - 1]],
            [words[first - 2], words[first - 1]],
            [words[first - 3], words[first - 2], words[first - 1]],
            [words[first - 2], words[first - 1], class_pattern],
            [words[first - 2], words[first - 1], end - first],
            [words[first - 3], words[first - 2], words[first - 1], end - first],
        ]
        feature_indices = np.empty((len(first), len(templates)), np.int64)
        for template_idx, parts in enumerate(templates):
            hashes = np.full(len(first), template_idx + 1, np.uint64)
            for part in (*parts, np.zeros(1)):
                hashes = extend_hash(hashes, part.astype(np.uint64))
            feature_indices[:, template_idx] = hashes >> np.uint64(64 - FEATURE_BITS)
        return feature_indices

    def _sequence(self, values: np.ndarray, segments: Segments) -> np.ndarray:
        """Hash each segment's token values together with the spacing between its tokens."""
        hashes = values[segments.firsts]
        for offset in range(1, MAX_ENTITY_TOKENS):
            active = np.flatnonzero(segments.firsts + offset < segments.ends)
            token_idx = segments.firsts[active] + offset
            hashes[active] = extend_hash(
                hashes[active], 2 * values[token_idx] + self._spaced[token_idx]
            )
        return hashes


def _extract_token_features(token: str) -> tuple[int, int, int, bool]:
    """Return a token's word, class and shape hashes, and whether it is a number above 255."""
    if token.isascii() and token.isdigit():
        word, token_class, shape = "9", "9", f"9:{min(len(token), 20)}"
    elif not token.isalnum():
        word = token_class = shape = token
    elif token.isalpha() and not _ALPHABETIC_KEY.fullmatch(token):
        word, token_class = token.lower(), "a"
        shape = "A" if token.isupper() else "Aa" if token.istitle() else "a"
    else:
        word, token_class = re.sub("[0-9]", "9", token[:4]), "a9"
        shape = f"{'A9' if token.isupper() else 'a9'}:{min(len(token) // 4, 10)}"
    is_large = token_class == "9" and (len(token) > 3 or int(token) > 255)
    return (
        *(zlib.crc32(feature.encode()) for feature in (word, token_class, shape)),
        is_large,
    )
