"""Load a byte-level BPE vocabulary from a ``tokenizers`` JSON file and encode with ``tiktoken``.

Both libraries produce the same token IDs for such a vocabulary. ``tiktoken`` does not track offsets
and needs a fraction of the time and memory.
"""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken

from marketlake.functions.text import WHITE_SPACE

# The byte-level pre-tokenizer's split pattern, applied before any merges. The original also splits
# off the last character of a whitespace run that precedes a word. That needs a lookahead, which
# would backtrack and overflow on long runs, so `encoder` splits the text there beforehand.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)

# Bytes that the tokenizer file stores as-is; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class BytePairVocabulary:
    """Token IDs keyed by token bytes, plus special tokens, which match anywhere in the text."""

    ranks: dict[bytes, int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "BytePairVocabulary":
        """Load a tokenizer file.

        Raises ``ValueError`` if it has a normalizer, uses a different pre-tokenizer, or has token
        IDs that are not in merge order.
        """
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        return cls(ranks, special_tokens)

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes text to token IDs. Build it once per task."""
        encoding = tiktoken.Encoding(
            "byte_pairs",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=self.special,
        )
        whitespace = f"[{WHITE_SPACE}]"
        non_word = "|".join([whitespace, r"\Z", *map(re.escape, self.special)])
        split_pattern = re.compile(f"{whitespace}{whitespace}(?!{non_word})")
        encode_chunk = partial(encoding.encode_to_numpy, allowed_special="all")

        def encode(text: str) -> np.ndarray:
            offsets = [
                0,
                *(match.end() - 1 for match in split_pattern.finditer(text)),
                len(text),
            ]
            return np.concatenate(
                [encode_chunk(text[start:end]) for start, end in pairwise(offsets)]
            )

        return encode


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or "merges" not in model
    ):
        return False
    if pre_tokenizer.get("add_prefix_space") or not pre_tokenizer.get(
        "use_regex", True
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)
