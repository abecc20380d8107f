"""Text cleaning and matching functions."""

import itertools
import operator
import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

from marketlake.functions.literals import ColumnOrName, as_column

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that providers use for missing values, matched case-insensitively.
MISSING_VALUE_MARKERS = ("nan", "<na>", "none", "null", "")
NOT_AVAILABLE = "N/A"

_PREFIXES = 8


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips spaces."""
    return btrim(text, lit(WHITE_SPACE))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text and return null if the result is empty."""
    return nullif(trimmed(text), lit(""))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a ticker or security identifier, returning null if it is blank."""
    return upper(trim_to_null(text))


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and replace each run of whitespace with a single space."""
    return trim(regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def clean_value(text: ColumnOrName, default: Column | str = NOT_AVAILABLE) -> Column:
    """Trim the text for display, replacing nulls and missing-value markers with ``default``."""
    value = trimmed(text)
    return when(~lower(value).isin(*MISSING_VALUE_MARKERS), value).otherwise(default)


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal keywords."""
    return reduce(operator.or_, (text.contains(keyword) for keyword in keywords))


def first_matching_keyword(text: Column, keywords: Iterable[str]) -> Column:
    """Return the first entry of ``keywords`` that the text contains, or null if none match."""
    return coalesce(*(when(text.contains(keyword), keyword) for keyword in keywords))


def equals_ignoring_case(text: ColumnOrName, value: str) -> Column:
    """Check whether the text equals ``value``, ignoring case.

    Also tests every case variant of the value's prefix to enable predicate pushdown: Parquet can
    skip row groups for literal prefixes, but not for a regex or for ``lower(column)``.
    """
    text = as_column(text)
    case_variants = [sorted({char, char.lower(), char.upper()}) for char in value]
    prefixes = [""]
    for chars in itertools.takewhile(
        lambda chars: len(prefixes) * len(chars) <= _PREFIXES, case_variants
    ):
        prefixes = [prefix + char for prefix in prefixes for char in chars]
    pattern = "".join(map(_alternation_pattern, case_variants))
    return reduce(operator.or_, map(text.startswith, prefixes)) & text.rlike(
        rf"\A{pattern}\z"
    )


def phrase_pattern(phrase: str) -> str:
    """Build a regex for a phrase that allows NFC or NFD accents and any whitespace between words."""

    def char_pattern(char: str) -> str:
        return _alternation_pattern(sorted({char, unicodedata.normalize("NFD", char)}))

    words = unicodedata.normalize("NFC", phrase).split()
    return f"[{WHITE_SPACE}]+".join("".join(map(char_pattern, word)) for word in words)


def normalize_unicode(text: ColumnOrName, form: str = "NFC") -> Column:
    """Apply Unicode normalization with a pandas UDF, since Spark has no built-in for it."""

    @pandas_udf(StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize(form)

    return normalize(text)


def _alternation_pattern(literals: Sequence[str]) -> str:
    escaped = "|".join(map(re.escape, literals))
    return f"(?:{escaped})" if len(literals) > 1 else escaped
