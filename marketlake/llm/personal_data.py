"""Detect and mask personal data (PII) using four base regex detectors and a span model."""

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from marketlake.functions.literals import ColumnOrName, as_column
from marketlake.llm.batches import compute_text_slices
from marketlake.llm.segments import ANY_TOKEN
from marketlake.llm.semi_markov import Example, Span, SpanModel
from marketlake.llm.span_examples import (
    ANCHOR_PATTERN,
    generate_synthetic_examples,
    passes_luhn,
)
from marketlake.llm.words import sanitize_utf8

_DECODE_BATCH_SIZE = 1 << 18
_BASE_ANCHOR = "[0-9@]"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


# Maps each base kind to its regex and match validator. The first two patterns also consume or skip
# runs that cannot match, which avoids rescanning a long run from every position.
BASE_DETECTORS: dict[str, tuple[re.Pattern, Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda value: "@" in value,
    ),
    "ip": (
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        lambda value: all(map(_is_octet, value.split("."))),
    ),
    "card": (
        re.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda value: 12 <= len(_digits(value)) <= 19 and passes_luhn(_digits(value)),
    ),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


@cache
def default_model() -> SpanModel:
    """Return a model trained on synthetic examples. The first call takes a few seconds to fit it.

    In addition to other formats of the base kinds, it detects credentials (``secret``), social
    security numbers (``ssn``), bank accounts (``iban``), and names that follow a title (``name``).
    """
    return SpanModel.fit(generate_synthetic_examples(), ANCHOR_PATTERN)


def fit_span_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    max_chars: int = 2_000,
    anchor: str = ANY_TOKEN,
) -> SpanModel:
    """Fit a span model on passages with ``text`` and labelled ``spans`` (kind, start, end).

    Trains on a deterministic sample: the ``max_examples`` passages with the lowest hashes among
    those no longer than ``max_chars``. Rows with nulls are dropped, and a training set with no
    entities is rejected.

    By default any words can form an entity, such as a bare name. If every entity contains a match
    of some regex, pass it as ``anchor`` so that lines without a match are skipped. The regex must
    also be valid RE2 syntax.
    """
    if re.search(anchor, ""):
        raise ValueError("an anchor must match at least one character")
    eligible = (
        examples.select("text", "spans").dropna().where(F.length("text") <= max_chars)
    )
    sample = eligible.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    passages = [
        Example(text, [Span(s.kind, s.start, s.end) for s in spans])
        for text, spans in sample
    ]
    return SpanModel.fit(passages, anchor)


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its text, sorted by start, then kind.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``base``
    flag set if a base detector found it. Base spans are always kept, and different kinds may
    overlap. Model spans are added unless contained in a base span. Null or empty texts have no
    spans. Returns one row per input row, including duplicates and null ids, so empty input returns
    an empty DataFrame. Does not shuffle.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def personal_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_spans(texts, model), _SPANS_TYPE)

    return documents.select(
        "doc_id", personal_spans(sanitize_utf8("text")).alias("spans")
    )


def mask_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Mask PII in ``text`` and update ``n_chars`` if present, keeping all rows and columns."""
    masked = documents.withColumn("text", mask_text("text", model))
    if "n_chars" not in masked.columns:
        return masked
    length = F.length("text").cast(masked.schema["n_chars"].dataType)
    return masked.withColumn("n_chars", coalesce(length, "n_chars"))


def mask_text(text: ColumnOrName, model: SpanModel) -> Column:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Overlapping spans collapse into
    the first span's placeholder. Nulls and texts without spans are returned unchanged.
    """

    @arrow_udf("string")
    def mask_spans(texts: pa.Array) -> pa.Array:
        text_spans = zip(texts, _find_spans(texts, model))
        return pa.array(
            [
                _mask_spans(t.as_py(), spans) if spans else None
                for t, spans in text_spans
            ],
            pa.string(),
        )

    return coalesce(mask_spans(sanitize_utf8(text)), as_column(text))


def find_base_spans(text: str) -> list[Span]:
    """Return each base detector's valid leftmost matches. Invalid matches are not rescanned."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def _find_spans(
    texts: pa.Array, model: SpanModel
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the spans in each text. Every span lies on one line and contains an anchor, so only
    anchored lines are searched, concatenated into batches."""
    spans_by_row = [[] for _ in range(len(texts))]
    for lines in _batch_anchored_lines(
        texts, re.compile(f"{_BASE_ANCHOR}|{model.anchor}")
    ):
        row_indices, source_offsets, contents = zip(*lines)
        joined = "\n".join(contents)
        joined_offsets = list(
            accumulate((len(line) + 1 for line in contents), initial=0)
        )
        for (kind, start, end), is_base in _merge(
            find_base_spans(joined), model.decode(joined)
        ):
            line_idx = bisect_right(joined_offsets, start) - 1
            shift = source_offsets[line_idx] - joined_offsets[line_idx]
            spans_by_row[row_indices[line_idx]].append(
                (kind, start + shift, end + shift, is_base)
            )
    return spans_by_row


def _batch_anchored_lines(
    texts: pa.Array, anchor_re: re.Pattern
) -> Iterator[list[tuple[int, int, str]]]:
    """Yield size-bounded batches of (row index, offset in text, line) for lines with an anchor."""
    has_anchor = pc.match_substring_regex(texts, anchor_re.pattern)
    row_indices = pc.indices_nonzero(has_anchor).to_pylist()
    texts = texts.filter(has_anchor)
    lines, batch_chars = [], 0
    for text_slice in compute_text_slices(texts):
        for row_idx, text in zip(
            row_indices[text_slice], texts[text_slice].to_pylist()
        ):
            end = 0
            while match := anchor_re.search(text, end):
                start = text.rfind("\n", 0, match.start()) + 1
                end = text.find("\n", match.end())
                end = len(text) if end < 0 else end
                lines.append((row_idx, start, text[start:end]))
                batch_chars += end - start
                if batch_chars >= _DECODE_BATCH_SIZE:
                    yield lines
                    lines, batch_chars = [], 0
    if lines:
        yield lines


def _merge(base_spans: list[Span], model_spans: list[Span]) -> list[tuple[Span, bool]]:
    base_spans = sorted(base_spans, key=lambda span: span.start)
    starts = [span.start for span in base_spans]
    max_ends = list(accumulate((span.end for span in base_spans), max, initial=0))
    new_spans = [
        span
        for span in model_spans
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    ranks = {kind: rank for rank, kind in enumerate(BASE_DETECTORS)}
    spans = [(span, True) for span in base_spans] + [
        (span, False) for span in new_spans
    ]
    return sorted(
        spans, key=lambda entry: (entry[0].start, ranks.get(entry[0].kind, len(ranks)))
    )


def _mask_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
