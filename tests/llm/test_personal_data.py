"""All addresses, numbers, names and keys in this module are synthetic test data."""

import hashlib
import random
import re

import numpy as np
import pytest

from marketlake.llm import queries
from marketlake.llm.personal_data import (
    find_base_spans,
    default_model,
    find_personal_data,
    fit_span_model,
    mask_personal_data,
)
from marketlake.llm.segments import FEATURE_BITS, Tokens
from marketlake.llm.semi_markov import SpanModel, forward_backward
from marketlake.llm.span_examples import ANCHOR_PATTERN, generate_synthetic_examples
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import rows_of, table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind in PATTERNS
        for match in re.finditer(PATTERNS[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def enumerate_labellings(entities, start=0):
    """Yield every combination of non-overlapping (first, end, kind) entities."""
    yield []
    for entity in entities:
        if entity[0] >= start:
            yield from (
                [entity, *rest] for rest in enumerate_labellings(entities, entity[1])
            )


def score_labelling(labelling, scores, transitions):
    adjacent_kinds = (
        (a[2], b[2]) for a, b in zip(labelling, labelling[1:]) if a[1] == b[0]
    )
    return sum(scores[entity] for entity in labelling) + sum(
        transitions[pair] for pair in adjacent_kinds
    )


@pytest.fixture(scope="module")
def model():
    return default_model()


def test_base_spans_match_reference_regexes():
    rng = random.Random(8)
    fragments = [
        *"..@@+- ()é\n",
        "a",
        "b.c",
        "1.",
        "0255.",
        "256",
        "4111",
        "1111",
        "7",
        "+49 ",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(20_000)
    ]
    assert [
        text for text in texts if find_base_spans(text) != find_reference_spans(text)
    ] == []
    assert {span.kind for text in texts for span in find_base_spans(text)} == set(
        PATTERNS
    )


def test_scans_long_non_matching_runs_in_linear_time():
    text = f"{'a' * 10**6}@ {'1' * 10**6} {'0' * 10**5}1.2.3.4"
    assert [span.kind for span in find_base_spans(text)] == ["ip"]


@pytest.mark.parametrize("seed", range(10))
def test_decode_returns_highest_scoring_labelling(seed):
    rng = np.random.default_rng(seed)
    weights = rng.normal(-0.1, 0.5, (1 << FEATURE_BITS, 2))
    transitions = rng.normal(0, 3, (2, 2))
    tokens = Tokens(text := "a 1-2 b\n3@c", ANCHOR_PATTERN)
    segments = tokens.candidates()
    segment_scores = weights[tokens.features(segments)].sum(axis=1)
    bounds = list(zip(segments.firsts, segments.ends))
    scores = {
        (*bounds[row], kind): score
        for (row, kind), score in np.ndenumerate(segment_scores)
    }
    best_labelling = max(
        enumerate_labellings(list(scores)),
        key=lambda labelling: score_labelling(labelling, scores, transitions),
    )
    expected = [
        ("xy"[kind], tokens.starts[first], tokens.ends[end - 1])
        for first, end, kind in best_labelling
    ]
    assert (
        SpanModel(("x", "y"), weights, transitions, ANCHOR_PATTERN).decode(text)
        == expected
    )


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    score_grid = rng.normal(size=(5, 2, 1, 2))
    transitions = rng.normal(size=(2, 2))
    score_grid[4, 1] = -1e9
    scores = {
        (start, start + length_idx + 1, k): score_grid[start, length_idx, 0, k]
        for start, length_idx, k in np.ndindex(5, 2, 2)
    }
    span_mass = np.zeros_like(score_grid)
    transition_mass = np.zeros((2, 2))
    total_mass = 0
    for labelling in enumerate_labellings(list(scores)):
        total_mass += (mass := np.exp(score_labelling(labelling, scores, transitions)))
        for (first, end, kind), next_entity in zip(
            labelling, [*labelling[1:], (None, None, 0)]
        ):
            span_mass[first, end - first - 1, 0, kind] += mass
            transition_mass[kind, next_entity[2]] += mass * (next_entity[0] == end)
    log_marginals, transition_expectations = forward_backward(score_grid, transitions)
    assert np.exp(log_marginals) == pytest.approx(span_mass / total_mass)
    assert transition_expectations == pytest.approx(transition_mass / total_mass)


def test_predicts_boundaries_and_kinds_of_held_out_entities(model):
    examples = list(enumerate(generate_synthetic_examples(500, seed=1)))
    predicted_spans = {
        (i, span) for i, example in examples for span in model.decode(example.text)
    }
    true_spans = {(i, span) for i, example in examples for span in example.spans}
    assert len(predicted_spans & true_spans) > 0.97 * max(
        len(predicted_spans), len(true_spans)
    )


def test_model_finds_additional_spans_without_false_positives(spark, model):
    entities = [
        ("email", "jo.roe@example.com", True),
        ("email", "joroe [at] example [dot] org", False),
        ("phone", "(212) 555-0187", False),
        ("name", "Dr. Jo Roe", False),
        ("card", "4111 1111 1111 1111", True),
        ("ssn", "078-05-1120", False),
    ]
    text = (
        generate_text(1, 30_000)
        + " \U0001f600\n"
        + " and then ".join(value for _, value, _ in entities)
    )
    non_pii_text = (
        "Licensed under version 2.0 on 2024-05-17 at 10:30, for $12.50 or 1,200 points."
    )
    rows = [(1, text), (2, non_pii_text), (3, "1 2 " * 5_000), *make_edge_case_rows()]
    result_rows = find_personal_data(documents(spark, rows), model).collect()
    spans_by_doc = {row.doc_id: row.spans for row in result_rows if row.spans}
    assert len(result_rows) == len(rows) and list(spans_by_doc) == [1]
    assert [
        (span.kind, text[span.start : span.end], span.base) for span in spans_by_doc[1]
    ] == entities
    assert find_personal_data(documents(spark, []), model).isEmpty()


def test_masking_replaces_only_detected_spans(spark, model):
    pii_text = 'é token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0" or +4222222222222, a@b.io'
    input_df = documents(spark, [(1, pii_text), *make_edge_case_rows()]).selectExpr(
        "*", "5L AS n_chars"
    )
    masked_df = mask_personal_data(input_df, model)
    rows = [(1, 'é token = "[SECRET]" or [PHONE], [EMAIL]'), *make_edge_case_rows()]
    expected = sort_rows(
        (doc_id, text, 5 if text is None else len(text)) for doc_id, text in rows
    )
    assert (masked_df.dtypes, rows_of(masked_df, "doc_id", "text", "n_chars")) == (
        input_df.dtypes,
        expected,
    )


def test_fits_span_model_on_labelled_passages(spark):
    rows = [(f"badge B-{n} in room {n}", [("badge", 6, 11)]) for n in range(100, 400)]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    model = fit_span_model(table(spark, schema, *rows, (None, None)), max_examples=200)
    assert model.decode("see badge B-977 in room 12") == [("badge", 10, 15)]
    with pytest.raises(ValueError, match="no entity"):
        fit_span_model(table(spark, schema))


def test_fitted_model_detects_alphabetic_entities(spark):
    def make_greeting_example(seed):
        prefix = f"{generate_text(seed, seed % 4 + 1)} dear "
        name = generate_text(f"name {seed}", 2).title()
        return f"{prefix}{name}, {generate_text(-seed, 3)}", [
            ("name", len(prefix), len(prefix + name))
        ]

    schema = "text string, spans array<struct<kind string, start int, end int>>"
    model = fit_span_model(
        table(spark, schema, *map(make_greeting_example, range(300)))
    )
    rows = [
        (1, "hello dear Jo Roe, write soon"),
        (2, generate_text(2)),
        (3, "see 10.0.0.1"),
    ]
    masked_rows = rows_of(
        mask_personal_data(documents(spark, rows), model), "doc_id", "text"
    )
    assert masked_rows == [
        (1, "hello dear [NAME], write soon"),
        rows[1],
        (3, "see [IP]"),
    ]
    with pytest.raises(ValueError, match="anchor"):
        fit_span_model(table(spark, schema), anchor="[0-9]*")


def test_masks_credentials_without_digits(spark, model):
    secrets_by_template = {
        "then {} was used": "AKIA" + "QWERTYUIOPASDFGH",
        "push with {}, please": "ghp_" + "aBcDeFgHiJkLmNoPqRsTuVwXyZ",
        "log in with password={} today": "opensesame",
        'set pwd = "{}" first': "Swordfish",
    }
    non_pii_text = "Forgot your password? SLOVAKIA INTERNATIONALIZATION, a task-internationalization"
    rows = enumerate(
        [
            *(
                template.format(secret)
                for template, secret in secrets_by_template.items()
            ),
            non_pii_text,
        ]
    )
    masked_rows = rows_of(
        mask_personal_data(documents(spark, rows), model), "doc_id", "text"
    )
    assert masked_rows == list(
        enumerate(
            [
                *(template.format("[SECRET]") for template in secrets_by_template),
                non_pii_text,
            ]
        )
    )


def test_query_returns_base_span_counts_and_digest(spark, market):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(market, "documents")
    }
    for doc_id, *counts, digest, serialized_spans in queries.personal_data(
        spark, market.folder
    ).collect():
        text = texts.pop(doc_id)
        spans = sorted(find_reference_spans(text), key=lambda span: span[1])
        base_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in serialized_spans.split(",") if span in base_spans
        ] == base_spans
        assert serialized_spans.count("secret") == text.lower().count('token = "')
    assert not texts
