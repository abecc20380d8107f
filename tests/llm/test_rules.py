import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from marketlake.llm import queries, sql
from marketlake.llm.rules import (
    RiskBound,
    apply_rules,
    binomial_cdf,
    calibrate_cutoffs,
    compute_text_metrics,
)
from tests.llm.support import (
    run_corpus_sql,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_table, get_physical_plan, rows_of, table

LABELS_SCHEMA = "doc_id bigint, good boolean"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_counts(text):
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_metrics_match_reference_without_python_udfs(spark):
    rng = random.Random(3)
    fragments = [
        "a",
        "A",
        "b ",
        "b ",
        " ",
        "\n",
        "\r",
        "#",
        "é\xa0",
        "\U0001f600",
        "<|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        "a a a",
        "a a a a",
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}",
        generate_text(3, 50),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    metrics_df = compute_text_metrics(documents(spark, rows), lit(None).cast("string"))
    expected = sort_rows(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert rows_of(metrics_df, "doc_id", *COUNT_COLUMNS) == expected
    assert "Python" not in get_physical_plan(metrics_df)


def test_quality_rules_query_matches_reference_sql(spark, market):
    result_df = queries.quality_rules(spark, market.folder)
    assert_same_table(
        result_df.select("doc_id", *COUNT_COLUMNS),
        run_corpus_sql(market, sql.TEXT_COUNTS_SQL),
    )
    assert result_df.filter("kept AND base_failed").isEmpty()


@pytest.mark.parametrize("chance", ["0.001", "0.05", "0.5"])
def test_binomial_cdf_matches_exact_values(spark, chance):
    p = Fraction(chance)
    cases = {
        (int(n * p * factor), n)
        for n in (0, 1, 60, 280, 1500)
        for factor in (0, 0.7, 1, 1.2)
    }
    cdf = binomial_cdf(col("k"), col("n"), float(p))
    for k, n, actual in (
        table(spark, "k bigint, n bigint", *cases).select("*", cdf).collect()
    ):
        expected = sum(
            math.comb(n, j) * p**j * (1 - p) ** (n - j) for j in range(k + 1)
        )
        assert actual == pytest.approx(float(expected), rel=1e-9, abs=1e-20)


@pytest.fixture(scope="module")
def strata(spark):
    """Return synthetic documents and labels in four strata. Bad documents contain symbols, as do
    a fifth of the good documents in the ``code`` stratum."""
    rows, labels = [], []
    for lang, count in [("en", 900), (None, 600), ("code", 300), ("rare", 20)]:
        for i in range(count):
            is_good = i % 4 > 0
            has_symbols = not is_good or (lang == "code" and i % 5 == 0)
            labels.append((len(rows), is_good))
            rows.append(
                (
                    len(rows),
                    generate_text(len(rows)).replace(
                        " ", "#*$ " if has_symbols else " "
                    ),
                    lang,
                )
            )
    labels += [labels[1], (1, False), (2, None), (None, True), (10**9, False)]
    documents_df = with_conflicting_columns(
        table(spark, "doc_id bigint, text string, lang string", *rows)
    )
    return documents_df, table(spark, LABELS_SCHEMA, *labels)


def test_cutoffs_apply_only_to_strata_certified_on_holdout(strata):
    result_df = apply_rules(*strata).selectExpr(
        "stratum", "doc_id % 4 > 0", "certified", "kept"
    )
    assert rows_of(result_df.distinct()) == [
        (None, False, True, False),
        (None, True, True, True),
        ("code", False, False, True),
        ("code", True, False, True),
        ("en", False, True, False),
        ("en", True, True, True),
        ("rare", False, False, True),
        ("rare", True, False, True),
    ]


def test_calibration_applies_bonferroni_correction(strata):
    documents_df, labels_df = strata
    cutoffs_by_stratum = {
        row.stratum: row
        for row in calibrate_cutoffs(
            compute_text_metrics(documents_df), labels_df, RiskBound(0.35)
        ).collect()
    }
    assert (
        cutoffs_by_stratum["code"].good_rejected > 0
        and cutoffs_by_stratum["code"].n_tests == 12
    )
    assert all(row.p_value <= 0.05 / 12 for row in cutoffs_by_stratum.values())
    # At this risk bound, the dozen good documents in "rare" would be enough to pass a single
    # test, but not after correcting for 12 tests.
    assert "rare" not in cutoffs_by_stratum


def test_apply_rules_uses_base_rules_without_labels_and_handles_empty_input(spark):
    result_df = apply_rules(
        documents(spark, make_edge_case_rows()), table(spark, LABELS_SCHEMA), lit("all")
    )
    expected = sort_rows(
        (doc_id, not compute_reference_counts(text)[-1])
        for doc_id, text in make_edge_case_rows()
    )
    assert rows_of(result_df, "doc_id", "kept") == expected
    assert apply_rules(
        documents(spark, []), table(spark, LABELS_SCHEMA, (1, True)), lit("all")
    ).isEmpty()
