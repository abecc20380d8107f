import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from marketlake.llm import queries
from marketlake.llm.automaton import BackoffAutomaton, NGrams, SmoothingConfig
from marketlake.llm.language_model import score_documents
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    sort_rows,
    read_sample_rows,
    split_words,
)
from tests.support import rows_of


def brute_force_scores(rows, is_held_out, smoothing):
    """Score each document with the recursive probability definition and in-memory n-gram counts."""
    tokenized_docs = [[" start", *split_words(text), " end"] for _, text in rows]
    counts = Counter(
        tuple(tokens[start : start + order])
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
        for order in range(1, smoothing.order + 1)
        for start in range(len(tokens) - order + 1)
    )
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (" start",)
    ]
    smoothed_total = sum(unigram_counts) + smoothing.added * (len(unigram_counts) + 1)

    def compute_probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + smoothing.added) / smoothed_total
        history_count = counts[ngram[:-1]]
        weight = smoothing.trust * history_count / (history_count + smoothing.prior)
        return weight * counts[ngram] / max(history_count, 1) + (
            1 - weight
        ) * compute_probability(ngram[1:])

    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        ends = range(2, len(tokens) + 1)
        ngrams = [tuple(tokens[max(end - smoothing.order, 0) : end]) for end in ends]
        in_vocab_count = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = (
            sum(math.log10(compute_probability(ngram[offset:])) for ngram in ngrams)
            for offset in (-1, 0)
        )
        yield doc_id, is_held_out(doc_id), len(ngrams), in_vocab_count, sum(
            unigram_counts
        ), *scores


def assert_scores(df, expected):
    actual, expected = rows_of(df.drop("perplexity")), sort_rows(expected)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.allclose(
        [row[5:] for row in actual], [row[5:] for row in expected], rtol=1e-10
    )


@pytest.mark.parametrize(
    ("smoothing", "block_bytes"),
    [
        (SmoothingConfig(), 2_000),
        (SmoothingConfig(4, 0.9, 3, 0.1), 1 << 22),
        (SmoothingConfig(order=1), 1 << 22),
    ],
)
def test_automaton_scores_match_brute_force(spark, smoothing, block_bytes):
    rng = random.Random(5)
    words = ["the"] * 6 + ["The", "a", "b", "c", "É", "é", "end", "</s>"]
    rows = [(n, " ".join(rng.choices(words, k=rng.randrange(300)))) for n in range(60)]
    rows += make_edge_case_rows()
    scored_df = score_documents(
        documents(spark, rows), col("doc_id") % 3 == 1, smoothing, block_bytes
    )
    assert_scores(
        scored_df,
        brute_force_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 3 == 1, smoothing
        ),
    )


def test_two_level_tree_aggregation_matches_brute_force(spark):
    rng = random.Random(6)
    smoothing = SmoothingConfig(order=2)
    rows = [
        (n, " ".join(rng.choices(["the", "a", "b", f"w{n}"], k=30))) for n in range(40)
    ]
    is_held_out = col("doc_id") % 3 == 1
    scored_df = score_documents(
        documents(spark, rows), is_held_out, smoothing, block_bytes=1, fan_in=4
    )
    assert_scores(
        scored_df, brute_force_scores(rows, lambda doc_id: doc_id % 3 == 1, smoothing)
    )


def test_conditional_probabilities_sum_to_one():
    # A single text, "a a b", between the start (0) and end (1) tokens; ID 4 is the unknown token.
    bigrams = NGrams(
        *np.array([[2, 2, 3, 1], [1, 1, 1, 1], [0, 2, 2, 3], [2, 2, 3, 1]])
    )
    automaton = BackoffAutomaton(
        np.array([1, 1, 2, 1, 0]), [bigrams], 4, 3, SmoothingConfig(order=2)
    )
    for history in (0, 2, 3, 4):
        log_probs = [
            automaton.traverse(np.array([history, word]))[1] for word in range(1, 5)
        ]
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_query_scores_all_documents_and_beats_unigram_baseline_on_held_out_set(
    spark, market
):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(market, "documents")
    ]
    expected = list(
        brute_force_scores(
            rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1, SmoothingConfig()
        )
    )
    assert_scores(queries.language_model_scores(spark, market.folder), expected)
    assert (
        sum(
            score - baseline
            for _, is_held_out, *_, baseline, score in expected
            if is_held_out
        )
        > 0
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert rows_of(untrained_scores_df) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]
    assert score_documents(documents(spark, []), lit(False)).isEmpty()
