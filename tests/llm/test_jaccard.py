import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from marketlake.llm import jaccard, queries, sql
from marketlake.llm.jaccard import PartitionSizes, drop_near_duplicates, jaccard_join
from marketlake.llm.meetings import group_partition_pairs, with_partition_counts
from marketlake.llm.skipping import (
    PivotOverlapIndex,
    Threshold,
    candidate_pair_mask,
    signature,
)
from marketlake.sources import scratch
from tests.llm.support import (
    run_corpus_sql,
    documents,
    replace_random_words,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_table, get_broadcast_row_counts, rows_of, settings


def brute_force_clusters(rows, shingle_words, similarity):
    def get_shingles(words):
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    sets = [get_shingles(split_words(text)) for _, text in rows]
    clusters = [{row} for row in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and Fraction(overlap, len(sets[a]) + len(sets[b]) - overlap) >= similarity
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for row in (merged := clusters[a] | clusters[b]):
                clusters[row] = merged
    min_doc_ids = [
        min({rows[row][0] for row in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return sort_rows(
        zip((doc_id for doc_id, _ in rows), map(len, sets), min_doc_ids, degrees)
    )


def make_near_duplicate_rows():
    """Build a large near-duplicate cluster, exact duplicates, a chain, a shared passage and edge cases."""
    chain_words = generate_text("chain", 140).split()
    texts = [
        replace_random_words(generate_text("hot", 100), seed, seed % 4)
        for seed in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 80, 5)]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(seed, seed)}"
        for seed in range(25)
    ]
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts),
        (3, generate_text("same id")),
        (None, generate_text("hot", 100)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "parts"),
    [
        (5, "0.8", PartitionSizes(entries=9, sets=7, shingles=900)),
        (3, "0.9", PartitionSizes()),
    ],
    ids=["split into small parts", "whole"],
)
def test_clusters_and_edge_counts_match_brute_force(
    spark, monkeypatch, width, similarity, parts
):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_KEYS", parts.entries)
    rows = make_near_duplicate_rows()
    joined_df = jaccard_join(documents(spark, rows), width, float(similarity), parts)
    assert rows_of(joined_df) == brute_force_clusters(rows, width, Fraction(similarity))


def test_counts_each_edge_once_with_empty_partitions(spark):
    rows = [(n, f"{generate_text(n // 2)} ending{n}") for n in range(40)]
    joined_df = jaccard_join(
        documents(spark, rows), parts=PartitionSizes(entries=1, sets=1)
    )
    assert rows_of(joined_df) == [(n, 77, n - n % 2, 1) for n in range(40)]


def make_overlapping_cluster_rows():
    """Build two overlapping clusters of close variants, looser variants and exact duplicates."""
    base_text = generate_text("crowd", 150)
    texts = [f"{base_text} ending{n}" for n in range(50)]
    texts += [
        f"{replace_random_words(base_text, 'sibling', 3)} ending{n}" for n in range(25)
    ]
    texts += [replace_random_words(base_text, seed, 1 + seed % 5) for seed in range(30)]
    return list(enumerate(texts + texts[::9]))


def test_dense_cluster_edge_counts_and_deduplication_match_brute_force(spark):
    rows = make_overlapping_cluster_rows()
    partition_sizes = PartitionSizes(entries=16, sets=12)
    expected = brute_force_clusters(rows, 5, Fraction("0.8"))
    assert (
        rows_of(jaccard_join(documents(spark, rows), parts=partition_sizes)) == expected
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), parts=partition_sizes
    )
    assert rows_of(deduplicated_df, "doc_id") == sorted(
        {(root,) for _, _, root, _ in expected}
    )


def test_broadcast_size_is_bounded(spark, monkeypatch):
    broadcast_row_counts, original_append_table = [], scratch.append_table

    def record_broadcasts_and_append(df, *args, **kwargs):
        broadcast_row_counts.extend(get_broadcast_row_counts(df))
        return original_append_table(df, *args, **kwargs)

    monkeypatch.setattr(scratch, "append_table", record_broadcasts_and_append)
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_KEYS", 4)
    rows = make_overlapping_cluster_rows()
    partition_sizes = PartitionSizes(entries=16, sets=12)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        broadcast_row_counts += get_broadcast_row_counts(
            drop_near_duplicates(documents(spark, rows), parts=partition_sizes)
        )
    assert 0 < max(broadcast_row_counts) <= 4


def test_settled_sets_pair_with_all_unsettled_sets_and_replicate_once_per_unsettled_partition(
    spark,
):
    sets_df = spark.range(400).selectExpr(
        "id DIV 200 AS token", "id AS set_id", "id >= 7 AS settled"
    )
    counted_df = with_partition_counts(
        sets_df, "token", PartitionSizes(entries=4).for_entries
    )
    partition_pairs = defaultdict(set)
    for set_id, partition_pair in rows_of(
        group_partition_pairs(counted_df, "token"), "set_id", "meeting"
    ):
        partition_pairs[set_id].add(partition_pair)
    assert sorted(partition_pairs) == list(range(200))
    assert all(
        partition_pairs[a] & partition_pairs[b] for a in range(7) for b in range(200)
    )
    assert all(len(partition_pairs[settled_id]) == 2 for settled_id in range(7, 200))


def test_query_matches_reference_sql(spark, market):
    expected = run_corpus_sql(market, sql.JACCARD_JOIN_SQL)
    assert_same_table(queries.jaccard_join(spark, market.folder), expected)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d"),
        (2, "A b c d e"),
        (2, "A b c d e"),
        (7, "a b c x"),
        (None, "a b c x"),
    ]
    input_df = documents(spark, [*rows, (8, None), (9, ""), (None, "alone")])
    deduplicated_df = drop_near_duplicates(input_df, shingle_words=1, similarity=0.8)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        (2, "A b c d e"),
        (7, "a b c x"),
        (8, None),
        (9, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def generate_random_sets(seed):
    rng = np.random.default_rng(seed)
    base_sets = [rng.choice(400, rng.integers(1, 60), replace=False) for _ in range(3)]
    perturbations = (rng.choice(400, rng.integers(8)) for _ in range(40))
    sets = [
        np.setxor1d(base_sets[i % 3], perturbation)
        for i, perturbation in enumerate(perturbations)
    ]
    return [tokens for tokens in sets if len(tokens)]


def brute_force_similar_pairs(sets, similarity):
    for (a, left), (b, right) in combinations(enumerate(sets), 2):
        intersection = np.intersect1d(left, right)
        if Fraction(len(intersection), len(np.union1d(left, right))) >= Fraction(
            str(similarity)
        ):
            yield a, b, intersection[0]


@pytest.mark.parametrize("seed", range(12))
def test_block_skipping_keeps_first_shared_token_of_every_similar_pair(seed):
    sets = generate_random_sets(seed)
    similarity = [0.5, 0.8, 0.9, 1.0][seed % 4]
    threshold = Threshold.of(similarity)
    entries = sorted(
        (token, len(tokens), position, set_id)
        for set_id, tokens in enumerate(sets)
        for position, token in enumerate(tokens[: threshold.prefix_length(len(tokens))])
    )
    tokens, sizes, positions, set_ids = np.array(entries).T
    signatures = np.array(
        [list(signature(sets[set_id])) for set_id in set_ids], np.uint8
    )
    mask = candidate_pair_mask(tokens, sizes, positions, signatures, threshold)
    required_entries = {
        (set_id, token)
        for *pair, token in brute_force_similar_pairs(sets, similarity)
        for set_id in pair
    }
    assert required_entries <= set(zip(set_ids[mask], tokens[mask])) and not mask.all()


@pytest.mark.parametrize("seed", range(12))
def test_pivot_overlap_index_matches_brute_force(seed):
    sets = generate_random_sets(seed)[:: 1 + 2 * (seed % 2)]
    index = PivotOverlapIndex(sets, Threshold.of(0.8))
    for set_id, tokens in enumerate(sets):
        assert list(index.overlaps(set_id)) == [
            len(np.intersect1d(tokens, s)) for s in sets
        ]
    actual_pairs = [
        (set_id, neighbor_id, sets[set_id][position])
        for set_id, neighbor_ids, positions in index.links(None)
        for neighbor_id, position in zip(neighbor_ids, positions)
    ]
    assert actual_pairs == list(brute_force_similar_pairs(sets, 0.8))


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9, 1.0])
def test_core_members_form_a_clique(similarity):
    rng = np.random.default_rng(0)
    sets = [np.setxor1d(np.arange(100), rng.choice(200, n // 2)) for n in range(160)]
    core_ids = np.flatnonzero(PivotOverlapIndex(sets, Threshold.of(similarity)).core())
    assert 2 <= len(core_ids) < len(sets)
    assert set(combinations(core_ids, 2)) <= {
        (a, b) for a, b, _ in brute_force_similar_pairs(sets, similarity)
    }
