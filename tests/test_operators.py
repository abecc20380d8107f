import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, floor, last, row_number

from marketlake.operators import columns
from marketlake.operators.bounded import collect_dictionary_rows, top_n_rows
from marketlake.operators.graph import connected_components, resolve_roots
from marketlake.operators.groups import (
    exact_quantile,
    with_group_aggregates,
    with_sequence,
)
from marketlake.operators.latest import (
    earliest_per_key,
    latest_per_key,
    latest_rows_with_ties,
)
from marketlake.operators.union import tagged_union, union_by_name
from tests.support import make_timestamp, rows_of, table, collect_sorted_values


@pytest.fixture
def versions(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        ("b", 1, "x"),
        ("b", 1, "y"),
    ]
    return table(spark, "key string, version int, value string", *rows)


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_value(versions):
    latest_df = latest_per_key(versions, ["key"], ["version"])
    assert rows_of(latest_df) == [("a", 2, None), ("b", 1, "y")]


def test_earliest_per_key_sorts_nulls_first(versions):
    earliest_df = earliest_per_key(versions, ["key"], ["version"], ["value"])
    assert rows_of(earliest_df) == [("a", "undated"), ("b", "x")]


def test_latest_rows_with_ties_keeps_all_rows_of_latest_version(versions):
    assert collect_sorted_values(
        latest_rows_with_ties(versions, ["key"], ["version"]), "value"
    ) == [None, "x", "y"]


def test_find_column_matches_aliases_case_insensitively(spark):
    df = table(spark, "Ticker string, ` SYMBOL ` string")
    assert columns.find_column(df, ["symbol", "ticker"]) == " SYMBOL "
    with pytest.raises(ValueError, match=r"board.*Ticker"):
        columns.require_column(df, ["board"])


def test_normalize_column_names_keeps_first_duplicate(spark):
    df = spark.sql("SELECT 1 AS ` ROE`, 2 AS roe, 3 AS `P.E`")
    assert columns.normalize_column_names(df).first().asDict() == {"roe": 1, "p.e": 3}


def test_drop_empty_columns_drops_only_all_null_columns(spark):
    df = table(spark, "a string, b int, `c.d` int", ("", None, None), (None, None, 0))
    assert columns.drop_empty_columns(df).columns == ["a", "c.d"]
    assert columns.drop_empty_columns(df.limit(0)).columns == df.columns


def test_drop_empty_columns_keeps_column_populated_only_in_last_row(spark):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "if(id = 49999, 1, NULL) AS late"
    )
    assert columns.drop_empty_columns(df).columns == ["late"]


def test_union_casts_conflicting_types_to_string_and_preserves_nulls(spark):
    union_df = union_by_name(
        [
            table(spark, "x int, only double", (2019, 0.5), (None, None)),
            table(spark, "x timestamp", (make_timestamp(1),)),
            table(spark, "x array<string>", (["a"],)),
        ]
    )
    assert union_df.dtypes == [("x", "string"), ("only", "double")]
    assert collect_sorted_values(union_df, "x") == [
        None,
        "2019",
        "2026-06-01T00:00:00+00:00",
        '["a"]',
    ]


def test_tagged_union_tags_rows_with_their_source(spark):
    dfs_by_source = {
        "VCI": table(spark, "a string", ("x",)),
        "KBS": table(spark, "b string", ("y",)),
    }
    assert rows_of(tagged_union(dfs_by_source, "source")) == [
        ("KBS", None, "y"),
        ("VCI", "x", None),
    ]


def test_top_n_rows_are_numbered_in_order(spark):
    scores_df = spark.range(100).selectExpr("id", "nullif(id % 10, 0) AS score")
    assert rows_of(top_n_rows(scores_df, 2, "score", ["id"])) == [(1, 9, 9), (2, 19, 9)]
    assert top_n_rows(scores_df, 500, "score", ["id"]).count() == 90
    with pytest.raises(ValueError, match="at least 1"):
        top_n_rows(scores_df, 0, "score", ["id"])


def test_collect_dictionary_rows_raises_when_limit_is_exceeded(spark):
    assert len(collect_dictionary_rows(spark.range(3), "places", limit=3)) == 3
    with pytest.raises(ValueError, match="places has more than 3 rows"):
        collect_dictionary_rows(spark.range(4), "places", limit=3)


def test_group_aggregates_treat_null_as_a_grouping_key(spark):
    df = table(spark, "key string, n int", ("a", 1), (None, 2), (None, 3))
    assert collect_sorted_values(
        with_group_aggregates(df, ["key"], total=F.sum("n")), "total"
    ) == [1, 5, 5]
    assert collect_sorted_values(
        with_group_aggregates(df, [], total=F.sum("n")), "total"
    ) == [6, 6, 6]


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_bucketed_sequence_matches_single_window(spark, span):
    rng = random.Random(span)
    rows = [
        (key, n, rng.choice([None] * 6 + [n])) for key in "ab" for n in range(0, 300, 2)
    ]
    df = table(spark, "key string, n int, value int", *rows, ("only nulls", 1, None))
    window = Window.partitionBy("key").orderBy("n")
    expected_df = df.withColumns(
        {
            "position": row_number().over(window),
            "previous": last("value", True).over(window.rowsBetween(-1000, -1)),
            "following": first("value", True).over(window.rowsBetween(1, 1000)),
        }
    )
    actual_df = with_sequence(df, ["key"], "n", floor(col("n") / span), "value")
    assert rows_of(actual_df) == rows_of(expected_df)


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.95, 1.0])
def test_quantiles_are_exact_for_groups_of_any_size(spark, fraction):
    rng = np.random.default_rng(3)
    groups = {f"size {n}": rng.standard_cauchy(n) for n in [*range(1, 25), 60_000]}
    groups["mostly ties"] = rng.integers(0, 3, 30_000).astype(float)
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = table(
        spark, "name string, x double", *rows, ("size 1", None), ("only nulls", None)
    )
    expected = {name: np.quantile(values, fraction) for name, values in groups.items()}
    actual_df = exact_quantile(df, ["name"], "x", fraction)
    assert dict(rows_of(actual_df)) == pytest.approx(expected, rel=1e-9)


def test_connected_components_match_depth_first_search(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    edges += [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(2000, 2100)),
        (9000, 9000),
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    roots = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in roots:
                roots[node] = root
                stack += neighbours[node]
    actual_df = connected_components(table(spark, "a int, b int", *edges))
    assert rows_of(actual_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_resolve_roots_handles_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 70)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 103)]
    actual_df = resolve_roots(
        table(spark, "node int, parent int", *chain, *cycle_with_tail)
    )
    assert rows_of(actual_df) == [
        *((node, parent, 0, node) for node, parent in chain),
        *((node, parent, None, None) for node, parent in cycle_with_tail),
    ]


def test_graphs_without_edges_return_no_rows(spark):
    assert connected_components(table(spark, "a int, b int")).isEmpty()
    assert resolve_roots(table(spark, "node int, parent int")).isEmpty()
