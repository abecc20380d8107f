"""Tests that physical plans scale to large and skewed tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marketlake.analytics import queries as analytics
from marketlake.analytics.prices import compute_daily_returns
from marketlake.lookups import queries as lookups
from marketlake.operators.copies import check_id_uniqueness, drop_duplicate_rows
from marketlake.operators.groups import with_group_aggregates
from marketlake.operators.latest import latest_rows_with_ties
from marketlake.plans import answers, silver
from marketlake.plans.inputs import read_lines_and_rules
from marketlake.plans.measures import compute_financial_ratios
from marketlake.session import SKEW_JOIN_SETTINGS
from tests.support import (
    count_aggregated_rows,
    get_final_plan,
    rows_of,
    settings,
    count_shuffled_rows,
)

# Lower the thresholds so that AQE plans a few megabytes as it would terabytes by default.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def test_ratios_use_one_scan_and_one_shuffle(spark, small_market):
    plan = get_final_plan(
        compute_financial_ratios(*read_lines_and_rules(spark, small_market.folder))
    )
    assert [plan.count(node) for node in ("FileScan", "Exchange", "HashAggregate")] == [
        1,
        1,
        2,
    ]


def test_lookup_pushes_down_ticker_and_period_filters(spark, small_market):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(lookups.statement_lookup(spark, small_market.folder))
    assert (
        "StartsWith(ticker,ZQX)" in plan and "StartsWith(report_period,2026-Q1)" in plan
    )


def test_price_risk_uses_one_scan_and_partial_aggregation(spark, small_market):
    plan = get_final_plan(analytics.price_risk(spark, small_market.folder))
    assert plan.count("FileScan") == 1 and "partial_max" in plan


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_group_aggregates(df, ["key"], total=F.sum("id")),
        lambda df: latest_rows_with_ties(df, ["key"], ["version"]),
    ],
    ids=["group totals", "rows of the latest version"],
)
def test_skewed_key_is_split_across_tasks(spark, operator):
    skewed_df = spark.range(150_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key", "int(id > 0) AS version"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert "skew=true" in get_final_plan(operator(skewed_df))


@pytest.mark.parametrize(
    "choose",
    [
        answers.newest_statements,
        lambda sheets_df: answers.filter_selected_responses(
            sheets_df, answers.resolve_provider_failover(sheets_df)
        ).distinct(),
    ],
    ids=["newest statements", "chosen answers"],
)
def test_statement_rows_are_shuffled_once_unless_a_response_is_skewed(spark, choose):
    def make_sheets_df(ticker_expr):
        return spark.range(150_000, numPartitions=8).selectExpr(
            "id AS row_id",
            f"string({ticker_expr}) AS ticker",
            "if(id < 0, '', 'ratio') AS statement_type",
            "if(id < 0, '', 'year') AS period",
            "if(id < 0, '', 'KBS') AS backend",
            "timestamp_seconds(least(id, 0)) AS retrieved_at",
            "id / 7 AS y2025",
        )

    with settings(spark, LARGE_SCALE_SETTINGS | SKEW_JOIN_SETTINGS):
        assert count_shuffled_rows(choose(make_sheets_df("id % 1000"))) < 1.2 * 150_000
        assert "skew=true" in get_final_plan(
            choose(make_sheets_df("if(id % 3 = 0, 0, id % 1000)"))
        )


def make_price_bars(spark, row_count, ticker_expr="id DIV 500"):
    """Generate daily price bars; by default, each bar appears in two fetches."""
    return spark.range(row_count, numPartitions=8).selectExpr(
        "id AS row_id",
        f"string({ticker_expr}) AS ticker",
        "timestamp_seconds(id % 250 * 86400) AS time",
        "double(id % 11) AS close",
        "timestamp_seconds(id DIV 250 % 2) AS retrieved_at",
        "string(id DIV 250 % 2) AS document_id",
    )


def test_corporate_rows_are_shuffled_once_unless_a_ticker_is_skewed(spark):
    def get_distinct_latest_rows(df):
        return answers.get_latest_documents(
            df, df.select("ticker").distinct()
        ).distinct()

    with settings(spark, LARGE_SCALE_SETTINGS | SKEW_JOIN_SETTINGS):
        assert (
            count_shuffled_rows(
                get_distinct_latest_rows(make_price_bars(spark, 20_000))
            )
            < 1.1 * 20_000
        )
        skewed_df = make_price_bars(spark, 90_000, "if(id % 3 = 0, 0, id % 1000)")
        assert "skew=true" in get_final_plan(get_distinct_latest_rows(skewed_df))


def test_silver_deduplication_skips_shuffle_when_ids_are_unique(spark):
    shares_df = silver.deduplicate_shares(make_price_bars(spark, 5_000))
    assert (count_shuffled_rows(shares_df), shares_df.count()) == (0, 5_000)


@pytest.mark.parametrize("row_id", [None, 0, 63, -1, -(2**63), 2**63 - 1])
def test_single_duplicate_is_dropped_for_any_row_id(spark, row_id):
    rows = [(row_id, "a"), (row_id, "a"), (1, "b"), (31, "c"), (64, "d")]
    input_df = spark.createDataFrame(rows, "row_id bigint, value string").coalesce(2)
    assert rows_of(drop_duplicate_rows(input_df)) == rows_of(input_df.distinct())


def test_silver_deduplication_avoids_full_aggregation_for_few_duplicates(
    spark, tmp_path
):
    prices_df = make_price_bars(spark, 20_000).withColumn(
        "dataset", lit("price_history")
    )
    prices_df.union(prices_df.filter("row_id % 500 = 7")).write.parquet(
        str(tmp_path / "prices")
    )
    # The master table stores `dataset` in the partition path, not in the data files.
    shares_df = silver.deduplicate_shares(
        spark.read.parquet(str(tmp_path / "prices"))
    ).drop("dataset")
    assert count_aggregated_rows(shares_df) < 0.05 * 20_000
    assert count_shuffled_rows(shares_df) < 1.05 * 20_000
    assert not any(node in get_final_plan(shares_df) for node in ("Sort", "Broadcast"))
    assert rows_of(shares_df) == rows_of(prices_df.drop("dataset"))


@pytest.mark.parametrize("row_id", ["NULL", "5"])
def test_skewed_row_id_is_split_across_tasks(spark, row_id):
    skewed_df = spark.range(150_000, numPartitions=8).selectExpr(
        f"if(id < 30000, {row_id}, id) AS row_id", "id DIV 2 AS value"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        deduplicated_df = drop_duplicate_rows(skewed_df)
        assert get_final_plan(deduplicated_df).count("skew=true") == 2
        assert deduplicated_df.count() == 135_000


@pytest.mark.parametrize("id_type", ["int", "bigint", "string"])
def test_drop_duplicate_rows_matches_distinct_on_edge_cases(spark, id_type):
    nan = float("nan")
    unique_rows = [(row_id, "a", -0.0, 1.5) for row_id in range(100, 200)]
    null_rows = (
        [(None, None, None, None)] * 2
        + [(None, "a", 1.0, 1.0)]
        + [(9, None, 1.0, 1.0)] * 2
    )
    duplicate_rows = [(-1, "a", nan, nan)] * 3 + [
        (2, "a", 0.0, -0.0),
        (2, "a", -0.0, 0.0),
    ]
    same_id_rows = [(30, "a", 1.0, None), (30, "a", None, 1.0), (30, "b", 1.0, None)]
    input_df = spark.createDataFrame(
        unique_rows
        + null_rows
        + duplicate_rows
        + same_id_rows
        + [(50, None, nan, -0.0)],
        f"row_id {id_type}, dataset string, `a.b` double, size float",
    ).coalesce(2)
    for group_columns in ([], ["dataset"]):
        actual_df = drop_duplicate_rows(
            input_df, ids=check_id_uniqueness(input_df, within=group_columns)
        )
        assert actual_df.schema == input_df.schema
        assert sorted(map(repr, actual_df.collect())) == sorted(
            map(repr, input_df.distinct().collect())
        )
    for empty_df in (input_df.limit(0), input_df.filter("dataset = 'absent'")):
        assert drop_duplicate_rows(empty_df).isEmpty()


def test_deduplicated_prices_produce_same_returns_with_one_shuffle(spark):
    prices_df = make_price_bars(spark, 5_000)
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert (
            count_shuffled_rows(compute_daily_returns(prices_df, has_copies=False))
            < 1.1 * 5_000
        )
    assert rows_of(compute_daily_returns(prices_df, has_copies=False)) == rows_of(
        compute_daily_returns(prices_df)
    )
