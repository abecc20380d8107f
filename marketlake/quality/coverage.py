"""Market coverage metrics for each table."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    lit,
    when,
    xxhash64,
)

from marketlake.concurrency import try_map_concurrently
from marketlake.functions.literals import quoted
from marketlake.functions.numbers import count_percentage, zero_if_null
from marketlake.functions.periods import find_period_columns
from marketlake.operators.columns import column_or_null
from marketlake.operators.union import tagged_union
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import WriteResult, replace_table

log = logging.getLogger(__name__)

# Minimum number of periods a statement needs to show a trend.
MIN_COMPLETE_PERIODS = 8
SAMPLE_PERIODS = 3

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error under 1%.
_HLL_LG_CONFIG_K = 14


def audit_coverage(
    spark: SparkSession,
    companies: Callable[[], DataFrame],
    financials: Callable[[], DataFrame],
    ratios: Callable[[], DataFrame],
) -> DataFrame:
    """Return a single row with the sizes of the three tables, the number of companies with and
    without financials and ratios, and the ROE and ROA null percentages.

    Each callable loads a table. Missing tables are logged, and metrics that depend on them are null.
    """
    readers = {"company": companies, "financial": financials, "ratio": ratios}
    tables, errors = try_map_concurrently(
        spark, lambda name: _select_coverage_columns(readers[name]()), readers
    )
    if not tables:
        raise RuntimeError(f"none of the tables could be opened: {errors}")
    per_ticker = (
        tagged_union(tables, "source")
        .groupBy("ticker")
        .agg(
            *(expr(f"count_if(source = '{name}') AS {name}") for name in readers),
            expr("count_if(source = 'ratio' AND roe IS NULL) AS no_roe"),
            expr("count_if(source = 'ratio' AND roa IS NULL) AS no_roa"),
        )
    )
    is_listed, has_financials, has_ratios = (col(name) > 0 for name in readers)
    metrics = {
        "companies": (count_if(is_listed), {"company"}),
        "financial_rows": (zero_if_null(F.sum("financial")), {"financial"}),
        "financial_tickers": (count_if(has_financials), {"financial"}),
        "ratio_rows": (zero_if_null(F.sum("ratio")), {"ratio"}),
        "ratio_tickers": (count_if(has_ratios), {"ratio"}),
        "with_financials": (
            count_if(is_listed & has_financials),
            {"company", "financial"},
        ),
        "with_ratios": (count_if(is_listed & has_ratios), {"company", "ratio"}),
        "missing_financials": (
            count_if(is_listed & ~has_financials),
            {"company", "financial"},
        ),
        "missing_ratios": (count_if(is_listed & ~has_ratios), {"company", "ratio"}),
        "roe_null_pct": (count_percentage(F.sum("no_roe"), F.sum("ratio")), {"ratio"}),
        "roa_null_pct": (count_percentage(F.sum("no_roa"), F.sum("ratio")), {"ratio"}),
    }
    return per_ticker.agg(
        *(
            when(lit(required_tables.isdisjoint(errors)), metric).alias(name)
            for name, (metric, required_tables) in metrics.items()
        )
    )


def find_uncovered_tickers(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the distinct tickers in ``companies`` that have no row in ``facts``."""
    dfs_by_side = {
        "company": companies.select("ticker"),
        "fact": facts.select("ticker"),
    }
    return (
        tagged_union(dfs_by_side, "side")
        .groupBy("ticker")
        .agg(expr("bool_and(side = 'company') AS uncovered"))
        .filter("uncovered")
        .select("ticker")
    )


def export_uncovered_tickers(
    companies: DataFrame, financials: DataFrame, lake: Lake
) -> WriteResult:
    """Export the sorted tickers that have no statements, as input for the next ingestion run."""
    uncovered_df = find_uncovered_tickers(companies, financials).orderBy("ticker")
    result = replace_table(uncovered_df, lake.export("missing_statements"))
    log.info("%d companies have no usable statements", result.written)
    return result


def collection_progress(sheets: DataFrame) -> DataFrame:
    """Return each ticker's sheet count, plus the count and a sample of the populated periods in
    its most complete sheet."""
    period_exprs = (
        f"if(count({quoted(n)}) > 0, '{n}', NULL)"
        for n in find_period_columns(sheets.columns)
    )
    populated_periods = array_compact(
        expr(f"array({', '.join(period_exprs)})").cast("array<string>")
    )
    per_ticker = (
        sheets.groupBy("ticker", "statement_type", "period", "backend", "retrieved_at")
        .agg(populated_periods.alias("names"))
        .groupBy("ticker")
        .agg(
            count("*").alias("sheets"),
            expr("max(struct(size(names) AS n, names)) AS best"),
        )
    )
    return per_ticker.select(
        "ticker",
        "sheets",
        col("best.n").alias("max_periods"),
        (col("best.n") >= MIN_COMPLETE_PERIODS).alias("complete"),
        array_join(F.slice("best.names", 1, SAMPLE_PERIODS), ", ").alias(
            "sample_periods"
        ),
    )


def report_progress(sheets: DataFrame, lake: Lake) -> WriteResult:
    """Write per-ticker collection progress and log the complete and incomplete ticker counts."""
    result = replace_table(
        collection_progress(sheets),
        lake.control("collection_progress"),
        complete=count_if("complete"),
        incomplete=count_if(~col("complete")),
    )
    complete = result.totals["complete"]
    incomplete = result.totals["incomplete"]
    log.info(
        "%d tickers reach %d periods and %d do not",
        complete,
        MIN_COMPLETE_PERIODS,
        incomplete,
    )
    return result


def estimate_table_cardinality(df: DataFrame, business_key: Sequence[str]) -> DataFrame:
    """Return a single row with the exact ``total_rows`` and approximate distinct ticker and key
    counts. Only HLL sketches are shuffled, so even the largest table costs a single scan.
    """
    return df.agg(
        count("*").alias("total_rows"),
        _estimate_distinct_count(["ticker"]).alias("approx_tickers"),
        _estimate_distinct_count(business_key).alias("approx_keys"),
    )


def _estimate_distinct_count(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so add null flags to keep (null, 1) and (1, null) from colliding.
    key_hash = xxhash64(*columns, *map(isnull, columns))
    return hll_sketch_estimate(hll_sketch_agg(key_hash, _HLL_LG_CONFIG_K))


def _select_coverage_columns(df: DataFrame) -> DataFrame:
    ratio_cols = [
        column_or_null(df, [n, f"{n}_pct"], "double").alias(n) for n in ("roe", "roa")
    ]
    return df.select("ticker", *ratio_cols)
