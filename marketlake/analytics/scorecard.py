"""Analyst dashboard tables, with one row of key metrics per company."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.types import StructType

from marketlake.analytics.credit import with_rating
from marketlake.analytics.prices import compute_annualized_risk, compute_daily_returns
from marketlake.analytics.ratios import get_latest_ratios
from marketlake.analytics.valuation import (
    DISTRESS_MEASURES,
    with_dcf_value,
    with_altman_z_score,
)
from marketlake.operators.columns import column_or_null, conform_to_schema
from marketlake.operators.groups import with_rank
from marketlake.plans import gold
from marketlake.plans.measures import (
    Rules,
    latest_report_per_ticker,
    get_latest_measures,
)
from marketlake.plans.overviews import build_company_dimension
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import WriteResult, replace_table
from marketlake.sources.raw import CORPORATE_TABLES, SCHEMAS

log = logging.getLogger(__name__)

SCORECARD_TABLE = "market_scorecard"


def scorecard(
    overviews: DataFrame,
    ratios: DataFrame,
    prices: DataFrame,
    line_items: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return sector, rating, price risk, valuation and Z-score zone per company with an overview.

    Each input is scanned once and aggregated to one row per ticker, so the joins are
    co-partitioned and need no extra shuffle.
    """
    profiles = build_company_dimension(
        overviews, "company_name", "sector_level1", "market_cap"
    )
    reports = get_latest_measures(line_items, rules, DISTRESS_MEASURES)
    return _assemble_scorecard(profiles, reports, ratios, compute_daily_returns(prices))


def build_scorecard_from_gold(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build the ``scorecard`` using only the lake's gold tables, without pivoting line items."""
    profiles, reports, ratios, returns = _read_gold_inputs(spark, lake)
    return _assemble_scorecard(
        profiles, latest_report_per_ticker(reports, DISTRESS_MEASURES), ratios, returns
    )


def ranking(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rank companies by their latest return on equity, using only the lake's gold tables. The
    result includes each company's credit rating, volatility, DCF value and Z-score."""
    profiles, reports, ratios, returns = _read_gold_inputs(spark, lake)
    reports = latest_report_per_ticker(reports, [*DISTRESS_MEASURES, "roe_pct"])
    company_names = profiles.select("ticker", "company_name")
    companies = company_names.join(
        reports.withColumnRenamed("roe_pct", "reported_roe"), "ticker", "left"
    )
    scored = _with_scorecard_metrics(companies, ratios, returns)
    return with_rank(scored, "reported_roe", "roe_rank").selectExpr(
        "ticker",
        "company_name",
        "report_period",
        "reported_roe AS roe_pct",
        "roe_rank",
        "rating",
        "volatility",
        "intrinsic_value",
        "z_score",
    )


def write_scorecard(df: DataFrame, lake: Lake) -> WriteResult:
    """Overwrite the scorecard table in the gold layer."""
    result = replace_table(df, lake.gold(SCORECARD_TABLE))
    log.info("%s: %d companies", SCORECARD_TABLE, result.written)
    return result


def _read_gold_inputs(spark: SparkSession, lake: Lake) -> tuple[DataFrame, ...]:
    """Read profiles, reports and ratios from the gold layer and compute daily returns from its
    prices. Columns missing from the gold tables are filled with nulls."""

    def read_fact_table(dataset: str) -> DataFrame:
        df = gold.read_gold(spark, lake, gold.DATASET_TABLES[dataset])
        return conform_to_schema(
            df, StructType.fromDDL(SCHEMAS[CORPORATE_TABLES[dataset]])
        )

    profiles = gold.read_gold(spark, lake, gold.PROFILES)
    reports = gold.read_gold(spark, lake, gold.MEASURES)
    required_cols = {
        name: column_or_null(reports, [name], "double") for name in DISTRESS_MEASURES
    }
    returns = compute_daily_returns(read_fact_table("price_history"), has_copies=False)
    return (
        profiles,
        reports.withColumns(required_cols),
        read_fact_table("ratio_summary"),
        returns,
    )


def _assemble_scorecard(
    profiles: DataFrame, reports: DataFrame, ratios: DataFrame, returns: DataFrame
) -> DataFrame:
    companies = profiles.selectExpr(
        "ticker", "company_name", "sector_level1", "market_cap AS overview_market_cap"
    )
    return _with_scorecard_metrics(
        companies.join(reports, "ticker", "left"), ratios, returns
    ).selectExpr(
        "ticker",
        "company_name",
        "sector_level1",
        "overview_market_cap AS market_cap",
        "rating",
        "volatility",
        "sharpe",
        "intrinsic_value",
        "z_score",
        "zone",
    )


def _with_scorecard_metrics(
    companies: DataFrame, ratios: DataFrame, returns: DataFrame
) -> DataFrame:
    """Add rating, price risk, DCF value and Z-score to companies joined to their latest report."""
    latest_ratios = get_latest_ratios(ratios, ["debt_to_equity", "roe", "market_cap"])
    risk_metrics = compute_annualized_risk(returns)
    joined = companies.join(latest_ratios, "ticker", "left").join(
        risk_metrics, "ticker", "left"
    )
    scored = with_altman_z_score(with_dcf_value(with_rating(joined)))
    has_report = isnotnull("report_period")
    return scored.withColumns(
        {name: when(has_report, col(name)) for name in ("z_score", "zone")}
    )
