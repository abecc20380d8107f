"""Named lookup queries over a folder of raw tables. Default arguments are example values."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.functions.periods import Period, extract_quarter, extract_year
from marketlake.lookups import display, line_items, ratios
from marketlake.plans.inputs import read_lines_and_rules
from marketlake.plans.measures import (
    compute_financial_ratios,
    pivot_measures,
    drop_incomplete_reports,
)
from marketlake.sources import paths
from marketlake.sources.delimited import read_parquet_or_csv
from marketlake.sources.raw import SCHEMAS


def top_roe(
    spark: SparkSession, folder: str, *, column: str = "roe_pct", count: int = 10
) -> DataFrame:
    """Return the top company reports ranked by ``column``, which defaults to return on equity."""
    return ratios.top_reports(
        compute_financial_ratios(*read_lines_and_rules(spark, folder)), column, count
    )


def company_ratio_history(
    spark: SparkSession, folder: str, *, ticker: str | None = None
) -> DataFrame:
    """Return the ratio history of one or all companies, numbered from the latest period."""
    return ratios.get_ratio_history(
        compute_financial_ratios(*read_lines_and_rules(spark, folder)), ticker
    )


def statement_lookup(
    spark: SparkSession,
    folder: str,
    *,
    ticker: str = "zqx",
    year: int = 2026,
    quarter: int = 1,
) -> DataFrame:
    """Return all line items for one company and quarter."""
    return line_items.get_company_statement(
        _read_statement_lines(spark, folder), ticker, Period(year, quarter)
    )


def line_item_search(
    spark: SparkSession, folder: str, *, keyword: str = "Doanh Thu"
) -> DataFrame:
    """Return the distinct line item labels that contain a keyword."""
    return line_items.search_labels(_read_statement_lines(spark, folder), keyword)


def line_item_leaders(
    spark: SparkSession,
    folder: str,
    *,
    item: str = "Doanh thu thuần",
    year: int = 2026,
    quarter: int = 1,
    count: int = 10,
) -> DataFrame:
    """Return the top companies by the value of a line item in a quarter."""
    return line_items.top_companies_by_item(
        _read_statement_lines(spark, folder), item, Period(year, quarter), count
    )


def line_item_screen(
    spark: SparkSession,
    folder: str,
    *,
    keyword: str = "lợi nhuận sau thuế",
    minimum: float = 1e10,
    year: int = 2026,
    quarter: int = 1,
) -> DataFrame:
    """Return the companies with a matching line item of at least ``minimum`` in a quarter."""
    return line_items.screen_line_items(
        _read_statement_lines(spark, folder), keyword, minimum, Period(year, quarter)
    )


def statement_display(
    spark: SparkSession, folder: str, *, unit: str = "billion"
) -> DataFrame:
    """Return all statements by section, with amounts in Vietnamese number format."""
    return display.format_statement_sections(_read_statement_lines(spark, folder), unit)


def financial_summary_display(
    spark: SparkSession, folder: str, *, unit: str = "billion"
) -> DataFrame:
    """Return one row per report with its year, quarter and six key amounts formatted as text."""
    reports_df = drop_incomplete_reports(
        pivot_measures(*read_lines_and_rules(spark, folder))
    ).withColumns(
        {
            "year": extract_year("report_period"),
            "quarter": extract_quarter("report_period"),
        }
    )
    return display.format_amounts(reports_df, unit)


def _read_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    base_path = paths.join(folder, "statement_lines")
    return read_parquet_or_csv(spark, base_path, SCHEMAS["statement_lines"])
