"""Lookups over long-format line items. Parameters are treated as literals, never SQL or patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower

from marketlake.functions.periods import Period
from marketlake.functions.text import equals_ignoring_case
from marketlake.operators.bounded import top_n_rows


def get_company_statement(
    lines_df: DataFrame, ticker: str, period: Period
) -> DataFrame:
    """Return a company's line items for a period. Restated items appear once per distinct value."""
    company_df = _filter_by_period(lines_df, period).filter(
        equals_ignoring_case("ticker", ticker)
    )
    return company_df.select("statement_type", "item", "value").distinct()


def search_labels(lines_df: DataFrame, keyword: str) -> DataFrame:
    """Return the distinct labels that contain the keyword, ignoring case."""
    return lines_df.filter(_label_contains(keyword)).select("item").distinct()


def top_companies_by_item(
    lines_df: DataFrame, item: str, period: Period, count: int = 10
) -> DataFrame:
    """Return the top companies by a line item's value in a period. The label must match exactly."""
    item_df = _filter_by_period(lines_df, period).filter(col("item") == item)
    max_values_df = item_df.groupBy("ticker").agg(F.max("value").alias("value"))
    return top_n_rows(max_values_df, count, "value", ties=["ticker"])


def screen_line_items(
    lines_df: DataFrame, keyword: str, min_value: float, period: Period
) -> DataFrame:
    """Return a period's line items with the keyword in the label and value >= ``min_value``."""
    filtered_df = _filter_by_period(lines_df, period).filter(col("value") >= min_value)
    return (
        filtered_df.filter(_label_contains(keyword))
        .select("ticker", "item", "value")
        .distinct()
    )


def _filter_by_period(lines_df: DataFrame, period: Period) -> DataFrame:
    return lines_df.filter(equals_ignoring_case("report_period", period.label))


def _label_contains(keyword: str) -> Column:
    return lower("item").contains(lower(lit(keyword)))
