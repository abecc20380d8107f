"""Revenue, profit and return time series, combining financial statements and provider ratios."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, when

from marketlake.analytics.ratios import get_latest_ratios_per_period
from marketlake.functions.numbers import as_percent
from marketlake.functions.periods import is_quarter
from marketlake.plans.measures import Rules, period_measures

AMOUNT_COLUMNS = ("net_revenue", "net_income")
RETURN_COLUMNS = ("roe", "roa")


def build_quarterly_series(
    ratios: DataFrame, line_items: DataFrame, rules: Rules
) -> DataFrame:
    """Build each company's quarterly series, falling back to yearly data if it has no quarters."""
    return _build_series(
        ratios, line_items, rules, preferred=is_quarter("quarter")
    ).select(
        "ticker",
        "report_period",
        *AMOUNT_COLUMNS,
        *(as_percent(name).alias(f"{name}_pct") for name in RETURN_COLUMNS),
    )


def build_yearly_series(
    ratios: DataFrame, line_items: DataFrame, rules: Rules
) -> DataFrame:
    """Build each company's yearly series. If it has no yearly data, its quarters are aggregated
    (amounts summed, returns averaged) and flagged with ``rolled_up``."""
    is_quarterly = is_quarter("quarter")
    year_label = when(is_quarterly, col("year")).otherwise(col("report_period"))
    return (
        _build_series(ratios, line_items, rules, preferred=~is_quarterly)
        .groupBy(
            "ticker", year_label.alias("report_period"), is_quarterly.alias("rolled_up")
        )
        .agg(
            *(F.sum(name).alias(name) for name in AMOUNT_COLUMNS),
            *(as_percent(avg(name)).alias(f"{name}_pct") for name in RETURN_COLUMNS),
        )
    )


def _build_series(
    ratios: DataFrame, line_items: DataFrame, rules: Rules, preferred: Column
) -> DataFrame:
    """Join statement amounts to each ticker's periods that match ``preferred``, or to all of its
    periods if none match. Null amounts and returns are filled with 0."""
    periods = get_latest_ratios_per_period(ratios, ["year", "quarter", *RETURN_COLUMNS])
    # Repeated fetches are already deduplicated, so each window partition has one row per period.
    has_preferred = bool_or(preferred).over(Window.partitionBy("ticker"))
    return (
        periods.join(
            period_measures(line_items, rules, AMOUNT_COLUMNS),
            ["ticker", "report_period"],
            "left",
        )
        .withColumn("kept", preferred | ~has_preferred)
        .filter("kept")
        .fillna(0, [*AMOUNT_COLUMNS, *RETURN_COLUMNS])
    )
