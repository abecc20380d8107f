"""Lookups over the gold ratio table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number

from marketlake.functions.text import equals_ignoring_case
from marketlake.operators.bounded import top_n_rows
from marketlake.parameters import require_one_of
from marketlake.plans.measures import RATIOS, REPORT_KEY


def top_reports(
    ratios_df: DataFrame, column: str = "roe_pct", count: int = 10
) -> DataFrame:
    """Return the top company reports ranked by a measure or ratio."""
    require_one_of(
        "column", [name for name in ratios_df.columns if name not in REPORT_KEY], column
    )
    tiebreakers = ["ticker", "report_period", "period"]
    return top_n_rows(ratios_df.select(*REPORT_KEY, column), count, column, tiebreakers)


def get_ratio_history(ratios_df: DataFrame, ticker: str | None = None) -> DataFrame:
    """Return the ratios of one or all companies. ``seq`` numbers annual reports and then quarterly
    reports, latest first. Each window partition holds only one row per report of a company.
    """
    if ticker is not None:
        ratios_df = ratios_df.filter(equals_ignoring_case("ticker", ticker))
    newest_first = Window.partitionBy("ticker").orderBy(
        desc("period"), desc("report_period")
    )
    return ratios_df.select(
        *REPORT_KEY, row_number().over(newest_first).alias("seq"), *RATIOS
    )
