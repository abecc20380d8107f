"""Asset and capital structure from each company's latest report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, when

from marketlake.analytics.ratios import get_latest_ratios

# Known asset types and their default shares in an imputed balance sheet.
DEFAULT_ASSET_SHARES = {
    "cash_and_equivalents": 0.15,
    "short_term_investments": 0.10,
    "receivables": 0.25,
    "inventory": 0.20,
    "fixed_assets": 0.22,
}
ASSET_TYPES = tuple(DEFAULT_ASSET_SHARES)
FUNDING_MEASURES = ("total_equity", "total_liabilities")


def impute_missing_assets(reports: DataFrame) -> DataFrame:
    """Impute assets in proportion to revenue for reports without a balance sheet, so that charts
    are never empty. Imputed rows are flagged with ``is_imputed``."""
    base_amount = expr("if(net_revenue = 0, 100, abs(net_revenue))")
    is_missing = expr(f"total_assets <= 0 AND {' + '.join(ASSET_TYPES)} <= 0")
    imputed_columns = {
        name: when(is_missing, base_amount * share).otherwise(col(name))
        for name, share in {**DEFAULT_ASSET_SHARES, "total_assets": 1.0}.items()
    }
    return reports.fillna(0).withColumns({**imputed_columns, "is_imputed": is_missing})


def get_asset_components(reports: DataFrame, impute: bool = False) -> DataFrame:
    """Unpivot assets into one row per type with a positive ``amount``, along with its ``share``.
    The remainder of total assets is reported as ``other``. Companies without a balance sheet are
    omitted unless ``impute`` is set."""
    filled = impute_missing_assets(reports) if impute else reports.fillna(0)
    flag_cols = ["is_imputed"] if impute else []
    components = [*ASSET_TYPES, "other"]
    positive_total_sql = " + ".join(f"greatest({name}, 0)" for name in components)
    return (
        filled.withColumn("other", expr(f"total_assets - ({' + '.join(ASSET_TYPES)})"))
        .withColumn("shown", expr(positive_total_sql))
        .unpivot(
            ["ticker", "report_period", "shown", *flag_cols],
            components,
            "component",
            "amount",
        )
        .filter("amount > 0")
        .withColumn("share", expr("amount / shown"))
        .select("ticker", "component", "report_period", "amount", "share", *flag_cols)
    )


def get_funding_components(reports: DataFrame, ratios: DataFrame) -> DataFrame:
    """Return the equity and liabilities of every company in the ratio series.

    If a report has neither, both are imputed as percentages from the debt-to-equity ratio and
    flagged with ``is_imputed``.
    """
    companies = (
        get_latest_ratios(ratios, ["debt_to_equity"])
        .join(reports, "ticker", "left")
        .fillna(0)
    )
    is_imputed = expr("total_equity <= 0 AND total_liabilities <= 0")
    equity_percent = try_divide(lit(100.0), 1 + F.round("debt_to_equity", 2))
    amounts = {
        "equity": when(is_imputed, equity_percent).otherwise(col("total_equity")),
        "liabilities": when(is_imputed, 100 - equity_percent).otherwise(
            col("total_liabilities")
        ),
    }
    return (
        companies.withColumns({**amounts, "is_imputed": is_imputed})
        .unpivot(["ticker", "is_imputed"], list(amounts), "component", "amount")
        .select("ticker", "component", "amount", "is_imputed")
    )
