"""Provider ratio series: period labels, canonical column names and latest values per company."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketlake.functions.numbers import as_percent, two_decimals_text
from marketlake.functions.periods import period_label
from marketlake.operators.columns import (
    find_column,
    normalize_column_names,
    require_column,
)
from marketlake.operators.latest import FETCH_ORDER, latest_per_key

HEADLINE_RATIOS = (
    "roe",
    "roa",
    "debt_to_equity",
    "gross_margin",
    "after_tax_profit_margin",
)

# Quarter 5 denotes the full year, so annual rows sort after that year's quarterly rows.
SERIES_ORDER = ("year", "quarter", *FETCH_ORDER)

# Provider aliases for each canonical column, in priority order.
TICKER_ALIASES = (
    "ticker",
    "symbol",
    "mã ck",
    "ma_ck",
    "mack",
    "stock_code",
    "code",
    "stock",
)
PERIOD_ALIASES = ("report_period", "year", "period", "quarter")
RATIO_ALIASES = {
    "roe_pct": ("roe_pct", "roe"),
    "roa_pct": ("roa_pct", "roa"),
    "debt_to_equity": ("debt_to_equity", "debtequity"),
    "gross_margin_pct": ("gross_margin_pct", "gross_margin"),
    "net_margin_pct": ("net_margin_pct", "after_tax_profit_margin"),
}
UNKNOWN_PERIOD = "Q/Y"


def to_canonical_series(ratios: DataFrame) -> DataFrame:
    """Rename columns to their canonical names. Values are unchanged; missing ratios are null."""
    series = normalize_column_names(ratios)
    series = series.withColumnRenamed(require_column(series, TICKER_ALIASES), "ticker")
    for name, aliases in {"report_period": PERIOD_ALIASES, **RATIO_ALIASES}.items():
        if source_col := find_column(series, aliases):
            series = series.withColumnRenamed(source_col, name)
        else:
            default = (
                lit(None).cast("double")
                if name in RATIO_ALIASES
                else lit(UNKNOWN_PERIOD)
            )
            series = series.withColumn(name, default)
    return series


def get_latest_ratios(
    ratios: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return ``columns`` from the latest row per key. Null ratios are filled with 0, never with
    values from older rows."""
    value_cols = [name for name in columns if name not in SERIES_ORDER]
    return latest_per_key(ratios, keys, SERIES_ORDER, columns).fillna(0, value_cols)


def get_latest_ratios_per_period(
    ratios: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per ticker and ``report_period``, in the statements' period format."""
    label = period_label("year", "quarter")
    labelled_ratios = ratios.filter("year IS NOT NULL").withColumn(
        "report_period", label
    )
    return latest_per_key(
        labelled_ratios, ["ticker", "report_period"], FETCH_ORDER, columns
    )


def build_ratio_cards(ratios: DataFrame) -> DataFrame:
    """Format each company's latest headline ratios for display."""
    return get_latest_ratios(ratios, ["year", "quarter", *HEADLINE_RATIOS]).select(
        "ticker",
        "year",
        "quarter",
        two_decimals_text(as_percent("roe")).alias("roe_text"),
        two_decimals_text(as_percent("roa")).alias("roa_text"),
        two_decimals_text(as_percent("gross_margin")).alias("gross_margin_text"),
        two_decimals_text(as_percent("after_tax_profit_margin")).alias(
            "net_margin_text"
        ),
        two_decimals_text("debt_to_equity").alias("debt_to_equity_text"),
    )


def compute_dupont_breakdown(ratios: DataFrame) -> DataFrame:
    """Return the reported ROE alongside the ROE implied by return on assets and leverage."""
    components = get_latest_ratios(ratios, ["roe", "roa", "debt_to_equity"]).select(
        "ticker",
        as_percent("roe").alias("roe_pct"),
        as_percent("roa").alias("roa_pct"),
        (1 + F.round("debt_to_equity", 2)).alias("leverage"),
    )
    return components.withColumn("roe_implied", col("roa_pct") * col("leverage"))
