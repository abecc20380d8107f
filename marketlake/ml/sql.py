"""DuckDB reference queries for the model inputs, used to compute expected results in tests."""

from marketlake.analytics.sql import LATEST_PERIOD_FIRST, PERIOD_LABEL, RATIO_PERIODS
from marketlake.plans.sql import PERIOD_MEASURES_CTE


def _last_non_null_sql(ratio: str) -> str:
    return f"coalesce(first({ratio} ORDER BY {LATEST_PERIOD_FIRST}) FILTER ({ratio} IS NOT NULL), 0)"


def _zscore_sql(feature: str) -> str:
    stddev = f"nullif(stddev_pop({feature}) OVER (), 0)"
    return f"coalesce(({feature} - avg({feature}) OVER ()) / {stddev}, 0)"


_FEATURES_CTE = f"""
features AS (
    SELECT ticker, first({PERIOD_LABEL} ORDER BY {LATEST_PERIOD_FIRST}) AS report_period,
        {_last_non_null_sql("roe")} AS roe_pct,
        {_last_non_null_sql("roa")} AS roa_pct,
        {_last_non_null_sql("debt_to_equity")} AS debt_to_equity,
        {_last_non_null_sql("gross_margin")} AS gross_margin_pct,
        {_last_non_null_sql("after_tax_profit_margin")} AS net_margin_pct
    FROM ratio_summaries GROUP BY ticker)"""

FEATURE_FRAME_SQL = f"""
WITH {_FEATURES_CTE}, {PERIOD_MEASURES_CTE}
SELECT features.*, coalesce(net_income, 0) AS net_income
FROM features LEFT JOIN period_measures USING (ticker, report_period)"""

STANDARDIZED_FEATURES_SQL = f"""
WITH {_FEATURES_CTE}
SELECT ticker,
    {_zscore_sql("roe_pct")} AS z_roe,
    {_zscore_sql("roa_pct")} AS z_roa,
    {_zscore_sql("debt_to_equity")} AS z_debt_to_equity,
    {_zscore_sql("gross_margin_pct")} AS z_gross_margin,
    {_zscore_sql("net_margin_pct")} AS z_net_margin
FROM features QUALIFY count(*) OVER () >= 3"""

INCOME_EXAMPLES_SQL = f"""
WITH {RATIO_PERIODS},
incomes AS (
    SELECT ticker, report_period, max(value) AS net_income FROM statement_lines
    WHERE contains(lower(item), 'lợi nhuận sau thuế') OR item_id IN ('60', '61', '21') GROUP BY ALL)
SELECT ticker, report_period, coalesce(net_income, 0) AS net_income
FROM ratio_periods LEFT JOIN incomes USING (ticker, report_period)
WHERE roe + roa + debt_to_equity + gross_margin + after_tax_profit_margin IS NOT NULL"""
