"""DuckDB reference queries that give tests the expected result of each lookup with its defaults."""

from marketlake.plans.sql import GOLD_RATIOS_NULL_KEPT_SQL, REPORTS_CTE


def _format_billions_sql(amount: str) -> str:
    english_format_sql = f"format('{{:,.2f}}', {amount} / 1e9)"
    return f"coalesce(regexp_replace(translate({english_format_sql}, ',.', '.,'), ',00$', ''), '')"


_FIRST_QUARTER = "statement_lines WHERE upper(report_period) = '2026-Q1'"

TOP_ROE_SQL = f"""
SELECT (row_number() OVER (ORDER BY roe_pct DESC, ticker, report_period, period))::INT AS place,
    ticker, period, report_period, roe_pct
FROM ({GOLD_RATIOS_NULL_KEPT_SQL}) WHERE roe_pct IS NOT NULL QUALIFY place <= 10"""

COMPANY_RATIO_HISTORY_SQL = f"""
SELECT ticker, period, report_period,
    (row_number() OVER (PARTITION BY ticker ORDER BY period DESC, report_period DESC))::INT AS seq,
    roe_pct, roa_pct, debt_to_equity, gross_margin_pct, net_margin_pct
FROM ({GOLD_RATIOS_NULL_KEPT_SQL})"""

STATEMENT_LOOKUP_SQL = f"""
SELECT DISTINCT statement_type, item, value FROM {_FIRST_QUARTER} AND lower(ticker) = 'zqx'"""

LINE_ITEM_SEARCH_SQL = """
SELECT DISTINCT item FROM statement_lines WHERE contains(lower(item), 'doanh thu')"""

LINE_ITEM_LEADERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY max(value) DESC, ticker))::INT AS place, ticker,
    max(value) AS value
FROM {_FIRST_QUARTER} AND item = 'Doanh thu thuần' AND value IS NOT NULL
GROUP BY ticker QUALIFY place <= 10"""

LINE_ITEM_SCREEN_SQL = f"""
SELECT DISTINCT ticker, item, value
FROM {_FIRST_QUARTER} AND contains(lower(item), 'lợi nhuận sau thuế') AND value >= 1e10"""

STATEMENT_DISPLAY_SQL = f"""
SELECT DISTINCT section, ticker, report_period, item, value, {_format_billions_sql("value")} amount_text
FROM statement_lines
JOIN (VALUES ('balance', 'balance|bs|can_doi'), ('income', 'income|is|ket_qua'),
             ('cash_flow', 'cash_flow|cashflow|cf|luu_chuyen')) sections(section, keywords)
    ON regexp_matches(lower(statement_type), keywords)"""

FINANCIAL_SUMMARY_DISPLAY_SQL = f"""
WITH {REPORTS_CTE}
SELECT ticker, period, report_period,
    {_format_billions_sql("net_revenue")} AS net_revenue,
    {_format_billions_sql("gross_profit")} AS gross_profit,
    {_format_billions_sql("net_income")} AS net_income,
    {_format_billions_sql("total_assets")} AS total_assets,
    {_format_billions_sql("total_liabilities")} AS total_liabilities,
    {_format_billions_sql("total_equity")} AS total_equity,
    try_cast(regexp_extract(report_period, '[0-9]{{4}}') AS INT) AS year,
    try_cast(regexp_extract(upper(report_period), 'Q([1-4])', 1) AS INT) AS quarter
FROM reports"""
