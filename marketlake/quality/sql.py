"""Independent DuckDB reference queries that the tests compare with each audit's output."""

from marketlake.plans.sql import (
    CORPORATE_ROWS_CTE,
    LISTINGS_CTE,
    NEWEST_FIRST,
    PERIOD_MEASURES_CTE,
    REPORTS_CTE,
    round_sql,
    normalize_whitespace_sql,
)

_FACT_TABLES = (
    "company_shareholders",
    "company_officers",
    "ratio_summaries",
    "price_history",
)


def _build_column_counts_sql(tables: tuple[str, ...], query_template: str) -> str:
    """Build a query for the non-null and total row counts of every column in ``tables``.

    ``query_template`` selects the rows to count, with ``{}`` as the table name placeholder.
    """
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, column_name, position, column_type, filled,
            (SELECT count(*) FROM ({query_template.format(table)})) AS total_rows
        FROM (SELECT *, row_number() OVER () AS position FROM (DESCRIBE {table}))
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ({query_template.format(table)}))
              ON COLUMNS(*) INTO NAME column_name VALUE filled) USING (column_name)"""
        for table in tables
    )


DUPLICATE_ACTIVE_LISTINGS_SQL = f"""
WITH {LISTINGS_CTE}
SELECT ticker, exchange, count(*) AS companies,
    string_agg(company_id, ',' ORDER BY company_id) AS company_ids
FROM master WHERE status = 'active' GROUP BY ALL HAVING count(*) > 1"""

INCOMPLETE_COMPANIES_SQL = f"""
WITH {LISTINGS_CTE}
SELECT company_id, ticker, exchange, source_name, 'company_name' AS missing_field
FROM master WHERE own_name IS NULL"""

UNIVERSE_QUALITY_SUMMARY_SQL = f"""
WITH {LISTINGS_CTE}
SELECT 'total_companies' AS metric, 'ALL' AS exchange, count(*) AS n FROM master
UNION ALL SELECT 'duplicate_pairs', 'ALL', count(*) FROM ({DUPLICATE_ACTIVE_LISTINGS_SQL})
UNION ALL SELECT 'missing_name', 'ALL', count(*) FROM master WHERE company_name IS NULL
UNION ALL
SELECT 'active_companies', exchange, count(*) FROM master WHERE status = 'active' GROUP BY ALL"""

# Sample period names are omitted because the audit is free to choose which ones it shows.
SHEET_PERIOD_COUNTS_SQL = """
WITH sheets AS (
    SELECT ticker, statement_type, period, backend, retrieved_at,
        count(DISTINCT cell) FILTER (value IS NOT NULL) AS periods
    FROM statement_sheets UNPIVOT INCLUDE NULLS (value FOR cell IN (COLUMNS('^y20'))) GROUP BY ALL)
SELECT ticker, count(*) AS sheets, max(periods)::INT AS max_periods, max(periods) >= 8 AS complete
FROM sheets GROUP BY ticker"""

WAREHOUSE_COVERAGE_AUDIT_SQL = f"""
WITH {REPORTS_CTE},
ratios AS (SELECT DISTINCT * FROM ratio_summaries),
companies AS (
    SELECT DISTINCT ticker, ticker IN (SELECT ticker FROM reports) AS has_financials,
        ticker IN (SELECT ticker FROM ratios) AS has_ratios
    FROM company_overviews),
null_shares AS (
    SELECT 100 * (count(*) - count(roe)) / nullif(count(*), 0) AS roe,
        100 * (count(*) - count(roa)) / nullif(count(*), 0) AS roa
    FROM ratios)
SELECT count(*) AS companies,
    (SELECT count(*) FROM reports) AS financial_rows,
    (SELECT count(DISTINCT ticker) FROM reports) AS financial_tickers,
    (SELECT count(*) FROM ratios) AS ratio_rows,
    (SELECT count(DISTINCT ticker) FROM ratios) AS ratio_tickers,
    count(*) FILTER (has_financials) AS with_financials,
    count(*) FILTER (has_ratios) AS with_ratios,
    count(*) FILTER (NOT has_financials) AS missing_financials,
    count(*) FILTER (NOT has_ratios) AS missing_ratios,
    (SELECT {round_sql("roe")} FROM null_shares) AS roe_null_pct,
    (SELECT {round_sql("roa")} FROM null_shares) AS roa_null_pct
FROM companies"""

MISSING_STATEMENTS_EXPORT_SQL = f"""
WITH {REPORTS_CTE} SELECT ticker FROM company_overviews EXCEPT SELECT ticker FROM reports"""

# Exact counts used to validate the approximate counts.
EXACT_TABLE_COVERAGE_SQL = """
SELECT 'price_history' AS table_name, count(*) AS total_rows, count(DISTINCT ticker) AS tickers,
    count(DISTINCT (ticker, time)) AS business_keys
FROM price_history
UNION ALL
SELECT 'statement_lines', count(*), count(DISTINCT ticker),
    count(DISTINCT (ticker, statement_type, period, report_period, item_id))
FROM statement_lines
UNION ALL
SELECT 'ratio_summaries', count(*), count(DISTINCT ticker), count(DISTINCT (ticker, year, quarter))
FROM ratio_summaries"""

WAREHOUSE_COLUMN_PROFILE_SQL = f"""
SELECT table_name, column_name, position::INT AS ordinal,
    CASE WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'INTEGER' THEN 'int'
         WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(column_type) END data_type,
    total_rows, total_rows - filled AS null_rows,
    {round_sql("100 * (total_rows - filled) / nullif(total_rows, 0)")} AS null_pct
FROM ({_build_column_counts_sql((*_FACT_TABLES, "company_overviews", "statement_lines"), "FROM {}")})"""

GOLD_KEPT_COLUMNS_SQL = f"""
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY position))::INT AS ordinal,
    filled AS filled_rows
FROM ({_build_column_counts_sql(_FACT_TABLES, "SELECT DISTINCT * FROM {} WHERE length(ticker) <= 3")})
WHERE filled > 0"""

RATIO_COLUMN_HEALTH_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(DISTINCT row_id) AS total_rows,
        count(DISTINCT row_id) FILTER ({name} != 0) AS valid_rows,
        count(DISTINCT ticker) FILTER ({name} != 0) AS valid_tickers
    FROM ratio_summaries"""
    for name in (
        "gross_margin",
        "ebit_margin",
        "after_tax_profit_margin",
        "net_interest_margin",
    )
)

# Two documents must have the same hash if and only if they have the same content_number.
DOCUMENT_CONTENTS_SQL = """
WITH documents AS (
    SELECT ticker, document_id, count(*) AS row_count,
        list_sort(list(json_array(share_holder, quantity, share_own_percent, update_date)::VARCHAR))
            AS content
    FROM (SELECT DISTINCT * FROM company_shareholders) GROUP BY ALL)
SELECT ticker, document_id, row_count, dense_rank() OVER (ORDER BY content) AS content_number,
    coalesce(content = lag(content) OVER (PARTITION BY ticker ORDER BY document_id), false)
        AS unchanged
FROM documents"""

MANIFEST_RECONCILIATION_SQL = f"""
WITH {CORPORATE_ROWS_CTE},
found AS (
    SELECT dataset, document_id, count(DISTINCT row_id) AS stored_rows
    FROM corporate_rows GROUP BY ALL),
entries AS (
    SELECT dataset, document_id, arg_max(row_count, row_id) AS logged_rows FROM fetch_manifest
    WHERE status = 'ok'
        AND dataset IN ('overview', 'shareholders', 'officers', 'ratio_summary', 'price_history')
    GROUP BY ALL)
SELECT *,
    CASE WHEN logged_rows = stored_rows THEN 'match'
         WHEN logged_rows != stored_rows THEN 'count_differs'
         WHEN stored_rows IS NULL THEN 'not_stored' ELSE 'not_logged' END AS verdict
FROM entries FULL JOIN found USING (dataset, document_id)"""

RATIO_RECONCILIATION_SQL = f"""
WITH {PERIOD_MEASURES_CTE},
provided AS (
    SELECT ticker, year || '-Năm' AS report_period,
        if(roe BETWEEN -1 AND 1, roe * 100, roe) AS provider_roe
    FROM ratio_summaries WHERE ratio_type = 'RATIO_YEAR' AND year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY {NEWEST_FIRST}) = 1),
computed AS (
    SELECT ticker, report_period, net_income / nullif(total_equity, 0) * 100 AS computed_roe
    FROM period_measures WHERE report_period LIKE '%-Năm')
SELECT *,
    CASE WHEN abs(provider_roe - computed_roe) <= 1 THEN 'match'
         WHEN abs(provider_roe - computed_roe) > 1 THEN 'mismatch'
         WHEN provider_roe IS NULL THEN 'computed_only' ELSE 'provider_only' END AS verdict
FROM provided FULL JOIN computed USING (ticker, report_period)
WHERE coalesce(provider_roe, computed_roe) IS NOT NULL"""

RESTATED_LINE_ITEMS_SQL = """
SELECT ticker, statement_type, period, report_period, item_id,
    count(DISTINCT retrieved_at) AS loads,
    first(value ORDER BY retrieved_at, value DESC) AS earliest_value,
    first(value ORDER BY retrieved_at DESC, value DESC) AS latest_value
FROM statement_lines WHERE item_id IS NOT NULL AND value IS NOT NULL
GROUP BY ALL HAVING earliest_value != latest_value"""

_NORMALIZED_LABEL = normalize_whitespace_sql("lower(nfc_normalize(item))")

MEASURE_CODE_CONFLICTS_SQL = f"""
WITH candidates AS (
    SELECT *, contains({_NORMALIZED_LABEL}, phrase) IS TRUE AS labelled,
        contains(lower(item), phrase) OR list_contains(codes, item_id) AS competes,
        max(value) FILTER (labelled) OVER (PARTITION BY ticker, period, report_period, measure)
            AS labelled_value
    FROM statement_lines, measure_rules
    WHERE measure IN ('net_revenue', 'gross_profit', 'net_income') OR measure LIKE 'total%'),
winners AS (
    FROM candidates WHERE competes AND value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, period, report_period, measure
        ORDER BY value DESC, labelled DESC, item DESC NULLS LAST, statement_type DESC) = 1)
SELECT ticker, period, report_period, measure, value AS used_value, labelled_value,
    item AS used_item, statement_type AS used_statement
FROM winners WHERE NOT labelled AND value IS DISTINCT FROM labelled_value"""

UNBALANCED_STATEMENTS_SQL = rf"""
WITH last_loads AS (
    SELECT *, regexp_replace({_NORMALIZED_LABEL}, '^\d+\. | \(.*\)$', '', 'g') AS phrase
    FROM statement_lines WHERE statement_type = 'balance_sheet'
    QUALIFY rank() OVER (PARTITION BY ticker, period, report_period
                         ORDER BY retrieved_at DESC, source_name DESC) = 1),
sheets AS (
    SELECT ticker, period, report_period,
        max(value) FILTER (measure = 'total_assets') AS total_assets,
        max(value) FILTER (measure = 'total_liabilities') AS total_liabilities,
        max(value) FILTER (measure = 'total_equity') AS total_equity
    FROM last_loads JOIN measure_rules USING (phrase) GROUP BY ALL),
gaps AS (SELECT *, total_assets - (total_liabilities + total_equity) AS gap FROM sheets)
SELECT * EXCLUDE (gap), {round_sql("gap / nullif(total_assets, 0) * 100")} AS gap_pct
FROM gaps WHERE abs(gap) > abs(total_assets) / 100"""

STATEMENT_UNITS_SQL = f"""
WITH {REPORTS_CTE},
sized AS (
    SELECT ticker, (abs(net_revenue) > 1e6 OR abs(total_assets) > 1e6) IS NOT TRUE AS small
    FROM reports WHERE net_revenue != 0 OR total_assets != 0)
SELECT ticker, count(*) AS reports, count(*) FILTER (small) AS reports_in_billions,
    CASE WHEN bool_and(small) THEN 'billion' WHEN bool_or(small) THEN 'mixed' ELSE 'dong' END unit
FROM sized GROUP BY ticker"""
