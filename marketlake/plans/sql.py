"""Independent DuckDB SQL reference implementations of the lake-building queries over raw tables.

Tests compare the Spark job output against these queries. Constants without the ``_SQL`` suffix are
CTEs and other fragments shared with the reference SQL in other packages.
"""

_WHITESPACE_PATTERN = r"[\pZ\t\n\v\f\r\x{85}]"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_whitespace_sql(expr: str) -> str:
    """Return SQL that trims a string and collapses runs of whitespace to single spaces."""
    return f"trim(regexp_replace({expr}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def to_utc_sql(expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def round_sql(expr: str) -> str:
    """Return SQL that rounds a double's decimal representation to 2 places, ties away from zero."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR::DOUBLE"


def measures_sql(lines_table: str, group_keys: str) -> str:
    """Return SQL that aggregates a line items table into all measures by the given keys."""
    measure_names = """net_revenue gross_profit net_income total_assets total_liabilities total_equity
        current_assets current_liabilities retained_earnings cash_and_equivalents
        short_term_investments receivables inventory fixed_assets""".split()
    max_exprs = ", ".join(
        f"max(value) FILTER (measure = '{name}') AS {name}" for name in measure_names
    )
    return f"""
    SELECT {group_keys}, {max_exprs}
    FROM {lines_table}
    JOIN measure_rules ON contains(lower(item), phrase) OR list_contains(codes, item_id)
    GROUP BY ALL"""


def reports_sql(lines_table: str) -> str:
    """Return SQL that selects the measures of reports with non-null revenue or assets."""
    return f"""
    SELECT * FROM ({measures_sql(lines_table, "ticker, period, report_period")})
    WHERE net_revenue IS NOT NULL OR total_assets IS NOT NULL"""


NEWEST_FIRST = "retrieved_at DESC, row_id DESC"

REPORT_COLUMNS = """
    ticker, period, report_period,
    net_revenue, gross_profit, net_income, total_assets, total_liabilities, total_equity"""

RATIO_COLUMNS = f"""
    {round_sql("net_income / nullif(total_equity, 0) * 100")} AS roe_pct,
    {round_sql("net_income / nullif(total_assets, 0) * 100")} AS roa_pct,
    {round_sql("total_liabilities / nullif(total_equity, 0)")} AS debt_to_equity,
    {round_sql("gross_profit / nullif(net_revenue, 0) * 100")} AS gross_margin_pct,
    {round_sql("net_income / nullif(net_revenue, 0) * 100")} AS net_margin_pct"""

REPORTS_CTE = f"reports AS ({reports_sql('statement_lines')})"

PERIOD_MEASURES_CTE = (
    f"period_measures AS ({measures_sql('statement_lines', 'ticker, report_period')})"
)

LISTINGS_CTE = f"""
cleaned AS (
    SELECT * REPLACE (
        upper({trim_sql("ticker")}) AS ticker,
        CASE WHEN upper(exchange) LIKE '%HOSE%' THEN 'HOSE'
             WHEN upper(exchange) LIKE '%HNX%' THEN 'HNX'
             WHEN upper(exchange) LIKE '%UPCOM%' THEN 'UPCOM' END AS exchange),
        nullif(upper({trim_sql("isin")}), '') AS clean_isin,
        nullif(nullif({trim_sql("company_name")}, ''), 'nan') AS own_name,
        {to_utc_sql("retrieved_at")}::DATE AS run_date
    FROM listing_records),
accepted AS (
    SELECT DISTINCT *,
        'CID_' || left(sha256(coalesce(clean_isin, ticker || '::' || exchange)), 16) AS company_id
    FROM cleaned WHERE ticker != '' AND exchange IS NOT NULL AND source_name != ''),
kept AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY run_date, ticker, exchange ORDER BY {NEWEST_FIRST}) = 1
),
master AS (
    SELECT * REPLACE (coalesce(status, 'active') AS status) FROM kept
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY run_date DESC, {NEWEST_FIRST}) = 1
)"""

OVERVIEWS_CTE = r"""
timed_overviews AS (
    SELECT *,
        CASE WHEN regexp_matches(retrieved_at, ':\d\d(\.\d+)?([+-]\d\d(:?\d\d)?|Z)$')
             THEN epoch_us(try_cast(retrieved_at AS TIMESTAMPTZ))
             ELSE epoch_us(try_cast(retrieved_at AS TIMESTAMP)) END AS instant
    FROM company_overviews),
overviews AS (
    SELECT *,
        row_number() OVER (PARTITION BY ticker ORDER BY instant DESC NULLS LAST, row_id DESC) AS age
    FROM timed_overviews),
newest_overviews AS (SELECT * FROM overviews WHERE age = 1)"""

CORPORATE_ROWS_CTE = """
corporate_rows AS (
    SELECT * EXCLUDE (retrieved_at) REPLACE ('overview' AS dataset) FROM company_overviews
    UNION ALL BY NAME SELECT * REPLACE ('shareholders' AS dataset) FROM company_shareholders
    UNION ALL BY NAME SELECT * REPLACE ('officers' AS dataset) FROM company_officers
    UNION ALL BY NAME SELECT * REPLACE ('ratio_summary' AS dataset) FROM ratio_summaries
    UNION ALL BY NAME SELECT * REPLACE ('price_history' AS dataset) FROM price_history)"""

SHEET_CELLS_CTE = """
cells AS (
    SELECT *,
        cell[2:5]::INT AS report_year,
        nullif(cell[8:8], '')::INT AS report_quarter,
        cell[2:5] || if(length(cell) = 5, '-Năm', '-Q' || cell[8:8]) AS report_period
    FROM (UNPIVOT (SELECT DISTINCT * FROM statement_sheets)
          ON COLUMNS('^y20') INTO NAME cell VALUE value)
    WHERE cell >= 'y2017')"""

_TICKERS_CTE = f"""
tickers AS (
    SELECT DISTINCT upper({trim_sql("ticker")}) AS ticker FROM listing_records
    WHERE {trim_sql("ticker")} != ''),
statement_tasks AS (
    SELECT *, unnest(['year', 'quarter']) AS period
    FROM (SELECT ticker, unnest(['balance_sheet', 'income_statement', 'cash_flow', 'ratio']) dataset
          FROM tickers)),
corporate_tasks AS (
    SELECT ticker,
        unnest(['overview', 'shareholders', 'officers', 'ratio_summary', 'price_history']) dataset,
        'all' AS period
    FROM tickers)"""

_SELECTED_SHEETS_CTE = """
last_fetch AS (
    SELECT * FROM statement_sheets
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY ticker, statement_type, period)),
chosen AS (
    SELECT * FROM last_fetch WHERE backend IN ('KBS', 'VCI')
    QUALIFY backend = min(backend) OVER (PARTITION BY ticker, statement_type, period))"""

_LATEST_DOCUMENT_FILTER = """
    SEMI JOIN tickers USING (ticker) WHERE length(ticker) <= 3
    QUALIFY document_id = max(document_id) OVER (PARTITION BY ticker)"""

# Silver data after an initial collection run. The CTE names shadow the raw source tables.
COLLECTED_SILVER_CTE = f"""
{_TICKERS_CTE}, {SHEET_CELLS_CTE}, {_SELECTED_SHEETS_CTE},
last_overviews AS (FROM company_overviews {_LATEST_DOCUMENT_FILTER}),
last_series AS (FROM ratio_summaries {_LATEST_DOCUMENT_FILTER}),
last_prices AS (FROM price_history {_LATEST_DOCUMENT_FILTER}),
company_overviews AS (FROM last_overviews),
ratio_summaries AS (FROM last_series),
price_history AS (FROM last_prices WHERE {to_utc_sql("time")}::DATE BETWEEN '2021-09-01' AND '2026-08-31'),
statement_lines AS (
    FROM cells SEMI JOIN chosen USING (row_id)
    SEMI JOIN (SELECT *, dataset AS statement_type FROM statement_tasks)
        USING (ticker, statement_type, period)
    WHERE length(ticker) <= 3)"""

UNIVERSE_BUILD_SQL = f"""
WITH {LISTINGS_CTE}
SELECT company_id, ticker, coalesce(own_name, ticker) AS company_name, exchange, isin, listing_date,
    delisting_date, status, sector, industry, website, source_name, source_url, retrieved_at
FROM master"""

IDENTIFIER_HISTORY_UPSERT_SQL = f"""
WITH {LISTINGS_CTE}
SELECT company_id, ticker, exchange, coalesce(listing_date, run_date) AS valid_from,
    delisting_date AS valid_to, coalesce(status, 'active') AS status, source_name, retrieved_at
FROM kept
QUALIFY run_date = max(run_date) OVER (PARTITION BY company_id, ticker, exchange, valid_from)"""

LISTING_NORMALIZE_SQL = f"""
WITH {LISTINGS_CTE},
directory AS (
    SELECT ticker, arg_max({trim_sql("organ_name_vci")}, row_id) AS listed_name
    FROM company_overviews WHERE {trim_sql("organ_name_vci")} NOT IN ('', 'nan') GROUP BY ticker)
SELECT row_id, ticker, exchange, coalesce(own_name, listed_name, ticker) AS company_name,
    if(own_name IS NULL, if(listed_name IS NULL, 'ticker', 'directory'), 'record') AS name_from
FROM accepted LEFT JOIN directory USING (ticker)"""

LISTING_REJECTS_SQL = f"""
WITH {LISTINGS_CTE}
SELECT DISTINCT row_id, ticker, exchange, source_name,
    CASE WHEN coalesce(source_name, '') = '' THEN 'missing_source'
         WHEN coalesce({trim_sql("ticker")}, '') = '' THEN 'missing_ticker'
         WHEN coalesce({trim_sql("exchange")}, '') = '' THEN 'missing_exchange'
         ELSE 'unknown_exchange' END AS reason
FROM listing_records ANTI JOIN accepted USING (row_id)"""

TICKER_CHANGES_SQL = f"""
WITH {LISTINGS_CTE}
SELECT company_id, count(*) AS n_tickers, string_agg(ticker, ',' ORDER BY ticker) AS tickers
FROM (SELECT DISTINCT company_id, ticker FROM kept) GROUP BY company_id HAVING count(*) > 1"""

IDENTIFIER_TIMELINE_SQL = f"""
WITH {LISTINGS_CTE},
entries AS (
    SELECT company_id, ticker, exchange, min(coalesce(listing_date, run_date)) AS valid_from,
        first(delisting_date ORDER BY {NEWEST_FIRST}) AS delisted
    FROM kept GROUP BY ALL)
SELECT company_id, ticker, exchange, (row_number() OVER ordered)::INT AS seq, valid_from,
    coalesce(lead(valid_from) OVER ordered, delisted) AS valid_to,
    CASE lead(ticker) OVER ordered = ticker
        WHEN true THEN 'exchange_changed' WHEN false THEN 'ticker_changed' END AS ended_by
FROM entries WINDOW ordered AS (PARTITION BY company_id ORDER BY valid_from, ticker, exchange)"""

COMPANY_IDENTITY_RESOLUTION_SQL = f"""
WITH RECURSIVE {LISTINGS_CTE},
records AS (
    SELECT *, 'listing ' || exchange || ' ' || ticker AS listing,
        row_number() OVER (ORDER BY retrieved_at, row_id) AS age
    FROM accepted),
links AS (
    SELECT listing AS a, 'isin ' || clean_isin AS b FROM records WHERE clean_isin IS NOT NULL
    UNION SELECT 'isin ' || clean_isin, listing FROM records WHERE clean_isin IS NOT NULL),
oldest(node, age) USING KEY (node) AS (
    SELECT listing, min(age) FROM records GROUP BY listing
    UNION ALL
    SELECT b, min(oldest.age)
    FROM oldest JOIN links ON a = oldest.node LEFT JOIN recurring.oldest known ON known.node = b
    WHERE known.age IS NULL OR oldest.age < known.age GROUP BY b)
SELECT pairs.ticker, pairs.exchange, records.company_id AS resolved_id,
    count(*) OVER (PARTITION BY age) AS listings
FROM (SELECT DISTINCT ticker, exchange, listing FROM records) pairs
JOIN oldest ON node = pairs.listing JOIN records USING (age)"""

PENDING_FETCH_PLAN_SQL = f"""
WITH {_TICKERS_CTE},
tasks AS (FROM statement_tasks UNION ALL FROM corporate_tasks)
SELECT tasks.*, count(row_id) AS attempts, first(status ORDER BY {NEWEST_FIRST}) AS last_status
FROM tasks LEFT JOIN (SELECT DISTINCT * FROM fetch_manifest) entry
    ON entry.ticker = tasks.ticker AND entry.dataset = tasks.dataset
    AND tasks.period IN ('all', entry.period)
GROUP BY ALL HAVING count(*) FILTER (status = 'ok') = 0"""

FETCH_STATUS_COUNTS_SQL = f"""
SELECT {to_utc_sql("retrieved_at")}::DATE AS run_date, dataset,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status NOT IN ('ok', 'empty')) AS n_error,
    count(DISTINCT ticker) AS tickers,
    coalesce(sum(row_count) FILTER (status = 'ok'), 0)::BIGINT AS rows_written
FROM (SELECT DISTINCT * FROM fetch_manifest) GROUP BY ALL"""

STATEMENT_COLLECTION_RUN_SQL = f"""
WITH {_TICKERS_CTE}, {_SELECTED_SHEETS_CTE},
done AS (
    SELECT DISTINCT ticker, dataset, period, true AS done FROM fetch_manifest WHERE status = 'ok'),
documents AS (
    SELECT ticker, statement_type AS dataset, period, backend, count(DISTINCT row_id) AS n,
        concat_ws('_', ticker, statement_type, period,
                  strftime({to_utc_sql("retrieved_at")}, '%Y%m%d%H%M%S')) AS document_id
    FROM chosen GROUP BY ALL)
SELECT ticker, dataset AS statement_type, period,
    CASE WHEN done THEN 'skipped' WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
    backend, coalesce(n, 0) AS row_count, document_id
FROM statement_tasks LEFT JOIN done USING (ticker, dataset, period)
LEFT JOIN (FROM documents ANTI JOIN done USING (ticker, dataset, period))
    USING (ticker, dataset, period)"""

CORPORATE_COLLECTION_RUN_SQL = f"""
WITH {_TICKERS_CTE}, {CORPORATE_ROWS_CTE},
done AS (SELECT DISTINCT ticker, dataset, true AS done FROM fetch_manifest WHERE status = 'ok'),
last_documents AS (
    FROM corporate_rows ANTI JOIN done USING (ticker, dataset)
    QUALIFY document_id = max(document_id) OVER (PARTITION BY ticker, dataset)),
documents AS (
    SELECT ticker, dataset, document_id, count(DISTINCT row_id) AS n FROM last_documents
    WHERE dataset != 'price_history' OR {to_utc_sql("time")}::DATE BETWEEN '2021-09-01' AND '2026-08-31'
    GROUP BY ALL)
SELECT ticker, dataset, CASE WHEN done THEN 'skipped' WHEN n > 0 THEN 'ok' ELSE 'empty' END status,
    coalesce(n, 0) AS row_count, document_id
FROM corporate_tasks
LEFT JOIN done USING (ticker, dataset) LEFT JOIN documents USING (ticker, dataset)"""

OVERVIEW_PROVIDER_MERGE_SQL = f"""
WITH {OVERVIEWS_CTE},
market AS (
    SELECT ticker, organ_name_vci, sector_vci, market_cap_vci, document_id AS document_id_vci
    FROM overviews WHERE symbol_vci IS NOT NULL QUALIFY age = min(age) OVER (PARTITION BY ticker)),
registry AS (
    SELECT ticker, exchange_kbs, tax_id_kbs, address_kbs, ceo_name_kbs, document_id document_id_kbs
    FROM overviews WHERE symbol_kbs IS NOT NULL QUALIFY age = min(age) OVER (PARTITION BY ticker))
SELECT * FROM market FULL JOIN registry USING (ticker)"""

SILVER_CORPORATE_MASTER_SQL = f"""
WITH {CORPORATE_ROWS_CTE}
SELECT DISTINCT dataset, row_id, ticker, document_id, organ_name_vci, share_holder, officer_name,
    update_date, roe, time, close
FROM corporate_rows WHERE length(ticker) <= 3"""

SILVER_FINANCIALS_MASTER_SQL = """
SELECT DISTINCT row_id, ticker, statement_type, period, backend, retrieved_at, item, item_id,
    item_en, coalesce(COLUMNS('^y20'), 0)
FROM statement_sheets WHERE length(ticker) <= 3"""

SILVER_STATEMENT_UNPIVOT_SQL = f"""
WITH {SHEET_CELLS_CTE}
SELECT row_id, ticker, statement_type, period, backend, item, item_id, item_en, report_period,
    report_year, report_quarter, value
FROM cells"""

STATEMENTS_TO_GOLD_RATIOS_SQL = f"""
WITH {SHEET_CELLS_CTE}, {_SELECTED_SHEETS_CTE},
lines AS (FROM cells SEMI JOIN chosen USING (row_id) WHERE length(ticker) <= 3)
SELECT {REPORT_COLUMNS}, {RATIO_COLUMNS} FROM ({reports_sql("lines")})"""

GOLD_RATIOS_NULL_KEPT_SQL = (
    f"WITH {REPORTS_CTE} SELECT {REPORT_COLUMNS}, {RATIO_COLUMNS} FROM reports"
)

GOLD_RATIOS_ZERO_FILLED_SQL = f"""
SELECT ticker, period, report_period,
    coalesce(COLUMNS(* EXCLUDE (ticker, period, report_period)), 0)
FROM ({GOLD_RATIOS_NULL_KEPT_SQL}) WHERE net_revenue != 0 OR total_assets != 0"""

GOLD_RATIOS_INCREMENTAL_REFRESH_SQL = f"""
WITH {REPORTS_CTE},
earlier_lines AS (FROM statement_lines WHERE {to_utc_sql("retrieved_at")} < '2026-08-01'),
earlier AS (SELECT {REPORT_COLUMNS} FROM ({reports_sql("earlier_lines")})),
later AS (SELECT {REPORT_COLUMNS} FROM reports)
SELECT later.*,
    CASE WHEN earlier.ticker IS NULL THEN 'inserted'
         WHEN later IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change
FROM later LEFT JOIN earlier USING (ticker, period, report_period)"""

GOLD_DIMENSIONS_BUILD_SQL = """
SELECT ticker, organ_name_vci AS company_name, tax_id_kbs AS tax_id, address_kbs AS address,
    phone_kbs AS phone, website_kbs AS website
FROM company_overviews WHERE length(ticker) <= 3
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY row_id) = 1"""

GOLD_FACTS_BUILD_SQL = """
SELECT DISTINCT row_id, ticker, time, open, high, low, close, volume::DOUBLE AS volume,
    retrieved_at, document_id
FROM price_history WHERE length(ticker) <= 3"""

CORPORATE_WAREHOUSE_SYNC_SQL = f"""
WITH {OVERVIEWS_CTE}
SELECT ticker, coalesce(organ_name_vci, ticker) AS company_name, tax_id_kbs AS tax_id,
    address_kbs AS address, phone_kbs AS phone, email_kbs AS email, website_kbs AS website,
    ceo_name_kbs AS ceo, coalesce(market_cap_vci, 0) AS market_cap, NULL::INT AS icb_code,
    sector_vci AS sector_level1, icb_code_lv2_vci AS industry_level2,
    icb_code_lv4_vci AS detail_industry_level4, exchange_kbs AS exchange, retrieved_at
FROM newest_overviews"""
