"""DuckDB reference queries that define each stream's expected final table for the tests."""

from marketlake.plans.sql import (
    GOLD_RATIOS_NULL_KEPT_SQL,
    NEWEST_FIRST,
    OVERVIEWS_CTE,
    SHEET_CELLS_CTE,
)

STREAM_SILVER_STATEMENTS_SQL = f"""
WITH {SHEET_CELLS_CTE}
SELECT ticker, statement_type, period, item_id, report_period, item, value, backend, retrieved_at
FROM cells WHERE length(ticker) <= 3 AND item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, statement_type, period, item_id, report_period
                           ORDER BY retrieved_at DESC, backend != 'KBS', row_id DESC) = 1"""

STREAM_PRICE_UPSERT_SQL = f"""
SELECT ticker, time, open, high, low, close, volume, retrieved_at
FROM price_history WHERE length(ticker) <= 3 AND time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY {NEWEST_FIRST}) = 1"""

STREAM_DIM_COMPANY_SQL = f"""
WITH {OVERVIEWS_CTE}
SELECT ticker, coalesce(organ_name_vci, ticker) AS company_name, sector_vci AS sector_level1,
    exchange_kbs AS exchange, address_kbs AS address, coalesce(market_cap_vci, 0) AS market_cap,
    document_id
FROM newest_overviews"""

STREAM_GOLD_RATIOS_SQL = GOLD_RATIOS_NULL_KEPT_SQL

STREAM_FETCH_PROGRESS_SQL = """
SELECT to_timestamp(epoch_us(retrieved_at) // 3600000000 * 3600) AS hour_start, dataset,
    count(*) AS attempts,
    count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'empty') AS n_empty,
    count(*) FILTER (status NOT IN ('ok', 'empty')) AS n_error
FROM (SELECT DISTINCT * FROM fetch_manifest) GROUP BY ALL"""
