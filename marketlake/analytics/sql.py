"""What each analytic query returns, stated in DuckDB SQL for the tests to compare with."""

from marketlake.plans.sql import (
    COLLECTED_SILVER_CTE,
    CORPORATE_WAREHOUSE_SYNC_SQL,
    NEWEST_FIRST,
    OVERVIEWS_CTE,
    PERIOD_MEASURES_CTE,
    REPORTS_CTE,
    round_sql,
    normalize_whitespace_sql,
    trim_sql,
)


def _percent_sql(ratio: str) -> str:
    return f"coalesce({ratio} * if({ratio} BETWEEN -1 AND 1, 100, 1), 0)"


def _display_text_sql(text: str, default: str = "'N/A'") -> str:
    missing = (
        f"coalesce(lower({trim_sql(text)}), '') IN ('', 'nan', '<na>', 'none', 'null')"
    )
    return f"if({missing}, {default}, {trim_sql(text)})"


def _latest_reports_cte(order: str) -> str:
    return f"""
    {REPORTS_CTE},
    last_reports AS (
        FROM reports QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {order}) = 1),
    filled_reports AS (
        SELECT ticker, report_period,
            coalesce(COLUMNS(* EXCLUDE (ticker, period, report_period)), 0)
        FROM last_reports)"""


def _latest_fetch_sql(table: str) -> str:
    return f"""
    SELECT * FROM (SELECT DISTINCT * FROM {table})
    QUALIFY retrieved_at = max(retrieved_at) OVER (PARTITION BY ticker)"""


LATEST_PERIOD_FIRST = f"year DESC NULLS LAST, quarter DESC NULLS LAST, {NEWEST_FIRST}"

PERIOD_LABEL = "year || if(quarter BETWEEN 1 AND 4, '-Q' || quarter, '-Năm')"

RATIO_PERIODS = f"""
ratio_periods AS (
    SELECT *, {PERIOD_LABEL} AS report_period FROM ratio_summaries WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, report_period ORDER BY {NEWEST_FIRST}) = 1)"""

_LATEST_RATIOS = f"""
last_ratios AS (
    SELECT *, coalesce(debt_to_equity, 0) AS debt, {_percent_sql("roe")} AS roe_pct
    FROM ratio_summaries
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY {LATEST_PERIOD_FIRST}) = 1)"""

_RATING = """
    CASE WHEN debt < 1 AND roe_pct > 15 THEN 'AAA' WHEN debt < 2 AND roe_pct > 10 THEN 'A+'
         WHEN debt < 3.5 THEN 'BBB' ELSE 'CCC' END"""

_LAST_REPORTS = _latest_reports_cte("report_period DESC, period DESC")

_LATEST_REPORTS = _latest_reports_cte(
    """regexp_matches(report_period, '^[0-9]{4}') DESC, upper(report_period) DESC, period DESC,
    report_period DESC"""
)

_SERIES = f"""
{RATIO_PERIODS}, {PERIOD_MEASURES_CTE},
series AS (
    SELECT ticker, year, report_period, report_period LIKE '%-Năm' AS yearly,
        coalesce(COLUMNS('^(net_revenue|net_income|roe|roa)$'), 0)
    FROM ratio_periods LEFT JOIN period_measures USING (ticker, report_period))"""

_GEOCODED = f"""
{OVERVIEWS_CTE},
located AS (
    SELECT newest_overviews.*, coalesce(sector_vci, 'Chưa phân loại') AS sector,
        coalesce(region, 'Khác') AS region, coalesce(lat, 16) AS lat, coalesce(lon, 106) AS lon,
        if(ord IS NULL, 5, 14) AS zoom
    FROM newest_overviews LEFT JOIN place_keywords ON contains(lower(address_kbs), keyword)
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ord) = 1)"""

RATIO_SERIES_CANONICAL_SQL = """
SELECT DISTINCT row_id, ticker, year AS report_period, quarter, roe AS roe_pct, roa AS roa_pct,
    debt_to_equity, gross_margin AS gross_margin_pct, after_tax_profit_margin AS net_margin_pct
FROM ratio_summaries"""

KEY_RATIO_CARDS_SQL = f"""
WITH {_LATEST_RATIOS}
SELECT ticker, year, quarter, printf('%.2f', roe_pct) AS roe_text,
    printf('%.2f', {_percent_sql("roa")}) AS roa_text,
    printf('%.2f', {_percent_sql("gross_margin")}) AS gross_margin_text,
    printf('%.2f', {_percent_sql("after_tax_profit_margin")}) AS net_margin_text,
    printf('%.2f', debt) AS debt_to_equity_text
FROM last_ratios"""

DUPONT_BREAKDOWN_SQL = f"""
WITH {_LATEST_RATIOS}
SELECT ticker, roe_pct, {_percent_sql("roa")} AS roa_pct, 1 + {round_sql("debt")} AS leverage,
    roa_pct * leverage AS roe_implied
FROM last_ratios"""

CREDIT_RATING_SQL = f"""
WITH {_LATEST_RATIOS}
SELECT ticker, debt AS debt_to_equity, roe_pct, {_RATING} AS rating,
    CASE rating WHEN 'AAA' THEN 'Rủi ro cực thấp' WHEN 'A+' THEN 'Rủi ro thấp'
                WHEN 'BBB' THEN 'Trung bình' ELSE 'Rủi ro cao' END AS risk,
    debt < 0 AS negative_equity
FROM last_ratios"""

RATING_MIGRATION_SQL = f"""
WITH yearly AS (
    SELECT ticker, try_cast(year AS INT) AS calendar_year, coalesce(debt_to_equity, 0) AS debt,
        {_percent_sql("roe")} AS roe_pct, {_RATING} AS rating
    FROM ratio_summaries WHERE regexp_full_match(year, '[0-9]{{4}}')
    QUALIFY row_number() OVER (PARTITION BY ticker, year ORDER BY {LATEST_PERIOD_FIRST}) = 1),
moves AS (
    SELECT b.calendar_year AS to_year, a.rating AS from_rating, b.rating AS to_rating,
        count(*) AS companies
    FROM yearly a JOIN yearly b ON a.ticker = b.ticker AND a.calendar_year + 1 = b.calendar_year
    GROUP BY ALL)
SELECT *, companies / sum(companies) OVER (PARTITION BY to_year, from_rating) AS share FROM moves"""

DAILY_RETURNS_SQL = f"""
WITH bars AS (
    FROM price_history WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, time ORDER BY {NEWEST_FIRST}) = 1),
filled AS (
    SELECT ticker, time,
        last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY time) AS close
    FROM bars)
SELECT *, close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY time), 0) - 1 daily_return
FROM filled"""

PRICE_RISK_SQL = f"""
SELECT ticker, count(daily_return) AS n_returns, avg(daily_return) * 252 AS exp_return,
    stddev_samp(daily_return) * sqrt(252) AS volatility,
    if(volatility > 0, (exp_return - 0.045) / volatility, 0) AS sharpe
FROM ({DAILY_RETURNS_SQL}) GROUP BY ticker"""

DCF_VALUATION_SQL = f"""
WITH {_LATEST_REPORTS},
flows AS (
    SELECT ticker, report_period, net_income, if(net_income > 0, 0.8 * net_income, NULL) fcf_base,
        unnest(range(1, 6)) AS i
    FROM last_reports)
SELECT ticker, report_period, net_income, fcf_base,
    sum(fcf_base * pow(1.08, i) / pow(1.115, i)) AS pv_flows,
    max(fcf_base * pow(1.08, i)) * 1.025 / (0.115 - 0.025) / pow(1.115, 5) AS pv_terminal,
    pv_flows + pv_terminal AS intrinsic_value
FROM flows GROUP BY ticker, report_period, net_income, fcf_base"""

DCF_SENSITIVITY_SQL = f"""
WITH {_LAST_REPORTS},
costs AS (SELECT *, unnest(range(8, 19))::INT AS wacc_pct FROM last_reports WHERE net_income > 0),
growths AS (SELECT *, unnest(range(1, 6))::INT AS growth_pct FROM costs),
horizons AS (SELECT *, unnest([3, 5, 10]) AS years FROM growths),
steps AS (
    SELECT *, wacc_pct / 100 w, growth_pct / 100 g, unnest(range(1, years + 1)) i FROM horizons)
SELECT ticker, wacc_pct, growth_pct, years,
    sum(0.8 * net_income * pow(1.08, i) * if(i = years, 1 + (1 + g) / (w - g), 1) / pow(1 + w, i))
        AS intrinsic_value
FROM steps GROUP BY ALL"""

ALTMAN_Z_SCORE_SQL = f"""
WITH {_LATEST_REPORTS}, {_LATEST_RATIOS}
SELECT ticker, report_period,
    (1.2 * (current_assets - current_liabilities) + 1.4 * retained_earnings
        + 3.3 * 1.25 * net_income + net_revenue) / coalesce(nullif(total_assets, 0), 1)
    + 0.6 * coalesce(market_cap / if(market_cap > 1e6, 1e9, 1), 0)
        / if(total_liabilities > 0, total_liabilities, 1) AS z_score,
    CASE WHEN z_score > 2.99 THEN 'safe' WHEN z_score < 1.81 THEN 'distress' ELSE 'grey' END AS zone
FROM filled_reports LEFT JOIN last_ratios USING (ticker)"""

ASSET_STRUCTURE_SQL = f"""
WITH {_LAST_REPORTS},
wide AS (
    SELECT ticker, report_period, cash_and_equivalents, short_term_investments, receivables,
        inventory, fixed_assets,
        total_assets - (cash_and_equivalents + short_term_investments + receivables + inventory
                        + fixed_assets) AS other
    FROM filled_reports)
SELECT ticker, component, report_period, amount,
    amount / sum(amount) OVER (PARTITION BY ticker) AS share
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (ticker, report_period)) INTO NAME component VALUE amount)
WHERE amount > 0"""

CAPITAL_STRUCTURE_SQL = f"""
WITH {_LAST_REPORTS}, {_LATEST_RATIOS},
companies AS (
    SELECT *, NOT coalesce(total_equity > 0 OR total_liabilities > 0, false) AS is_imputed,
        100 / nullif(1 + {round_sql("debt")}, 0) AS equity_percent
    FROM last_ratios LEFT JOIN filled_reports USING (ticker))
SELECT ticker, 'equity' AS component, if(is_imputed, equity_percent, total_equity) AS amount,
    is_imputed
FROM companies
UNION ALL
SELECT ticker, 'liabilities', if(is_imputed, 100 - equity_percent, total_liabilities), is_imputed
FROM companies"""

PERFORMANCE_QUARTERLY_SQL = f"""
WITH {_SERIES}
SELECT ticker, report_period, net_revenue, net_income,
    {_percent_sql("roe")} AS roe_pct, {_percent_sql("roa")} AS roa_pct
FROM series WHERE NOT yearly OR ticker NOT IN (SELECT ticker FROM series WHERE NOT yearly)"""

PERFORMANCE_YEARLY_SQL = f"""
WITH {_SERIES},
annual AS (
    SELECT ticker, report_period, false AS rolled_up, net_revenue, net_income, roe, roa
    FROM series WHERE yearly
    UNION ALL
    SELECT ticker, year, true, sum(net_revenue), sum(net_income), avg(roe), avg(roa)
    FROM series WHERE ticker NOT IN (SELECT ticker FROM series WHERE yearly) GROUP BY ticker, year)
SELECT * EXCLUDE (roe, roa), {_percent_sql("roe")} AS roe_pct, {_percent_sql("roa")} AS roa_pct
FROM annual"""

COMPANY_PROFILE_CARDS_SQL = f"""
WITH {_GEOCODED}
SELECT ticker, {_display_text_sql("organ_name_vci", "'Công ty Cổ phần ' || ticker")} AS company_name,
    {_display_text_sql("sector_vci")} AS sector, {_display_text_sql("address_kbs")} AS address,
    {_display_text_sql("phone_kbs")} AS phone, {_display_text_sql("email_kbs")} AS email,
    {_display_text_sql("website_kbs")} AS website, {_display_text_sql("ceo_name_kbs")} AS ceo,
    nullif(market_cap_vci, 0) / if(market_cap_vci > 1e6, 1e9, 1) AS market_cap_bn, region,
    coalesce('Cụm ' || nullif({_display_text_sql("sector_vci")}, 'N/A') || ' - ' || region, 'N/A')
        AS cluster_label
FROM located"""

# The offsets of the map markers are left to the query.
COMPANY_PLACES_SQL = (
    f"WITH {_GEOCODED} SELECT ticker, region, lat, lon, zoom FROM located"
)

REGION_SECTOR_COUNTS_SQL = f"""
WITH {_GEOCODED}
SELECT region, sector, count(*) AS companies, coalesce(sum(market_cap_vci), 0) AS market_cap
FROM located GROUP BY ALL"""

DOMINANT_SECTOR_BY_REGION_SQL = f"""
WITH dominant AS (
    FROM ({REGION_SECTOR_COUNTS_SQL})
    QUALIFY row_number() OVER (PARTITION BY region ORDER BY companies DESC, sector) = 1)
SELECT region, (row_number() OVER (ORDER BY companies DESC, region))::INT place, sector, companies
FROM dominant QUALIFY place <= 6 AND region != 'Khác'"""

SECTOR_DISTRIBUTION_SQL = f"""
WITH {OVERVIEWS_CTE}
SELECT coalesce(sector_vci, 'Chưa phân ngành') AS sector, count(*) AS companies
FROM newest_overviews GROUP BY ALL"""

SECTOR_RISK_RETURN_SQL = f"""
WITH {OVERVIEWS_CTE}
SELECT coalesce(sector_vci, 'Chưa phân loại') AS sector, count(*) AS tickers,
    avg(exp_return) AS mean_return, median(volatility) AS median_volatility
FROM ({PRICE_RISK_SQL}) LEFT JOIN newest_overviews USING (ticker)
WHERE n_returns >= 2 GROUP BY ALL"""

# The sorted values among which the approximate quartiles must lie.
SECTOR_RATIO_VALUES_SQL = f"""
WITH {OVERVIEWS_CTE},
periods AS (
    SELECT ticker, roe, roa, debt_to_equity, gross_margin, after_tax_profit_margin
    FROM ratio_summaries
    QUALIFY row_number() OVER (PARTITION BY ticker, year, quarter ORDER BY {NEWEST_FIRST}) = 1)
SELECT coalesce(sector_vci, 'Chưa phân loại') AS sector, metric, list_sort(list(value)) AS sorted
FROM (UNPIVOT periods ON COLUMNS(* EXCLUDE (ticker)) INTO NAME metric VALUE value)
LEFT JOIN newest_overviews USING (ticker) GROUP BY ALL"""

OFFICER_ROSTER_SQL = f"""
SELECT row_id, ticker, officer_source, {_display_text_sql("coalesce(officer_name, name)")} AS person,
    {_display_text_sql("coalesce(officer_position, position)")} AS title,
    officer_own_percent AS own_percent, from_date
FROM ({_latest_fetch_sql("company_officers")})"""

OFFICER_PROVIDER_MATCH_SQL = f"""
SELECT ticker,
    regexp_replace({normalize_whitespace_sql("lower(nfc_normalize(coalesce(officer_name, name)))")},
                   '^(ông|bà) ', '') AS name_key,
    count(*) FILTER (officer_source = 'VCI') AS vci_rows,
    count(*) FILTER (officer_source = 'KBS') AS kbs_rows,
    least(vci_rows, kbs_rows) > 0 AS matched, max(officer_own_percent) AS own_percent
FROM ({_latest_fetch_sql("company_officers")}) WHERE name_key != '' GROUP BY ticker, name_key"""

OWNERSHIP_STRUCTURE_SQL = f"""
SELECT *, own_percent / sum(own_percent) OVER (PARTITION BY ticker) AS slice
FROM (SELECT ticker, coalesce(share_holder, 'N/A') AS holder, sum(share_own_percent) AS own_percent
      FROM ({_latest_fetch_sql("company_shareholders")}) WHERE share_own_percent > 0 GROUP BY ALL)"""

ULTIMATE_LISTED_PARENT_SQL = f"""
WITH RECURSIVE
known AS (
    SELECT lower({trim_sql("organ_name_vci")}) AS name, any_value(ticker) AS parent
    FROM company_overviews WHERE name != '' GROUP BY name HAVING count(DISTINCT ticker) = 1),
largest AS (
    FROM ({_latest_fetch_sql("company_shareholders")}) WHERE share_own_percent IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY share_own_percent DESC, row_id) = 1),
parents AS (
    SELECT ticker, parent FROM largest JOIN known ON name = lower({trim_sql("share_holder")})
    WHERE share_own_percent > 0.5 AND parent != ticker),
descent AS (
    SELECT ticker, parent AS ultimate_parent, 1 AS depth FROM parents
    WHERE parent NOT IN (SELECT ticker FROM parents)
    UNION ALL
    SELECT parents.ticker, ultimate_parent, depth + 1
    FROM parents JOIN descent ON parent = descent.ticker)
SELECT *, depth IS NULL AS circular FROM parents LEFT JOIN descent USING (ticker)"""

MARKET_SCORECARD_SQL = f"""
SELECT ticker, company_name, sector_level1, market_cap, rating, volatility, sharpe,
    intrinsic_value, z_score, zone
FROM ({CORPORATE_WAREHOUSE_SYNC_SQL})
LEFT JOIN ({CREDIT_RATING_SQL}) USING (ticker)
LEFT JOIN ({PRICE_RISK_SQL}) USING (ticker)
LEFT JOIN ({DCF_VALUATION_SQL}) USING (ticker)
LEFT JOIN ({ALTMAN_Z_SCORE_SQL}) USING (ticker)"""

LAKE_REFRESH_SQL = f"""
WITH {COLLECTED_SILVER_CTE},
returns AS (
    WITH {_LATEST_REPORTS}
    SELECT ticker, report_period, {round_sql("net_income / nullif(total_equity, 0) * 100")} AS roe_pct
    FROM last_reports)
SELECT ticker, company_name, report_period, roe_pct,
    if(roe_pct IS NULL, NULL, rank() OVER (ORDER BY roe_pct DESC NULLS LAST)) AS roe_rank,
    rating, volatility, intrinsic_value, z_score
FROM ({MARKET_SCORECARD_SQL}) LEFT JOIN returns USING (ticker)"""
