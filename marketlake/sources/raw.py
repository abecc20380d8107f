"""Schemas and readers for raw provider tables at ``<folder>/<table>.parquet`` (file or directory)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.sources import paths

# Last date covered by the delivery. Named queries anchor their lookback windows to it so that
# results do not depend on the current date; the underlying jobs accept any date.
DELIVERY_DATE = date(2026, 8, 31)

# Maps each corporate dataset to its raw table name.
CORPORATE_TABLES = {
    "overview": "company_overviews",
    "shareholders": "company_shareholders",
    "officers": "company_officers",
    "ratio_summary": "ratio_summaries",
    "price_history": "price_history",
}

_PROVENANCE_SCHEMA = """
    dataset string, source_name string, source_url string, retrieved_at timestamp,
    document_id string"""

# Statement sheets also have one column per period; those column names vary by delivery.
SCHEMAS = {
    "listing_records": """
        row_id bigint, ticker string, company_name string, exchange string, isin string,
        listing_date date, delisting_date date, status string, sector string, industry string,
        website string, source_name string, source_url string, retrieved_at timestamp""",
    "statement_sheets": """
        row_id bigint, ticker string, statement_type string, period string, backend string,
        retrieved_at timestamp, item string, item_id string, item_en string""",
    "statement_lines": """
        ticker string, statement_type string, period string, item string, item_id string,
        item_en string, source_name string, report_period string, value double,
        retrieved_at timestamp""",
    "company_overviews": """
        row_id bigint, ticker string, symbol_vci string, organ_name_vci string, sector_vci string,
        icb_code_lv2_vci string, icb_code_lv4_vci string, current_price_vci double,
        market_cap_vci double, issue_share_vci double, is_bank_vci boolean, tag_vci int,
        prev_insight_vci string, company_profile_vci string, symbol_kbs string,
        exchange_kbs string, tax_id_kbs string, address_kbs string, phone_kbs string,
        email_kbs string, website_kbs string, ceo_name_kbs string, number_of_employees_kbs bigint,
        dataset string, source_name string, source_url string, retrieved_at string,
        document_id string""",
    "company_officers": f"""
        row_id bigint, ticker string, officer_source string, officer_name string,
        officer_position string, officer_own_percent double, officer_own_quantity double,
        update_date string, name string, position string, position_en string, from_date string,
        owner_code string, {_PROVENANCE_SCHEMA}""",
    "company_shareholders": f"""
        row_id bigint, ticker string, share_holder string, quantity bigint,
        share_own_percent double, update_date string, {_PROVENANCE_SCHEMA}""",
    "ratio_summaries": f"""
        row_id bigint, ticker string, year string, quarter bigint, ratio_type string,
        market_cap double, pe double, pb double, debt_to_equity double, roe double, roa double,
        gross_margin double, ebit_margin double, after_tax_profit_margin double,
        net_interest_margin double, car double, equity int, {_PROVENANCE_SCHEMA}""",
    "price_history": f"""
        row_id bigint, ticker string, time timestamp, open double, high double, low double,
        close double, volume bigint, {_PROVENANCE_SCHEMA}""",
    "metric_pages": """
        row_id bigint, ticker string, url string, http_status int, retrieved_at timestamp,
        html string""",
    "fetch_manifest": """
        row_id bigint, ticker string, dataset string, period string, row_count bigint,
        bronze_path string, document_id string, document_hash string, retrieved_at timestamp,
        status string, error string""",
    "place_keywords": "ord bigint, keyword string, region string, lat double, lon double",
    "measure_rules": "measure string, phrase string, codes array<string>",
}


def raw_path(folder: str, table: str) -> str:
    """Return the path of a raw table in a delivery directory."""
    return paths.join(folder, table + paths.PARQUET_SUFFIX)


def corporate_paths(folder: str) -> dict[str, str]:
    """Return the raw table path for each corporate dataset."""
    return {
        dataset: raw_path(folder, table) for dataset, table in CORPORATE_TABLES.items()
    }


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(SCHEMAS[table]).parquet(raw_path(folder, table))


def read_raw_inferred_schema(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a raw table with the merged schema of its files, for jobs that need the actual columns."""
    return spark.read.parquet(raw_path(folder, table), mergeSchema=True)
