"""Validate, normalize and deduplicate raw listing records into one record per company and run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnull,
    lit,
    nullif,
    sha2,
    substring,
    upper,
    when,
)
from pyspark.sql.types import StructType

from marketlake.functions.literals import ColumnOrName
from marketlake.functions.text import (
    normalize_code,
    first_matching_keyword,
    trim_to_null,
)
from marketlake.functions.times import utc_date
from marketlake.operators.columns import conform_to_schema, require_column
from marketlake.operators.groups import join_aggregate
from marketlake.operators.latest import FETCH_ORDER, latest_per_key
from marketlake.sources.raw import SCHEMAS

# Supported exchanges, in the order they are matched against the source text.
EXCHANGES = ("HOSE", "HNX", "UPCOM")

# Source column names for each standard column, in priority order.
COLUMN_ALIASES = {
    "ticker": ("symbol", "ticker"),
    "exchange": ("exchange", "board", "comgroupcode", "group"),
    "company_name": ("organ_name", "organname", "company_name", "companyname"),
}

LISTING_KEY = ("ticker", "exchange")
HISTORY_KEY = ("company_id", "ticker", "exchange", "valid_from")
HISTORY_INPUT_COLUMNS = (
    "company_id",
    "listing_date",
    "delisting_date",
    "status",
    "source_name",
    "retrieved_at",
)
ACTIVE = "active"


def standardize_records(source: DataFrame) -> DataFrame:
    """Conform source records to the standard schema. Only ticker and exchange columns are required."""
    for required_column in LISTING_KEY:
        require_column(source, COLUMN_ALIASES[required_column])
    schema = StructType.fromDDL(SCHEMAS["listing_records"])
    return (
        source
        if source.schema == schema
        else conform_to_schema(source, schema, COLUMN_ALIASES)
    )


def normalize_exchange(text: ColumnOrName) -> Column:
    """Extract the exchange code from text such as ``Sàn hose``, or null if none matches."""
    return first_matching_keyword(upper(text), EXCHANGES)


def company_id(
    ticker: ColumnOrName, exchange: ColumnOrName, isin: ColumnOrName
) -> Column:
    """Build a deterministic company ID. Given an ISIN, it is also stable across ticker changes."""
    listing_key = concat(normalize_code(ticker), lit("::"), normalize_code(exchange))
    digest = sha2(coalesce(normalize_code(isin), listing_key), 256)
    return concat(lit("CID_"), substring(digest, 1, 16))


def clean_company_name(name: ColumnOrName) -> Column:
    """Trim a company name, converting blank and ``nan`` values to null."""
    return nullif(trim_to_null(name), lit("nan"))


def rejection_reason() -> Column:
    """Return the first validation rule a record fails, or null if it is valid."""
    return (
        when(expr("coalesce(source_name, '') = ''"), "missing_source")
        .when(trim_to_null("ticker").isNull(), "missing_ticker")
        .when(trim_to_null("exchange").isNull(), "missing_exchange")
        .when(normalize_exchange("exchange").isNull(), "unknown_exchange")
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their original values and a rejection ``reason``."""
    return (
        records.withColumn("reason", rejection_reason())
        .dropna(subset="reason")
        .distinct()
    )


def get_accepted_records(records: DataFrame) -> DataFrame:
    """Return valid records with normalized ticker and exchange, ``company_id`` and ``run_date``."""
    normalized = records.filter(rejection_reason().isNull()).withColumns(
        {"ticker": normalize_code("ticker"), "exchange": normalize_exchange("exchange")}
    )
    return normalized.withColumns(
        {
            "company_id": company_id(*LISTING_KEY, "isin"),
            "run_date": utc_date("retrieved_at"),
        }
    )


def with_resolved_names(accepted: DataFrame, overviews: DataFrame) -> DataFrame:
    """Resolve each distinct record's company name, falling back to the ticker's latest overview
    name and then to the ticker itself. ``name_from`` records which source was used."""
    overview_names = overviews.select(
        "ticker", "row_id", clean_company_name("organ_name_vci").alias("listed_name")
    )
    name_lookup = latest_per_key(
        overview_names.dropna(), ["ticker"], ["row_id"], ["listed_name"]
    )
    records = accepted.select(
        "row_id", *LISTING_KEY, clean_company_name("company_name").alias("own_name")
    )
    return join_aggregate(records.distinct(), name_lookup, ["ticker"]).selectExpr(
        "row_id",
        *LISTING_KEY,
        "coalesce(own_name, listed_name, ticker) AS company_name",
        """CASE WHEN own_name IS NOT NULL THEN 'record'
                WHEN listed_name IS NOT NULL THEN 'directory'
                ELSE 'ticker' END AS name_from""",
    )


def deduplicate_per_run(accepted: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record per listing and run, with the given columns (all by default)."""
    return latest_per_key(
        accepted, [*LISTING_KEY, "run_date"], FETCH_ORDER, columns or None
    )


def build_master_rows(deduplicated: DataFrame) -> DataFrame:
    """Build each run's company master from the latest record per company, with defaults applied."""
    return _with_defaults(
        latest_per_key(deduplicated, ["company_id", "run_date"], FETCH_ORDER)
    )


def build_current_master(deduplicated: DataFrame) -> DataFrame:
    """Compute the master that upserting all runs in date order would produce, without writing it."""
    return _with_defaults(latest_per_key(deduplicated, ["company_id"], FETCH_ORDER))


def build_history_rows(deduplicated: DataFrame) -> DataFrame:
    """Build each run's identifier history. A null ``valid_to`` marks a listing with no end date."""
    return deduplicated.select(
        "company_id",
        *LISTING_KEY,
        coalesce("listing_date", "run_date").alias("valid_from"),
        col("delisting_date").alias("valid_to"),
        coalesce("status", lit(ACTIVE)).alias("status"),
        "source_name",
        "retrieved_at",
        "run_date",
    )


def get_distinct_tickers(df: DataFrame) -> DataFrame:
    """Return the distinct normalized tickers of a universe or any table with a ``ticker`` column."""
    return df.select(normalize_code("ticker").alias("ticker")).dropna().distinct()


def _with_defaults(companies: DataFrame) -> DataFrame:
    return companies.withColumns(
        {
            "company_name": coalesce(clean_company_name("company_name"), "ticker"),
            "status": coalesce("status", lit(ACTIVE)),
            "name_missing": isnull("company_name"),
            "name_replaced": clean_company_name("company_name").isNull(),
        }
    ).drop("row_id")
