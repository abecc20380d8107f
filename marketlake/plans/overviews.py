"""Company overview transforms. Each row is one fetch, with columns from two providers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from marketlake.functions.dictionaries import extract_dictionary_fields
from marketlake.functions.numbers import to_double_or_default
from marketlake.operators.columns import column_or_null
from marketlake.operators.latest import latest_per_key

# Raw fetch times are strings with mixed UTC offsets, so order by the parsed timestamp.
OVERVIEW_ORDER = ("fetched_at", "row_id")

# Fields to select from each provider, keyed by the provider's column suffix.
PROVIDER_FIELDS = {
    "vci": ("organ_name", "sector", "market_cap"),
    "kbs": ("exchange", "tax_id", "address", "ceo_name"),
}

# Maps each company dimension column to its data type and source columns, in priority order.
DIMENSION_SOURCES = {
    "company_name": ("string", ["organ_name_kbs", "organ_name_vci", "ticker"]),
    "tax_id": ("string", ["tax_id_kbs"]),
    "address": ("string", ["address_kbs"]),
    "phone": ("string", ["phone_kbs"]),
    "email": ("string", ["email_kbs"]),
    "website": ("string", ["website_kbs"]),
    "ceo": ("string", ["ceo_name_kbs"]),
    "market_cap": ("double", ["market_cap_vci"]),
    "icb_code": ("int", ["icb_code_vci"]),
    "sector_level1": ("string", ["sector_vci"]),
    "industry_level2": ("string", ["icb_code_lv2_vci"]),
    "detail_industry_level4": ("string", ["icb_code_lv4_vci"]),
    "exchange": ("string", ["exchange_kbs", "exchange"]),
    "retrieved_at": ("string", ["retrieved_at"]),
}

# Field names and types of an analyst insight.
INSIGHT_FIELDS = {"targetPrice": float, "rating": str, "upgraded": bool, "note": str}


def with_fetch_timestamp(overviews: DataFrame) -> DataFrame:
    """Add ``fetched_at``. Unparseable timestamps become null and sort as the oldest."""
    fetched_at = column_or_null(overviews, ["retrieved_at"], "timestamp")
    return overviews.withColumn("fetched_at", fetched_at)


def newest_overviews(overviews: DataFrame, *columns: str) -> DataFrame:
    """Return the ticker and the given columns from each ticker's latest overview."""
    return latest_per_key(
        with_fetch_timestamp(overviews), ["ticker"], OVERVIEW_ORDER, columns
    )


def build_dimension_rows(overviews: DataFrame) -> DataFrame:
    """Add the company dimension columns to every overview, treating missing sources as null."""
    dimension_columns = {
        name: coalesce(
            *(column_or_null(overviews, [source], data_type) for source in sources)
        )
        for name, (data_type, sources) in DIMENSION_SOURCES.items()
    }
    dimension_columns["market_cap"] = to_double_or_default(
        dimension_columns["market_cap"], 0.0
    )
    return with_fetch_timestamp(overviews).withColumns(dimension_columns)


def build_company_dimension(overviews: DataFrame, *columns: str) -> DataFrame:
    """Return the latest dimension row per ticker, with the given columns (all by default)."""
    output_columns = columns or list(DIMENSION_SOURCES)
    return latest_per_key(
        build_dimension_rows(overviews), ["ticker"], OVERVIEW_ORDER, output_columns
    )


def merge_providers(
    overviews: DataFrame, fields: Mapping[str, Sequence[str]] = PROVIDER_FIELDS
) -> DataFrame:
    """Merge each provider's latest response and its document ID into one row per ticker.

    A fetch with no data from one provider does not null out that provider's earlier values.
    """
    responses, columns = {}, []
    for suffix, names in fields.items():
        provider_columns = [f"{name}_{suffix}" for name in names]
        response = struct(*OVERVIEW_ORDER, *provider_columns, "document_id")
        responses[suffix] = when(isnotnull(f"symbol_{suffix}"), response)
        columns += [f"{suffix}.{name}" for name in provider_columns]
        columns.append(f"{suffix}.document_id AS document_id_{suffix}")
    return (
        with_fetch_timestamp(overviews)
        .groupBy("ticker")
        .agg(*(F.max(response).alias(suffix) for suffix, response in responses.items()))
        .dropna(how="all", subset=list(fields))
        .selectExpr("ticker", *columns)
    )


def parse_analyst_insights(overviews: DataFrame) -> DataFrame:
    """Parse analyst insights stored as Python dict strings into typed columns."""
    insights_df = overviews.filter(col("prev_insight_vci").startswith("{"))
    return (
        insights_df.select("row_id", "ticker", "prev_insight_vci")
        .distinct()
        .withColumn(
            "view", extract_dictionary_fields("prev_insight_vci", INSIGHT_FIELDS)
        )
        .select("row_id", "ticker", "view.*")
        .withColumnRenamed("targetPrice", "target_price")
    )
