"""Company profiles for display."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, nullifzero, when

from marketlake.analytics.geography import with_location
from marketlake.functions.numbers import to_billions
from marketlake.functions.text import NOT_AVAILABLE, clean_value
from marketlake.plans.overviews import newest_overviews

# Maps each profile text field to its source column in the overviews table.
PROFILE_FIELDS = {
    "sector": "sector_vci",
    "address": "address_kbs",
    "phone": "phone_kbs",
    "email": "email_kbs",
    "website": "website_kbs",
    "ceo": "ceo_name_kbs",
}

# Vietnamese for "Joint-stock company <ticker>" and "Cluster <sector> - <region>".
FALLBACK_NAME_FORMAT = "Công ty Cổ phần %s"
CLUSTER_LABEL_FORMAT = "Cụm %s - %s"


def build_profile_cards(overviews: DataFrame, places: DataFrame) -> DataFrame:
    """Build each company's latest profile: cleaned fields, market cap in billions and cluster."""
    columns = ("organ_name_vci", "market_cap_vci", *PROFILE_FIELDS.values())
    company_name = clean_value(
        "organ_name_vci", format_string(FALLBACK_NAME_FORMAT, "ticker")
    )
    cards = with_location(newest_overviews(overviews, *columns), places).select(
        "ticker",
        company_name.alias("company_name"),
        *(clean_value(source).alias(field) for field, source in PROFILE_FIELDS.items()),
        nullifzero(to_billions("market_cap_vci")).alias("market_cap_bn"),
        "region",
    )
    label = format_string(CLUSTER_LABEL_FORMAT, "sector", "region")
    return cards.withColumn(
        "cluster_label",
        when(col("sector") != NOT_AVAILABLE, label).otherwise(NOT_AVAILABLE),
    )
