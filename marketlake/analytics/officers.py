"""Current company officers, combined from two providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lower, regexp_replace

from marketlake.functions.text import (
    clean_value,
    trim_to_null,
    collapse_whitespace,
    normalize_unicode,
)
from marketlake.operators.latest import latest_rows_with_ties

# Vietnamese for "Mr" and "Mrs", which prefix the names in some source lists.
HONORIFICS = ("ông", "bà")


def get_current_officers(officers: DataFrame) -> DataFrame:
    """Return each company's distinct rows from its latest fetch, in a unified provider schema."""
    latest_officers = latest_rows_with_ties(
        officers, ["ticker"], ["retrieved_at"]
    ).selectExpr(
        "row_id",
        "ticker",
        "officer_source",
        "coalesce(officer_name, name) AS person",
        "coalesce(officer_position, position) AS title",
        "officer_own_percent AS own_percent",
        "from_date",
    )
    return latest_officers.distinct()


def build_roster(officers: DataFrame) -> DataFrame:
    """Return the current officers with names and titles cleaned for display."""
    return get_current_officers(officers).withColumns(
        {c: clean_value(c) for c in ("person", "title")}
    )


def deduplicate_officers(officers: DataFrame) -> DataFrame:
    """Return one row per company and person, matching across providers on the normalized name.

    Matching ignores case, extra whitespace, Unicode composition and honorifics. Diacritics are
    preserved because they distinguish Vietnamese names.
    """
    normalized_name = collapse_whitespace(lower(normalize_unicode("person")))
    name_key = regexp_replace(normalized_name, f"^({'|'.join(HONORIFICS)}) ", "")
    return (
        get_current_officers(officers)
        .filter(trim_to_null("person").isNotNull())
        .groupBy("ticker", name_key.alias("name_key"))
        .agg(
            expr("count_if(officer_source = 'VCI') AS vci_rows"),
            expr("count_if(officer_source = 'KBS') AS kbs_rows"),
            F.max("own_percent").alias("own_percent"),
        )
        .withColumn("matched", expr("vci_rows > 0 AND kbs_rows > 0"))
        .select("ticker", "name_key", "vci_rows", "kbs_rows", "matched", "own_percent")
    )
