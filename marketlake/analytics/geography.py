"""Company geocoding and regional industry clusters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from marketlake.analytics.sectors import sector_or_unclassified
from marketlake.functions.hashes import uniform_hash
from marketlake.functions.literals import literal_table
from marketlake.functions.numbers import zero_if_null
from marketlake.operators.bounded import collect_dictionary_rows, top_n_rows

# Fallback region and map centre for addresses that match no known place.
UNKNOWN_REGION = "Khác"
COUNTRY_LAT = 16.0
COUNTRY_LON = 106.0
PLACE_ZOOM, COUNTRY_ZOOM = 14, 5
MAX_MARKER_OFFSET_DEGREES = 0.03


def with_location(
    companies: DataFrame,
    places: DataFrame,
    address_col: str = "address_kbs",
    merge_spellings: bool = False,
) -> DataFrame:
    """Add the ``region``, ``lat``, ``lon`` and ``zoom`` of the first place, by ``ord``, whose
    keyword occurs in the address. The lookup table is inlined as a literal to avoid a join.

    By default, each spelling of a place has its own label. With ``merge_spellings``, entries with
    the same coordinates use the first one's label, so a city is not counted as several regions.
    """
    rows = sorted(
        collect_dictionary_rows(places, "the table of places"), key=lambda row: row.ord
    )
    entries = [row.asDict() for row in rows]
    region_by_coords = {}
    if merge_spellings:
        for entry in entries:
            entry["region"] = region_by_coords.setdefault(
                (entry["lat"], entry["lon"]), entry["region"]
            )
    lookup = literal_table(
        entries, "keyword string, region string, lat double, lon double"
    )
    matches = F.filter(lookup, lambda place: col("_text").contains(place["keyword"]))
    geocoded = companies.withColumn("_text", lower(address_col)).withColumn(
        "_place", get(matches, 0)
    )
    return geocoded.withColumns(
        {
            "region": coalesce("_place.region", lit(UNKNOWN_REGION)),
            "lat": coalesce("_place.lat", lit(COUNTRY_LAT)),
            "lon": coalesce("_place.lon", lit(COUNTRY_LON)),
            "zoom": when(isnull("_place"), COUNTRY_ZOOM).otherwise(PLACE_ZOOM),
        }
    ).drop("_text", "_place")


def build_map_markers(geocoded: DataFrame) -> DataFrame:
    """Build a map marker for each company, jittering matched locations to avoid overlap. The
    jitter is derived from a hash of the ticker, so positions are deterministic across runs.
    """

    def jitter_coordinate(axis: str) -> Column:
        offset = (2 * uniform_hash("ticker", lit(axis)) - 1) * MAX_MARKER_OFFSET_DEGREES
        jitter = when(col("zoom") == PLACE_ZOOM, offset).otherwise(0.0)
        return (col(axis) + jitter).alias(f"map_{axis}")

    return geocoded.select(
        "ticker",
        "region",
        "lat",
        "lon",
        "zoom",
        jitter_coordinate("lat"),
        jitter_coordinate("lon"),
    )


def aggregate_by_region_sector(geocoded: DataFrame) -> DataFrame:
    """Return the company count and total market cap per region and sector."""
    return geocoded.groupBy("region", sector_or_unclassified().alias("sector")).agg(
        count("*").alias("companies"),
        F.sum(zero_if_null("market_cap_vci")).alias("market_cap"),
    )


def get_dominant_sectors(counts: DataFrame, num_regions: int = 6) -> DataFrame:
    """Return the largest sector in each of the top regions. ``UNKNOWN_REGION`` is not a real
    region and is filtered out after ranking, so it can still take up a rank."""
    top_sectors = counts.groupBy("region").agg(
        min_by("sector", struct(-col("companies"), "sector")).alias("sector"),
        F.max("companies").alias("companies"),
    )
    return (
        top_n_rows(top_sectors, num_regions, "companies", ties=["region"])
        .filter(col("region") != UNKNOWN_REGION)
        .select("region", "place", "sector", "companies")
    )
