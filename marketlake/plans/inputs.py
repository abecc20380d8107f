"""Readers for the raw input tables shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import listings
from marketlake.plans.measures import MeasureRule, load_rules
from marketlake.sources.raw import read_raw_inferred_schema, read_raw


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all listing records and conform them to the standard schema."""
    return listings.standardize_records(
        read_raw_inferred_schema(spark, folder, "listing_records")
    )


def read_accepted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid listing records, normalized and assigned a ``company_id``."""
    return listings.get_accepted_records(listing_records(spark, folder))


def measure_rules(spark: SparkSession, folder: str) -> dict[str, MeasureRule]:
    """Read the rules that map line items to measures."""
    return load_rules(read_raw(spark, folder, "measure_rules"))


def read_lines_and_rules(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, dict[str, MeasureRule]]:
    """Read the statement line items and the measure rules."""
    return read_raw(spark, folder, "statement_lines"), measure_rules(spark, folder)
