"""Named queries that run a streaming job over all available raw data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans.inputs import measure_rules
from marketlake.sources.lake import Lake
from marketlake.sources.raw import DELIVERY_DATE
from marketlake.streaming import jobs
from marketlake.streaming.arrivals import read_raw_stream


def stream_silver_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build current line items from a stream of wide statements; restatements replace old values."""
    sheets = read_raw_stream(spark, folder, "statement_sheets")
    stream = jobs.start_line_items_stream(sheets, Lake.scratch(spark), DELIVERY_DATE)
    return stream.result().select(*jobs.LINE_COLUMNS)


def stream_price_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert duplicate, late and adjusted fetches into one price bar per share and trading day."""
    stream = jobs.start_prices_stream(
        read_raw_stream(spark, folder, "price_history"), Lake.scratch(spark)
    )
    return stream.result().select(*jobs.PRICE_COLUMNS)


def stream_dim_company(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company dimension from a stream of overview documents."""
    documents = read_raw_stream(spark, folder, "company_overviews")
    stream = jobs.start_companies_stream(documents, Lake.scratch(spark))
    return stream.result().select(*jobs.COMPANY_COLUMNS)


def stream_gold_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gold ratios from a stream of line items."""
    lines = read_raw_stream(spark, folder, "statement_lines")
    return jobs.start_ratios_stream(
        lines, measure_rules(spark, folder), Lake.scratch(spark)
    ).result()


def stream_fetch_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetch outcomes per hour and dataset from the manifest of a running ingestion job."""
    manifest = read_raw_stream(spark, folder, "fetch_manifest")
    return jobs.start_fetch_progress_stream(manifest, Lake.scratch(spark)).result()
