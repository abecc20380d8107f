"""Streaming jobs. Each produces the same final table regardless of row order or micro-batch
boundaries. None uses a watermark, because fetches can arrive weeks late.

Latest-record jobs are stateless: the target table's ordering columns resolve conflicts on upsert.
Aggregation jobs keep running aggregates in Spark state and upsert only the changed groups.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from marketlake.functions.times import utc_hour_start
from marketlake.operators.latest import FETCH_ORDER
from marketlake.plans import measures, overviews, silver
from marketlake.plans.answers import PROVIDERS
from marketlake.plans.manifest import outcome_counts
from marketlake.sources.keyed import KeyedTableSpec
from marketlake.sources.lake import Lake
from marketlake.streaming.arrivals import deduplicate_stream, with_period_columns
from marketlake.streaming.upserts import TableStream, start_upsert_stream

LINE_KEY = ("ticker", "statement_type", "period", "item_id", "report_period")
LINE_COLUMNS = (*LINE_KEY, "item", "value", "backend", "retrieved_at")
PRICE_COLUMNS = (
    "ticker",
    "time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "retrieved_at",
)
COMPANY_COLUMNS = (
    "ticker",
    "company_name",
    "sector_level1",
    "exchange",
    "address",
    "market_cap",
    "document_id",
)

# Partition the two large tables by year so that a micro-batch rewrites only the affected years.
_REPORT_YEAR = "left(report_period, 4)"
_TRADING_YEAR = "year(date_from_unix_date(int(floor(unix_seconds(time) / 86400))))"

LINE_ITEMS_SPEC = KeyedTableSpec(
    "silver",
    "current_line_items",
    LINE_KEY,
    ["retrieved_at", "preferred", "row_id"],
    _REPORT_YEAR,
)
PRICES_SPEC = KeyedTableSpec(
    "gold", "current_prices", ["ticker", "time"], FETCH_ORDER, _TRADING_YEAR
)
COMPANIES_SPEC = KeyedTableSpec(
    "gold", "current_companies", ["ticker"], overviews.OVERVIEW_ORDER
)
RATIOS_SPEC = KeyedTableSpec("gold", "current_ratios", measures.REPORT_KEY)
FETCH_PROGRESS_SPEC = KeyedTableSpec(
    "gold", "fetch_progress", ["hour_start", "dataset"]
)


def start_line_items_stream(
    sheets: DataFrame, lake: Lake, as_of: date, every: str | None = None
) -> TableStream:
    """Upsert the latest value of each share's line items, breaking ties by preferred provider.
    A period that opens while the stream is running is picked up from the first file that has it.
    """

    def extract_line_items(batch_df: DataFrame) -> DataFrame:
        valid_df = silver.filter_shares(with_period_columns(batch_df)).filter(
            "item_id IS NOT NULL"
        )
        is_preferred = (col("backend") == PROVIDERS[0]).alias("preferred")
        return silver.line_items(valid_df, as_of).select(
            *LINE_COLUMNS, is_preferred, "row_id"
        )

    return start_upsert_stream(sheets, LINE_ITEMS_SPEC, lake, every, extract_line_items)


def start_prices_stream(
    prices: DataFrame, lake: Lake, every: str | None = None
) -> TableStream:
    """Upsert one price bar per share and trading day, taking all columns from the latest fetch."""
    bars_df = (
        silver.filter_shares(prices)
        .filter("time IS NOT NULL")
        .select(*PRICE_COLUMNS, "row_id")
    )
    return start_upsert_stream(bars_df, PRICES_SPEC, lake, every)


def start_companies_stream(
    documents: DataFrame, lake: Lake, every: str | None = None
) -> TableStream:
    """Upsert one row per company from its latest overview."""
    companies_df = overviews.build_dimension_rows(documents).select(
        *COMPANY_COLUMNS, *COMPANIES_SPEC.order
    )
    return start_upsert_stream(companies_df, COMPANIES_SPEC, lake, every)


def start_ratios_stream(
    lines: DataFrame, rules: measures.Rules, lake: Lake, every: str | None = None
) -> TableStream:
    """Upsert each report's measures and ratios, even if its statements span micro-batches."""
    return start_upsert_stream(
        measures.compute_financial_ratios(lines, rules), RATIOS_SPEC, lake, every
    )


def start_fetch_progress_stream(
    manifest: DataFrame, lake: Lake, every: str | None = None
) -> TableStream:
    """Upsert fetch outcome counts per UTC hour and dataset, ignoring duplicate manifest entries."""
    counts_df = (
        deduplicate_stream(manifest.select(*FETCH_ORDER, "dataset", "status"))
        .groupBy(utc_hour_start("retrieved_at").alias("hour_start"), "dataset")
        .agg(count("*").alias("attempts"), *outcome_counts())
    )
    return start_upsert_stream(counts_df, FETCH_PROGRESS_SPEC, lake, every)
