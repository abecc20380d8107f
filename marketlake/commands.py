"""Entry points for the scheduled jobs. Each public function is exposed as a CLI command.

``data`` is the directory of raw input tables, and ``lake`` is the root directory for job output.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from marketlake.analytics import scorecard
from marketlake.functions.periods import DEFAULT_LOOKBACK_YEARS
from marketlake.lookups import ratios, records
from marketlake.parameters import require_one_of
from marketlake.plans import (
    archive,
    collection,
    gold,
    layers,
    pages,
    refresh,
    silver,
    statements,
    universe,
    warehouse,
)
from marketlake.plans.answers import DEFAULT_PRICE_YEARS, PROVIDERS
from marketlake.plans.inputs import read_lines_and_rules, measure_rules
from marketlake.plans.manifest import CORPORATE_DATASETS, PERIODS, STATEMENT_TYPES
from marketlake.quality import columns
from marketlake.sources.bronze import read_tree
from marketlake.sources.catalog import Warehouse
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import read_union_table
from marketlake.sources.raw import (
    CORPORATE_TABLES,
    raw_path,
    read_raw_inferred_schema,
    read_raw,
)
from marketlake.streaming import jobs
from marketlake.streaming.arrivals import read_raw_stream

log = logging.getLogger(__name__)

KEYED_TABLES = (
    universe.MASTER_LAYOUT,
    universe.HISTORY_LAYOUT,
    refresh.REPORT_MEASURES,
    jobs.LINE_ITEMS_SPEC,
    jobs.PRICES_SPEC,
    jobs.COMPANIES_SPEC,
    jobs.RATIOS_SPEC,
    jobs.FETCH_PROGRESS_SPEC,
)


def build_universe(
    spark: SparkSession,
    sources: Sequence[str],
    lake: Lake,
    *,
    exchange: str | None = None,
) -> None:
    """Load Parquet company listings into the company master and identifier history tables."""
    readers = {path: partial(read_tree, spark, path) for path in sources}
    universe.build_universe(spark, readers, lake, exchange)


def collect_statements(
    spark: SparkSession,
    data: str,
    lake: Lake,
    *,
    tickers: Sequence[str] = (),
    statement_types: Sequence[str] = STATEMENT_TYPES,
    periods: Sequence[str] = PERIODS,
    years: int = DEFAULT_LOOKBACK_YEARS,
    first_provider: str = PROVIDERS[0],
    resume: bool = True,
    earlier_manifest: str | None = None,
    as_of: date | None = None,
) -> None:
    """Ingest statements into bronze for the given tickers (default: the company master)."""
    collection.collect_statements(
        read_raw_inferred_schema(spark, data, "statement_sheets"),
        tickers or universe.MASTER_LAYOUT.open(spark, lake).read(),
        lake,
        as_of or _today(),
        statement_types=statement_types,
        periods=periods,
        years=years,
        first_provider=first_provider,
        resume=resume,
        earlier_manifest=_read_optional(spark, earlier_manifest),
        source_url=raw_path(data, "statement_sheets"),
    )


def collect_every_fetch(
    spark: SparkSession, data: str, lake: Lake, *, first_provider: str = PROVIDERS[0]
) -> None:
    """Ingest the first valid response of each statement fetch and record the failed responses."""
    collection.collect_all_fetches(
        read_raw_inferred_schema(spark, data, "statement_sheets"),
        lake,
        first_provider=first_provider,
        source_url=raw_path(data, "statement_sheets"),
    )


def collect_corporate(
    spark: SparkSession,
    data: str,
    lake: Lake,
    *,
    tickers: Sequence[str] = (),
    datasets: Sequence[str] = CORPORATE_DATASETS,
    price_years: int = DEFAULT_PRICE_YEARS,
    resume: bool = True,
    earlier_manifest: str | None = None,
    as_of: date | None = None,
) -> None:
    """Ingest corporate datasets into bronze for the given tickers (default: the company master)."""
    collection.collect_corporate(
        spark,
        lambda dataset: read_raw_inferred_schema(
            spark, data, CORPORATE_TABLES[dataset]
        ),
        tickers or universe.MASTER_LAYOUT.open(spark, lake).read(),
        lake,
        as_of or _today(),
        datasets=datasets,
        price_years=price_years,
        resume=resume,
        earlier_manifest=_read_optional(spark, earlier_manifest),
    )


def append_page_metrics(spark: SparkSession, data: str, lake: Lake) -> None:
    """Append valuation metrics from scraped web pages to their fact table."""
    pages.append_page_metrics(read_raw(spark, data, "metric_pages"), lake)


def import_prices(spark: SparkSession, folder: str, lake: Lake) -> None:
    """Overwrite the archived prices table with all readable files in a directory tree."""
    archive.import_prices(spark, folder, lake)


def build_silver(spark: SparkSession, lake: Lake, *, as_of: date | None = None) -> None:
    """Rebuild both silver master tables and the long-format line items from bronze."""
    layers.build_silver(spark, lake, as_of or _today())


def build_gold(spark: SparkSession, data: str, lake: Lake) -> None:
    """Rebuild all dimension and fact tables from silver. Only measure rules come from raw data."""
    corporate_df = read_union_table(spark, lake.silver(silver.CORPORATE_MASTER))
    line_items_df = read_tree(spark, lake.silver(silver.LINE_ITEMS))
    layers.build_gold(corporate_df, line_items_df, measure_rules(spark, data), lake)


def refresh_lake(
    spark: SparkSession,
    data: str,
    lake: Lake,
    *,
    tickers: Sequence[str] = (),
    resume: bool = False,
    as_of: date | None = None,
) -> DataFrame:
    """Ingest the given or all listed tickers, rebuild silver and gold, and rank the companies."""
    requested_tickers = tickers or read_raw(spark, data, "listing_records")
    layers.refresh_lake(spark, data, requested_tickers, lake, as_of or _today(), resume)
    return rank_companies(spark, lake)


def rank_companies(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rank and score every company from the stored gold tables."""
    return scorecard.ranking(spark, lake).orderBy(asc_nulls_last("roe_rank"), "ticker")


def top_reports(
    spark: SparkSession, lake: Lake, *, column: str = "roe_pct", count: int = 10
) -> DataFrame:
    """Show the top N rows of the financial fact table by a measure or ratio."""
    return ratios.top_reports(
        gold.read_gold(spark, lake, gold.FINANCIALS), column, count
    )


def company_records(spark: SparkSession, ticker: str, lake: Lake) -> DataFrame:
    """Show a company's stored prices, officers and shareholders, sorted by section and sequence."""
    return records.get_company_records(spark, lake, ticker).orderBy("section", "seq")


def read_gold(
    spark: SparkSession,
    table: str,
    lake: Lake,
    *,
    ticker: str | None = None,
    first: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Show or export a gold table, optionally filtered by ticker or limited to its top N rows."""
    if ticker is None:
        df = gold.read_gold(spark, lake, table)
    else:
        df = records.get_company_rows(spark, lake, table, ticker)
    return df if first is None else records.preview(df, first, order)


def build_ratios(
    spark: SparkSession, data: str, lake: Lake, *, nulls: str = "keep"
) -> None:
    """Rebuild a gold ratio table from stored line items, keeping or zero-filling nulls."""
    gold.build_ratios(*read_lines_and_rules(spark, data), lake, nulls)


def refresh_measures(spark: SparkSession, data: str, lake: Lake) -> None:
    """Merge a new batch of line items into the gold measures table."""
    refresh.refresh_measures(*read_lines_and_rules(spark, data), lake)


def build_all_layers(
    spark: SparkSession,
    data: str,
    lake: Lake,
    *,
    years: int = DEFAULT_LOOKBACK_YEARS,
    as_of: date | None = None,
) -> None:
    """Process wide-format statements through bronze and silver into the gold ratio table."""
    statements.build_all_layers(
        read_raw_inferred_schema(spark, data, "statement_sheets"),
        measure_rules(spark, data),
        lake,
        as_of or _today(),
        years=years,
        source_url=raw_path(data, "statement_sheets"),
    )


def build_scorecard(
    spark: SparkSession, lake: Lake, *, data: str | None = None
) -> None:
    """Rebuild the dashboard's company scorecard table from gold, or from raw data if provided."""
    if data is None:
        scorecard_df = scorecard.build_scorecard_from_gold(spark, lake)
    else:
        tables = ("company_overviews", "ratio_summaries", "price_history")
        input_dfs = (read_raw(spark, data, table) for table in tables)
        scorecard_df = scorecard.scorecard(
            *input_dfs, *read_lines_and_rules(spark, data)
        )
    scorecard.write_scorecard(scorecard_df, lake)


def sync_corporate(spark: SparkSession, lake: Lake, database: str) -> None:
    """Copy the bronze corporate datasets into a database and rebuild its company dimension."""
    warehouse.sync_corporate(
        layers.get_corporate_folders(lake), Warehouse.open(spark, database)
    )


def sync_first_found(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Load each corporate dataset into a database from the highest-priority layout in a folder."""
    return warehouse.sync_first_found(folder, Warehouse.open(spark, database))


def load_folder(spark: SparkSession, folder: str, database: str) -> DataFrame:
    """Load every Parquet dataset in a folder into a database."""
    return warehouse.load_folder(folder, Warehouse.open(spark, database))


def load_ratios_csv(
    spark: SparkSession, path: str, database: str, *, line_breaks: bool | None = None
) -> None:
    """Overwrite a database's imported ratios table with the contents of a CSV file."""
    warehouse.load_csv_table(
        path, Warehouse.open(spark, database), line_breaks=line_breaks
    )


def publish_tables(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    tables: Sequence[str] = warehouse.PUBLISHED_TABLES,
) -> DataFrame:
    """Copy gold tables from the source database to the target, overwriting existing copies."""
    return warehouse.publish_tables(
        Warehouse(spark, source), Warehouse.open(spark, target), tables
    )


def diagnose(spark: SparkSession, database: str, report: str) -> None:
    """Write a text report profiling the columns and nulls of every table in a database."""
    db = Warehouse(spark, database)
    columns.diagnose(spark, db.read, db.names(), report)


def stream(
    spark: SparkSession, table: str, data: str, lake: Lake, *, every: str | None = None
) -> None:
    """Stream a raw table's new files until caught up, or on a trigger interval like "1 minute"."""
    load_rules = partial(measure_rules, spark, data)
    stream_starters = {
        "statement_sheets": lambda df: jobs.start_line_items_stream(
            df, lake, _today(), every
        ),
        "statement_lines": lambda df: jobs.start_ratios_stream(
            df, load_rules(), lake, every
        ),
        "price_history": lambda df: jobs.start_prices_stream(df, lake, every),
        "company_overviews": lambda df: jobs.start_companies_stream(df, lake, every),
        "fetch_manifest": lambda df: jobs.start_fetch_progress_stream(df, lake, every),
    }
    require_one_of("table", stream_starters, table)
    stream_starters[table](read_raw_stream(spark, data, table)).query.awaitTermination()


def read_table(spark: SparkSession, table: str, lake: Lake) -> DataFrame:
    """Show or export a keyed (upsert) table, such as company_master."""
    return _open_keyed_table(spark, table, lake).read()


def compact_table(spark: SparkSession, table: str, lake: Lake) -> None:
    """Compact a keyed (upsert) table. Run only when no other job is writing to it."""
    keyed_table = _open_keyed_table(spark, table, lake)
    keyed_table.compact()
    log.info("no longer needed: %s", " ".join(keyed_table.superseded_folders()))


def _open_keyed_table(spark: SparkSession, name: str, lake: Lake) -> KeyedTable:
    specs_by_name = {spec.name: spec for spec in KEYED_TABLES}
    require_one_of("table", specs_by_name, name)
    return specs_by_name[name].open(spark, lake)


def _today() -> date:
    return datetime.now(timezone.utc).date()


def _read_optional(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_tree(spark, path) if path else None
