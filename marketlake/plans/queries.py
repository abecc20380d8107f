"""Lake-building jobs exposed as named queries over a directory of raw tables.

Jobs that write tables run against a scratch lake, and their queries return the stored rows.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketlake.operators.columns import conform_to_schema
from marketlake.operators.union import tagged_union
from marketlake.plans import (
    collection,
    gold,
    identity,
    listings,
    manifest,
    overviews,
    pages,
    refresh,
    silver,
    statements,
    universe,
    warehouse,
)
from marketlake.plans.inputs import (
    read_accepted_listings,
    read_lines_and_rules,
    listing_records,
    measure_rules,
)
from marketlake.sources.catalog import Warehouse
from marketlake.sources.lake import Lake
from marketlake.sources.raw import (
    CORPORATE_TABLES,
    DELIVERY_DATE,
    corporate_paths,
    raw_path,
    read_raw_inferred_schema,
    read_raw,
)
from marketlake.sources.scratch import materialize


def universe_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company master from all runs of listing records and return the stored rows."""
    sources = {
        "listing_records": lambda: read_raw_inferred_schema(
            spark, folder, "listing_records"
        )
    }
    return universe.build_universe(spark, sources, Lake.scratch(spark)).master.select(
        "company_id",
        "ticker",
        "company_name",
        "exchange",
        "isin",
        "listing_date",
        "delisting_date",
        "status",
        "sector",
        "industry",
        "website",
        "source_name",
        "source_url",
        "retrieved_at",
    )


def identifier_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each company's ticker and exchange history and return the stored rows."""
    lake = Lake.scratch(spark)
    deduped_df = listings.deduplicate_per_run(
        read_accepted_listings(spark, folder), *listings.HISTORY_INPUT_COLUMNS
    )
    universe.upsert_history(materialize(deduped_df, "listings").rows, lake)
    return universe.HISTORY_LAYOUT.open(spark, lake).read().drop("run_date")


def listing_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid listings with normalized tickers and exchanges and resolved company names."""
    overviews_df = read_raw(spark, folder, "company_overviews")
    return listings.with_resolved_names(
        read_accepted_listings(spark, folder), overviews_df
    )


def listing_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quarantined listing records with their rejection reasons."""
    _, rejected = universe.validate_listings(
        listing_records(spark, folder), Lake.scratch(spark)
    )
    return rejected.rows.select("row_id", "ticker", "exchange", "source_name", "reason")


def ticker_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the companies that have been listed under more than one ticker."""
    deduped_df = listings.deduplicate_per_run(
        read_accepted_listings(spark, folder), "company_id"
    )
    return identity.find_multi_ticker_companies(deduped_df)


def identifier_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's sequence of tickers and exchanges with their validity intervals."""
    deduped_df = listings.deduplicate_per_run(
        read_accepted_listings(spark, folder), *listings.HISTORY_INPUT_COLUMNS
    )
    return identity.build_listing_timeline(listings.build_history_rows(deduped_df))


def company_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one ID to all listings transitively linked by ticker, exchange and ISIN changes."""
    return identity.resolve_company_ids(read_accepted_listings(spark, folder))


def pending_fetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return every (ticker, dataset, period) that has never been fetched successfully."""
    tasks_df = manifest.plan_tasks(
        listings.get_distinct_tickers(read_raw(spark, folder, "listing_records"))
    )
    return manifest.get_pending_tasks(
        tasks_df, read_raw(spark, folder, "fetch_manifest")
    )


def fetch_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count successful, empty and failed fetches per day and dataset."""
    return manifest.aggregate_daily_outcomes(read_raw(spark, folder, "fetch_manifest"))


def statement_collection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a collection run and return the outcome for each of a ticker's statements."""
    report = collection.collect_statements(
        read_raw_inferred_schema(spark, folder, "statement_sheets"),
        read_raw(spark, folder, "listing_records"),
        Lake.scratch(spark),
        DELIVERY_DATE,
        earlier_manifest=read_raw(spark, folder, "fetch_manifest"),
        source_url=raw_path(folder, "statement_sheets"),
    )
    return report.outcomes.withColumnRenamed("dataset", "statement_type").select(
        "ticker",
        "statement_type",
        "period",
        "status",
        "backend",
        "row_count",
        "document_id",
    )


def corporate_collection_run(spark: SparkSession, folder: str) -> DataFrame:
    """Resume a collection run and return each ticker's outcomes for the five corporate datasets."""
    report = collection.collect_corporate(
        spark,
        lambda dataset: read_raw_inferred_schema(
            spark, folder, CORPORATE_TABLES[dataset]
        ),
        read_raw(spark, folder, "listing_records"),
        Lake.scratch(spark),
        DELIVERY_DATE,
        earlier_manifest=read_raw(spark, folder, "fetch_manifest"),
    )
    return report.outcomes.select(
        "ticker", "dataset", "status", "row_count", "document_id"
    )


def page_metrics_append(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the EPS, P/E, P/B and book value per share facts of every parseable page."""
    report = pages.append_page_metrics(
        read_raw(spark, folder, "metric_pages"), Lake.scratch(spark)
    )
    return report.facts.rows.select("row_id", "ticker", *pages.METRIC_LABELS.values())


def overview_provider_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each provider's latest overview into one row per company."""
    return overviews.merge_providers(read_raw(spark, folder, "company_overviews"))


def analyst_insight_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the target price, rating, upgrade flag and note from analyst insight dict strings."""
    return overviews.parse_analyst_insights(
        read_raw(spark, folder, "company_overviews")
    )


def silver_corporate_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build the corporate master and return a subset of each dataset's columns."""
    report = silver.build_corporate_master(
        spark, corporate_paths(folder), Lake.scratch(spark)
    )
    return report.master().select(
        "dataset",
        "row_id",
        "ticker",
        "document_id",
        "organ_name_vci",
        "share_holder",
        "officer_name",
        "update_date",
        "roe",
        "time",
        "close",
    )


def silver_financials_master(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the wide statement master for shares, with missing amounts set to 0."""
    folders = [raw_path(folder, "statement_sheets")]
    return silver.build_financials_master(spark, folders, Lake.scratch(spark)).master()


def silver_statement_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot all wide statements within the ten-year lookback and return the stored line items."""
    sheets_df = read_raw_inferred_schema(spark, folder, "statement_sheets").distinct()
    result = silver.build_line_items(sheets_df, Lake.scratch(spark), DELIVERY_DATE)
    return result.rows.drop("retrieved_at")


def statements_to_gold_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Load wide provider responses through bronze and silver and return the gold ratio table."""
    layers = statements.build_all_layers(
        read_raw_inferred_schema(spark, folder, "statement_sheets"),
        measure_rules(spark, folder),
        Lake.scratch(spark),
        DELIVERY_DATE,
        source_url=raw_path(folder, "statement_sheets"),
    )
    return layers.gold.rows


def gold_ratios_zero_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the ratio table, with missing measures and ratios set to 0."""
    lines, rules = read_lines_and_rules(spark, folder)
    return gold.build_ratios(lines, rules, Lake.scratch(spark), nulls="zero").table.rows


def gold_ratios_null_kept(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the financial fact table, leaving missing measures and ratios null."""
    lines, rules = read_lines_and_rules(spark, folder)
    return gold.build_ratios(lines, rules, Lake.scratch(spark), nulls="keep").table.rows


def gold_ratios_incremental_refresh(
    spark: SparkSession, folder: str, *, new_from: date = DELIVERY_DATE.replace(day=1)
) -> DataFrame:
    """Incrementally load line items retrieved since ``new_from`` and tag reports by change type."""
    lines, rules = read_lines_and_rules(spark, folder)
    lake = Lake.scratch(spark)
    is_before_cutoff = col("retrieved_at") < datetime.combine(
        new_from, time(), timezone.utc
    )
    refresh.refresh_measures(lines.filter(is_before_cutoff), rules, lake)
    previous_df = refresh.read_stored_reports(spark, lake)
    refresh.refresh_measures(lines.filter(~is_before_cutoff), rules, lake)
    return refresh.with_change_type(
        refresh.read_stored_reports(spark, lake), previous_df
    )


def gold_dimensions_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the company, officer and shareholder dimensions and return the company dimension."""
    corporate_df = _read_corporate_shares(
        spark, folder, "overview", "officers", "shareholders"
    )
    dimensions = gold.build_dimensions(
        corporate_df, Lake.scratch(spark), has_copies=True
    )
    return dimensions["dim_company"].rows


def gold_facts_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily price and ratio series fact tables and return the daily prices."""
    corporate_df = _read_corporate_shares(
        spark, folder, "price_history", "ratio_summary"
    )
    prices = gold.build_facts(corporate_df, Lake.scratch(spark), has_copies=True)[
        "fact_daily_prices"
    ]
    schema_ddl = """
        row_id bigint, ticker string, time timestamp, open double, high double, low double,
        close double, volume double, retrieved_at timestamp, document_id string"""
    return conform_to_schema(prices.rows, StructType.fromDDL(schema_ddl))


def corporate_warehouse_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the five corporate datasets to the warehouse and return its company dimension."""
    report = warehouse.sync_corporate(corporate_paths(folder), Warehouse.scratch(spark))
    if report.companies is None:
        raise RuntimeError(
            f"the overviews could not be loaded: {report.errors['overview']}"
        )
    return report.companies.rows


def _read_corporate_shares(
    spark: SparkSession, folder: str, *datasets: str
) -> DataFrame:
    tables = {
        name: read_raw_inferred_schema(spark, folder, CORPORATE_TABLES[name])
        for name in datasets
    }
    return silver.filter_shares(tagged_union(tables, "dataset"))
