"""End-to-end lake refresh. Each layer is built solely from the persisted layer before it."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketlake.concurrency import describe_error, run_concurrently
from marketlake.plans import collection, gold, silver
from marketlake.plans.audit import RunAudit
from marketlake.plans.inputs import measure_rules
from marketlake.plans.manifest import CORPORATE_DATASETS
from marketlake.plans.measures import Rules
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import PopulatedColumns, WriteResult
from marketlake.sources.raw import CORPORATE_TABLES, raw_path, read_raw_inferred_schema

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverLayer:
    """Build results for the corporate master, financials master and long-format line items."""

    corporate: silver.SilverReport
    statements: silver.SilverReport
    lines: WriteResult


def get_corporate_folders(lake: Lake) -> dict[str, str]:
    """Return the bronze directory of each corporate dataset."""
    return {
        name: lake.bronze(collection.BRONZE_CORPORATE, name)
        for name in CORPORATE_DATASETS
    }


def refresh_lake(
    spark: SparkSession,
    data: str,
    tickers: DataFrame | Sequence[str],
    lake: Lake,
    as_of: date,
    resume: bool = False,
) -> dict[str, WriteResult]:
    """Ingest the tickers' responses from a directory of raw tables, then rebuild silver and gold.

    Returns the gold tables. With ``resume``, tasks previously logged as ok are skipped. In either
    mode an interrupted run is safe to retry, and every run adds a row to the audit table.
    """
    audit = RunAudit(spark, lake, "refresh_lake")

    def read_responses(dataset: str) -> DataFrame:
        return read_raw_inferred_schema(spark, data, CORPORATE_TABLES[dataset])

    try:
        sheets = read_raw_inferred_schema(spark, data, "statement_sheets")
        source_path = raw_path(data, "statement_sheets")
        collection_reports = {
            "statements": collection.collect_statements(
                sheets, tickers, lake, as_of, resume=resume, source_url=source_path
            ),
            "corporate": collection.collect_corporate(
                spark, read_responses, tickers, lake, as_of, resume=resume
            ),
        }
        silver_layer = build_silver(spark, lake, as_of)
        rules = measure_rules(spark, data)
        corporate = silver_layer.corporate
        gold_tables = build_gold(
            corporate.master(), silver_layer.lines.rows, rules, lake, corporate.filled
        )
    except Exception as error:
        audit.failed({"job": describe_error(error)})
        raise
    master_reports = (silver_layer.corporate, silver_layer.statements)
    error_counts = {
        name: report.counts["error"] for name, report in collection_reports.items()
    }
    errors = {
        name: f"{count} documents failed"
        for name, count in error_counts.items()
        if count
    }
    errors |= {
        file: "unreadable" for report in master_reports for file in report.unreadable
    }
    rows_in = sum(r.rows_read for r in master_reports)
    rows_out = sum(t.written for t in gold_tables.values())
    audit.succeeded(audit.single_run(as_of, rows_in, rows_out), errors)
    log.info(
        "refreshed the lake: %d bronze rows in, %d gold rows out", rows_in, rows_out
    )
    return gold_tables


def build_silver(spark: SparkSession, lake: Lake, as_of: date) -> SilverLayer:
    """Rebuild the silver master tables and line items from bronze."""
    statements_dir = lake.bronze(collection.BRONZE_STATEMENTS)
    results = run_concurrently(
        spark,
        lambda: silver.build_corporate_master(spark, get_corporate_folders(lake), lake),
        lambda: silver.build_financials_master(spark, [statements_dir], lake),
        lambda: silver.build_current_line_items(spark, statements_dir, lake, as_of),
    )
    return SilverLayer(*results)


def build_gold(
    corporate: DataFrame,
    line_items: DataFrame,
    rules: Rules,
    lake: Lake,
    filled: PopulatedColumns | None = None,
) -> dict[str, WriteResult]:
    """Rebuild all dimension and fact tables from the silver corporate master and line items.

    Passing the master's populated columns as ``filled`` saves a scan without changing the output.
    """
    results = run_concurrently(
        corporate.sparkSession,
        lambda: gold.build_dimensions(corporate, lake, filled=filled),
        lambda: gold.build_profiles(corporate, lake),
        lambda: gold.build_facts(corporate, lake, filled=filled),
        lambda: gold.build_financial_facts(line_items, rules, lake),
    )
    return {name: table for tables in results for name, table in tables.items()}
