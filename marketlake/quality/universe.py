"""Data quality checks on the company master, for constraints that Parquet cannot enforce."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
)

from marketlake.concurrency import run_concurrently
from marketlake.plans.listings import ACTIVE, EXCHANGES, LISTING_KEY
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import replace_table

log = logging.getLogger(__name__)

ALL_EXCHANGES = "ALL"

# Summary counts keyed by (metric, exchange).
MasterQualityMetrics = dict[tuple[str, str], int]


def find_duplicate_listings(master_df: DataFrame) -> DataFrame:
    """Return listings that are active under multiple company IDs, e.g. after an ISIN change."""
    return (
        master_df.filter(col("status") == ACTIVE)
        .groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("companies"),
            # Each run keeps one record per listing, so this list grows by at most one ID per run.
            array_join(sort_array(collect_list("company_id")), ",").alias(
                "company_ids"
            ),
        )
        .filter("companies > 1")
    )


def incomplete_companies(master_df: DataFrame) -> DataFrame:
    """Return companies whose null, blank or ``nan`` name was replaced with their ticker.

    ``missing_field`` is always ``company_name``: records missing any other required field are
    quarantined upstream.
    """
    missing_field = lit("company_name").alias("missing_field")
    return master_df.filter("name_replaced").select(
        "company_id", *LISTING_KEY, "source_name", missing_field
    )


def master_summary(master_df: DataFrame) -> DataFrame:
    """Compute quality metrics in a single pass, as ``metric``, ``exchange`` and ``n`` columns.

    Covers total companies, duplicate listings and missing names overall, and active companies
    per exchange.
    """
    listing_counts_df = master_df.groupBy(*LISTING_KEY).agg(
        count("*").alias("companies"),
        count_if(col("status") == ACTIVE).alias("active"),
        count_if("name_missing").alias("unnamed"),
    )
    metric_specs = [
        ("total_companies", ALL_EXCHANGES, "sum(companies)"),
        ("duplicate_pairs", ALL_EXCHANGES, "count_if(active > 1)"),
        ("missing_name", ALL_EXCHANGES, "sum(unnamed)"),
        *(
            (
                "active_companies",
                exchange,
                f"sum(active) FILTER (WHERE exchange = '{exchange}')",
            )
            for exchange in EXCHANGES
        ),
    ]
    metric_structs = (
        expr(
            f"struct('{metric}' AS metric, '{exchange}' AS exchange, coalesce({agg_sql}, 0) AS n)"
        )
        for metric, exchange, agg_sql in metric_specs
    )
    summary_df = listing_counts_df.agg(array(*metric_structs).alias("rows")).select(
        inline("rows")
    )
    return summary_df.filter((col("exchange") == ALL_EXCHANGES) | (col("n") > 0))


def log_quality_summary(summary_df: DataFrame, label: str) -> MasterQualityMetrics:
    """Collect and log the small summary table, warning on duplicate listings and missing names."""
    metrics = {(row.metric, row.exchange): row.n for row in summary_df.collect()}
    log.info("quality of the %s master: %s", label, metrics)
    if duplicate_count := metrics["duplicate_pairs", ALL_EXCHANGES]:
        log.warning(
            "%d listings of the %s master are active under several ids",
            duplicate_count,
            label,
        )
    if missing_name_count := metrics["missing_name", ALL_EXCHANGES]:
        log.warning(
            "%d companies of the %s master came without a name",
            missing_name_count,
            label,
        )
    return metrics


def audit_master(master_df: DataFrame, lake: Lake) -> DataFrame:
    """Write the quality summary and incomplete companies, then log and return the summary."""
    summary_result, _ = run_concurrently(
        master_df.sparkSession,
        lambda: replace_table(
            master_summary(master_df), lake.control("master_summary")
        ),
        lambda: replace_table(
            incomplete_companies(master_df), lake.control("incomplete_companies")
        ),
    )
    log_quality_summary(summary_result.rows, "stored")
    return summary_result.rows
