"""Job that maintains the company master and identifier history tables.

Records are grouped into runs by UTC retrieval date. Upserts are ordered by run date, so loading
several runs in one batch is equivalent to applying them sequentially. Reloading a run overwrites
its export and quarantine partitions, so all sources for a run must be loaded together.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from marketlake.concurrency import (
    describe_error,
    run_concurrently,
    try_map_concurrently,
)
from marketlake.functions.times import utc_date
from marketlake.operators.columns import find_column
from marketlake.operators.union import tagged_union, union_by_name
from marketlake.parameters import require_one_of
from marketlake.plans import listings
from marketlake.plans.audit import RunAudit
from marketlake.quality.universe import (
    MasterQualityMetrics,
    master_summary,
    log_quality_summary,
)
from marketlake.sources.keyed import KeyedTableSpec
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import WriteResult, replace_partitions
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MASTER_LAYOUT = KeyedTableSpec("gold", "company_master", ["company_id"], ["run_date"])
HISTORY_LAYOUT = KeyedTableSpec(
    "gold", "company_identifier_history", listings.HISTORY_KEY, ["run_date"]
)

SourceLoader = Callable[[], DataFrame]


class NoRecordsError(RuntimeError):
    """Raised when no source returns a valid record."""


@dataclass(frozen=True)
class UniverseReport:
    """The stored master, quality metrics for the input and stored data, and per-run audit rows."""

    master: DataFrame
    quality_before: MasterQualityMetrics
    quality_after: MasterQualityMetrics
    failed_sources: dict[str, str]
    audit: DataFrame


def build_universe(
    spark: SparkSession,
    sources: Mapping[str, SourceLoader],
    lake: Lake,
    exchange: str | None = None,
) -> UniverseReport:
    """Load source listings into the master and history tables, optionally for a single exchange.

    Failed sources are logged and skipped, and invalid records are quarantined. Raises
    ``NoRecordsError`` if there are no valid records. As with other failures, an audit row is written.
    """
    if exchange is not None:
        require_one_of("exchange", listings.EXCHANGES, exchange)
    audit = RunAudit(spark, lake, "build_universe")
    now = audit.started_at
    source_dfs, errors = try_map_concurrently(
        spark, lambda name: _materialize_source(name, sources[name], now), sources
    )
    try:
        if not source_dfs:
            raise NoRecordsError("no source could be read")
        records = union_by_name(source_dfs.values())
        deduped_df, _ = run_concurrently(
            spark,
            lambda: _stage_deduplicated_records(records, exchange),
            lambda: quarantine_invalid_records(records, lake),
        )
        quality_before = log_quality_summary(
            master_summary(listings.build_current_master(deduped_df)), "delivered"
        )
        run_concurrently(
            spark,
            lambda: upsert_master(deduped_df, lake, now),
            lambda: upsert_history(deduped_df, lake),
        )
        master = MASTER_LAYOUT.open(spark, lake).read()
        quality_after = log_quality_summary(master_summary(master), "stored")
    except Exception as error:
        audit.failed({**errors, "job": describe_error(error)})
        raise
    audit_df = audit.succeeded(_count_records_per_run(records, deduped_df), errors)
    return UniverseReport(master, quality_before, quality_after, errors, audit_df)


def quarantine_invalid_records(records: DataFrame, lake: Lake) -> WriteResult:
    """Quarantine invalid records in full with their rejection reason, partitioned by run date."""
    rejected_df = listings.get_rejected_records(records).withColumn(
        "run_date", utc_date("retrieved_at")
    )
    return replace_partitions(
        rejected_df, lake.control("rejected_listings"), ["run_date"]
    )


def validate_listings(
    records: DataFrame, lake: Lake
) -> tuple[WriteResult, WriteResult]:
    """Write valid records to silver and quarantine the rest; return both write results."""
    valid_df = listings.get_accepted_records(records).distinct()
    accepted, rejected = run_concurrently(
        records.sparkSession,
        lambda: replace_partitions(valid_df, lake.silver("listings"), ["run_date"]),
        lambda: quarantine_invalid_records(records, lake),
    )
    log.info(
        "accepted %d listing records and rejected %d",
        accepted.written,
        rejected.written,
    )
    return accepted, rejected


def upsert_master(deduped_df: DataFrame, lake: Lake, now: datetime) -> int:
    """Export and upsert each run's master rows; return the number of companies upserted."""
    spark = deduped_df.sparkSession
    timestamp_cols = {"created_at": lit(now), "updated_at": lit(now)}
    master_df = materialize(
        listings.build_master_rows(deduped_df), "master"
    ).rows.withColumns(timestamp_cols)
    _, upsert_count = run_concurrently(
        spark,
        lambda: replace_partitions(
            master_df, lake.export(MASTER_LAYOUT.name), ["run_date"]
        ),
        lambda: MASTER_LAYOUT.open(spark, lake).upsert(master_df),
    )
    log.info("upserted %d companies", upsert_count)
    return upsert_count


def upsert_history(deduped_df: DataFrame, lake: Lake) -> dict[date, int]:
    """Export and upsert each run's identifier history; return the upserted row count per run."""
    spark = deduped_df.sparkSession
    history_df = listings.build_history_rows(deduped_df)
    *_, counts_by_run = run_concurrently(
        spark,
        lambda: replace_partitions(
            history_df, lake.export(HISTORY_LAYOUT.name), ["run_date"]
        ),
        lambda: HISTORY_LAYOUT.open(spark, lake).upsert(history_df),
        lambda: dict(sorted(history_df.groupBy("run_date").count().collect())),
    )
    for run_date, upsert_count in counts_by_run.items():
        log.info("run of %s: upserted %d history rows", run_date, upsert_count)
    log.info(
        "upserted %d history rows in %d runs",
        sum(counts_by_run.values()),
        len(counts_by_run),
    )
    return counts_by_run


def _materialize_source(name: str, loader: SourceLoader, now: datetime) -> DataFrame:
    """Standardize and materialize a source so lazy evaluation does not defer its read errors."""
    source_df = loader()
    for column, default in {"source_name": name, "retrieved_at": now}.items():
        if not find_column(source_df, [column]):
            source_df = source_df.withColumn(column, lit(default))
    return materialize(listings.standardize_records(source_df), "source").rows


def _stage_deduplicated_records(records: DataFrame, exchange: str | None) -> DataFrame:
    valid_df = listings.get_accepted_records(records)
    if exchange is not None:
        valid_df = valid_df.filter(col("exchange") == exchange)
    staged = materialize(listings.deduplicate_per_run(valid_df), "listings")
    if not staged.written:
        raise NoRecordsError("no source gave a valid record")
    return staged.rows


def _count_records_per_run(records: DataFrame, deduped_df: DataFrame) -> DataFrame:
    dfs_by_side = {
        "in": records.select(utc_date("retrieved_at").alias("run_date")),
        "out": deduped_df.select("run_date", "company_id").distinct(),
    }
    return (
        tagged_union(dfs_by_side, "side")
        .groupBy("run_date")
        .agg(
            expr("count_if(side = 'in') AS records_in"),
            expr("count_if(side = 'out') AS records_out"),
        )
    )
