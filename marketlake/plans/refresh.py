"""Incrementally refresh gold measures from new line items, without rereading earlier loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, struct, when

from marketlake.plans.measures import (
    CORE_MEASURES,
    REPORT_KEY,
    Rules,
    pivot_measures,
    drop_incomplete_reports,
)
from marketlake.sources.keyed import KeyedTableSpec
from marketlake.sources.lake import Lake
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

REPORT_MEASURES = KeyedTableSpec("gold", "report_measures", REPORT_KEY)


def refresh_measures(lines: DataFrame, rules: Rules, lake: Lake) -> int:
    """Merge new line items into the stored measures and return the number of reports upserted.

    Each measure is a max aggregate, so taking the greater of the stored and new values matches a
    full rebuild and makes the refresh idempotent. Only new or changed reports are written.
    """
    table = REPORT_MEASURES.open(lines.sparkSession, lake)
    reports_df = pivot_measures(lines, rules)
    if table.exists():
        # Materialize so Spark knows the batch size and can broadcast a small batch to filter the
        # stored table without shuffling it.
        batch_df = materialize(reports_df, "load").rows
        matched_df = table.read().join(batch_df, list(REPORT_KEY), "left_semi")
        merged_df = _join_stored_reports(batch_df, matched_df).withColumns(
            {name: greatest(name, f"stored.{name}") for name in CORE_MEASURES}
        )
        reports_df = merged_df.filter(
            ~struct(*CORE_MEASURES).eqNullSafe(col("stored"))
        ).drop("stored")
    upserted_count = table.upsert(reports_df)
    log.info("upserted the measures of %d reports", upserted_count)
    return upserted_count


def read_stored_reports(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the current stored measures. Incomplete reports with neither revenue nor assets are
    filtered out but remain in storage, since a later load may complete them."""
    return drop_incomplete_reports(REPORT_MEASURES.open(spark, lake).read())


def with_change_type(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each report as ``inserted``, ``updated`` or ``unchanged``."""
    change_type = (
        when(isnull("stored"), "inserted")
        .when(struct(*CORE_MEASURES) == col("stored"), "unchanged")
        .otherwise("updated")
    )
    return (
        _join_stored_reports(current_df, previous_df)
        .withColumn("change", change_type)
        .drop("stored")
    )


def _join_stored_reports(reports_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    stored_measures_df = stored_df.select(
        *REPORT_KEY, struct(*CORE_MEASURES).alias("stored")
    )
    return reports_df.join(stored_measures_df, list(REPORT_KEY), "left")
