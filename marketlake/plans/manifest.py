"""Task planning and status tracking based on the fetch manifest, a log of fetch attempts.

A task is keyed by (ticker, dataset, period). Corporate datasets have no periods, so their tasks
use the placeholder ``all``, which the manifest stores as null.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from marketlake.functions.literals import literal_table
from marketlake.functions.times import utc_date
from marketlake.operators.latest import FETCH_ORDER
from marketlake.sources.raw import CORPORATE_TABLES

STATEMENT_TYPES = ("balance_sheet", "income_statement", "cash_flow", "ratio")
PERIODS = ("year", "quarter")
CORPORATE_DATASETS = tuple(CORPORATE_TABLES)
NO_PERIOD = "all"
TASK_KEY = ("ticker", "dataset", "period")


def plan_tasks(
    tickers: DataFrame,
    datasets: Iterable[str] = STATEMENT_TYPES + CORPORATE_DATASETS,
    periods: Iterable[str] = PERIODS,
) -> DataFrame:
    """Build each ticker's tasks: one per statement type and period, and one per corporate dataset."""
    dataset_periods = [
        {"dataset": dataset, "period": period}
        for dataset in dict.fromkeys(datasets)
        for period in (
            [NO_PERIOD] if dataset in CORPORATE_DATASETS else dict.fromkeys(periods)
        )
    ]
    return tickers.select(
        "ticker",
        inline(literal_table(dataset_periods, "dataset string, period string")),
    )


def with_task_period(manifest: DataFrame) -> DataFrame:
    """Set ``period`` to ``NO_PERIOD`` for corporate entries so they can be joined to tasks."""
    is_corporate = col("dataset").isin(*CORPORATE_DATASETS)
    return manifest.withColumn(
        "period", when(is_corporate, NO_PERIOD).otherwise(col("period"))
    )


def with_done_flag(tasks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add a ``done`` column that is true if the task was ever logged as ok."""
    completed_tasks = (
        with_task_period(manifest).filter("status = 'ok'").select(*TASK_KEY).distinct()
    )
    flagged_tasks = tasks.join(
        completed_tasks.withColumn("done", lit(True)), list(TASK_KEY), "left"
    )
    return flagged_tasks.fillna(False, "done")


def get_pending_tasks(tasks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the tasks that have never succeeded, with their ``attempts`` and ``last_status``."""
    entries = (
        with_task_period(manifest).select(*TASK_KEY, *FETCH_ORDER, "status").distinct()
    )
    attempt_stats = entries.groupBy(*TASK_KEY).agg(
        count("*").alias("attempts"),
        max_by("status", struct(*FETCH_ORDER)).alias("last_status"),
        expr("bool_or(status = 'ok') AS done"),
    )
    return (
        tasks.join(attempt_stats, list(TASK_KEY), "left")
        .filter("done IS NOT TRUE")
        .selectExpr(*TASK_KEY, "coalesce(attempts, 0) AS attempts", "last_status")
    )


def outcome_counts() -> list[Column]:
    """Return the ``n_ok``, ``n_empty`` and ``n_error`` aggregates. Unknown statuses are errors."""
    return [
        expr("count_if(status = 'ok') AS n_ok"),
        expr("count_if(status = 'empty') AS n_empty"),
        expr("count_if((status IN ('ok', 'empty')) IS NOT TRUE) AS n_error"),
    ]


def aggregate_daily_outcomes(manifest: DataFrame) -> DataFrame:
    """Count outcomes, tickers and rows written per UTC day and dataset, after deduplication."""
    entries = manifest.select(
        *FETCH_ORDER, "ticker", "dataset", "status", "row_count"
    ).distinct()
    return entries.groupBy(utc_date("retrieved_at").alias("run_date"), "dataset").agg(
        *outcome_counts(),
        count_distinct("ticker").alias("tickers"),
        expr("sum(if(status = 'ok', row_count, 0)) AS rows_written"),
    )
