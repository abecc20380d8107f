"""Resumable ingestion: write provider responses to bronze and log every attempt in the manifest.

Documents are written before they are logged, and only if they are not already in bronze. An
interrupted run is therefore safe to retry: it skips tasks logged as ok and never writes duplicate
rows.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    inline,
    lit,
    monotonically_increasing_id,
    nullif,
)
from pyspark.sql.types import StructType

from marketlake.concurrency import try_map_concurrently
from marketlake.functions.periods import DEFAULT_LOOKBACK_YEARS
from marketlake.functions.times import compact_utc_text
from marketlake.operators.latest import latest_per_key
from marketlake.operators.union import union_by_name
from marketlake.parameters import require_one_of
from marketlake.plans import answers
from marketlake.plans.landing import land_documents
from marketlake.plans.listings import get_distinct_tickers
from marketlake.plans.manifest import (
    CORPORATE_DATASETS,
    NO_PERIOD,
    PERIODS,
    STATEMENT_TYPES,
    TASK_KEY,
    plan_tasks,
    with_done_flag,
)
from marketlake.session import SKEW_JOIN_SETTINGS, session_defaults
from marketlake.sources import paths
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import append_table, empty_table, replace_table
from marketlake.sources.raw import SCHEMAS
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MANIFEST = "fetch_manifest"
FAILED_ANSWERS = "failed_answers"
BRONZE_STATEMENTS = "statements"
BRONZE_CORPORATE = "corporate"
STATEMENT_FOLDERS = ("statement_type", "period")
STATUSES = ("ok", "empty", "error", "skipped")

_DOCUMENT_SCHEMA = """
    ticker string, dataset string, period string, backend string, document_id string,
    row_count bigint, document_hash string, bronze_path string, error string"""

# Writes the responses for the given tasks to bronze and returns one row per document.
LandingFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CollectionReport:
    """Collection results: each task's ``status`` and document, plus task counts by status."""

    outcomes: DataFrame
    counts: dict[str, int]


@dataclass(frozen=True)
class FailoverReport(CollectionReport):
    """Per-fetch results, plus ``failures`` with the provider and error of each failed response."""

    failures: DataFrame


def collect_statements(
    sheets: DataFrame,
    tickers: DataFrame | Sequence[str],
    lake: Lake,
    as_of: date,
    *,
    statement_types: Sequence[str] = STATEMENT_TYPES,
    periods: Sequence[str] = PERIODS,
    years: int = DEFAULT_LOOKBACK_YEARS,
    first_provider: str = answers.PROVIDERS[0],
    resume: bool = True,
    earlier_manifest: DataFrame | None = None,
    source_url: str | None = None,
) -> CollectionReport:
    """Land each ticker's newest statements, falling back on the other provider after no answer or
    a broken one.

    ``tickers`` is a list or a universe table. With ``resume``, tasks are skipped that the lake's
    manifest or ``earlier_manifest`` shows as ok.
    """
    require_one_of("statement type", STATEMENT_TYPES, *statement_types)
    require_one_of("period", PERIODS, *periods)
    providers = answers.get_provider_order(first_provider)
    recent_sheets = answers.select_lookback_periods(sheets, as_of, years)

    def land_statements(tasks: DataFrame) -> DataFrame:
        requested_tasks = tasks.withColumnRenamed("dataset", "statement_type")
        fetches = answers.resolve_provider_failover(recent_sheets, providers).drop(
            "failures"
        )
        latest_fetches = latest_per_key(
            fetches, answers.STATEMENT_KEY, ["retrieved_at"]
        )
        latest_fetches = latest_fetches.join(
            requested_tasks, list(answers.STATEMENT_KEY), "left_semi"
        )
        return _land_fetches(
            recent_sheets, materialize(latest_fetches, "fetches").rows, lake, source_url
        )

    tasks = plan_tasks(
        _to_ticker_df(sheets.sparkSession, tickers), statement_types, periods
    )
    return _run_collection(
        tasks, {tuple(statement_types): land_statements}, lake, resume, earlier_manifest
    )


def collect_all_fetches(
    sheets: DataFrame,
    lake: Lake,
    *,
    first_provider: str = answers.PROVIDERS[0],
    source_url: str | None = None,
) -> FailoverReport:
    """Ingest the first valid response of every fetch, regardless of age, and log it in the manifest.

    A row of ``sheets`` with a message in the optional ``error`` column represents a failed response.
    """
    spark = sheets.sparkSession
    resolved_fetches = answers.resolve_provider_failover(
        sheets, answers.get_provider_order(first_provider)
    )
    fetches = materialize(resolved_fetches, "fetches").rows
    documents = _land_fetches(sheets, fetches, lake, source_url)
    extra_exprs = ("retrieved_at", "size(failures) AS failed_answers")
    outcomes = _classify_outcomes(
        documents.withColumn("done", lit(False)), *extra_exprs
    )
    report = _log_attempts(outcomes, read_manifest(spark, lake), lake)
    failures = fetches.select(*answers.FETCH_KEY, inline("failures")).drop("turn")
    failures = replace_table(failures, lake.control(FAILED_ANSWERS))
    if failures.written:
        log.warning(
            "%d answers failed; they are listed in %s",
            failures.written,
            failures.location,
        )
    return FailoverReport(report.outcomes, report.counts, failures.rows)


def collect_corporate(
    spark: SparkSession,
    read_answers: Callable[[str], DataFrame],
    tickers: DataFrame | Sequence[str],
    lake: Lake,
    as_of: date,
    *,
    datasets: Sequence[str] = CORPORATE_DATASETS,
    price_years: int = answers.DEFAULT_PRICE_YEARS,
    resume: bool = True,
    earlier_manifest: DataFrame | None = None,
) -> CollectionReport:
    """Ingest the latest document per ticker and dataset. ``read_answers`` loads a dataset by name.

    If a dataset cannot be read, its tasks are logged as errors and the other datasets continue.
    """
    require_one_of("dataset", CORPORATE_DATASETS, *datasets)

    def land_dataset(dataset: str, tasks: DataFrame) -> DataFrame:
        df = answers.get_latest_documents(read_answers(dataset), tasks)
        if dataset == "price_history":
            df = answers.filter_recent_prices(df, as_of, price_years)
        df = df.withColumn("dataset", lit(dataset))
        bronze_dir = lake.bronze(BRONZE_CORPORATE, dataset)
        documents = land_documents(df, bronze_dir, ["ticker", "dataset"])
        return documents.withColumn("period", lit(NO_PERIOD))

    tasks = plan_tasks(_to_ticker_df(spark, tickers), datasets)
    landing_fns = {(dataset,): partial(land_dataset, dataset) for dataset in datasets}
    # Deduplication reuses the join's shuffle, unless a skewed ticker's partition has to be split.
    with session_defaults(spark, SKEW_JOIN_SETTINGS):
        return _run_collection(tasks, landing_fns, lake, resume, earlier_manifest)


def read_manifest(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the lake's fetch manifest, or return an empty DataFrame if it does not exist yet."""
    if not paths.exists(spark, lake.control(MANIFEST)):
        return empty_table(spark, SCHEMAS[MANIFEST])
    return spark.read.schema(SCHEMAS[MANIFEST]).parquet(lake.control(MANIFEST))


def _to_ticker_df(spark: SparkSession, tickers: DataFrame | Sequence[str]) -> DataFrame:
    if not isinstance(tickers, DataFrame):
        tickers = spark.createDataFrame(
            pa.table({"ticker": pa.array(tickers, pa.string())})
        )
    return get_distinct_tickers(tickers)


def _land_fetches(
    sheets: DataFrame, fetches: DataFrame, lake: Lake, source_url: str | None
) -> DataFrame:
    """Write each fetch's selected response to bronze and return the fetches with document metadata."""
    responses = answers.with_provenance(
        answers.filter_selected_responses(sheets, fetches), source_url
    )
    bronze_dir = lake.bronze(BRONZE_STATEMENTS)
    # Deduplication reuses the join's shuffle, unless a skewed response's partition has to be split.
    with session_defaults(responses.sparkSession, SKEW_JOIN_SETTINGS):
        landed = land_documents(
            responses, bronze_dir, answers.FETCH_KEY, STATEMENT_FOLDERS
        )
    documents = fetches.join(landed.drop("error"), list(answers.FETCH_KEY), "left")
    return documents.withColumnRenamed("statement_type", "dataset")


def _run_collection(
    tasks: DataFrame,
    landing_fns: Mapping[tuple[str, ...], LandingFn],
    lake: Lake,
    resume: bool,
    earlier_manifest: DataFrame | None,
) -> CollectionReport:
    """Run each landing function on the pending tasks of its datasets, then log the outcomes."""
    spark = tasks.sparkSession
    manifest = read_manifest(spark, lake)
    if earlier_manifest is not None:
        manifest = union_by_name([manifest, earlier_manifest])
    task_plan = materialize(
        with_done_flag(tasks, manifest if resume else manifest.limit(0)), "tasks"
    ).rows

    def filter_pending(datasets: tuple[str, ...]) -> DataFrame:
        return task_plan.filter(~col("done") & col("dataset").isin(*datasets)).select(
            *TASK_KEY
        )

    landed, errors = try_map_concurrently(
        spark, lambda names: landing_fns[names](filter_pending(names)), landing_fns
    )
    failed_tasks = [
        filter_pending(names).withColumn("error", lit(error))
        for names, error in errors.items()
    ]
    documents = union_by_name(
        [empty_table(spark, _DOCUMENT_SCHEMA), *landed.values(), *failed_tasks]
    )
    return _log_attempts(
        _classify_outcomes(task_plan.join(documents, list(TASK_KEY), "left")),
        manifest,
        lake,
    )


def _log_attempts(
    attempts: DataFrame, manifest: DataFrame, lake: Lake
) -> CollectionReport:
    count_exprs = {status: count_if(col("status") == status) for status in STATUSES}
    outcomes = materialize(attempts, "outcomes", **count_exprs)
    append_table(
        _build_manifest_entries(outcomes.rows, manifest), lake.control(MANIFEST)
    )
    counts = {status: outcomes.totals[status] for status in STATUSES}
    log.info("collection finished: %s", counts)
    return CollectionReport(outcomes.rows, counts)


def _classify_outcomes(attempts: DataFrame, *extra_exprs: str) -> DataFrame:
    return attempts.selectExpr(
        *TASK_KEY,
        *extra_exprs,
        """CASE WHEN done THEN 'skipped'
                WHEN error IS NOT NULL THEN 'error'
                WHEN row_count > 0 THEN 'ok'
                ELSE 'empty' END AS status""",
        "if(error IS NULL, coalesce(row_count, 0), 0) AS row_count",
        *(
            f"if(error IS NULL, {name}, NULL) AS {name}"
            for name in ("backend", "document_id", "document_hash", "bronze_path")
        ),
        "error",
    )


def _build_manifest_entries(outcomes: DataFrame, manifest: DataFrame) -> DataFrame:
    """Convert non-skipped outcomes to manifest rows, with row IDs above the current maximum."""
    now = current_timestamp()
    max_row_id = coalesce(manifest.agg(F.max("row_id")).scalar(), lit(0))
    period = nullif(col("period"), lit(NO_PERIOD))
    attempt_id = concat_ws("_", "ticker", "dataset", period, compact_utc_text(now))
    attempts = outcomes.filter("status != 'skipped'").withColumns(
        {
            "row_id": max_row_id + 1 + monotonically_increasing_id(),
            "period": period,
            "document_id": coalesce("document_id", attempt_id),
            "retrieved_at": now,
        }
    )
    return attempts.select(StructType.fromDDL(SCHEMAS[MANIFEST]).names)
