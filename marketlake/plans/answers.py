"""Select which provider response to store as the document for each task."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    lit,
    lower,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import DoubleType

from marketlake.functions.hashes import row_digest
from marketlake.functions.literals import quoted
from marketlake.functions.periods import (
    DEFAULT_LOOKBACK_YEARS,
    first_lookback_year,
    find_period_columns,
)
from marketlake.functions.times import compact_utc_text, utc_date
from marketlake.operators.latest import latest_rows_with_ties
from marketlake.parameters import require_one_of

# Financial statement providers, in default priority order.
PROVIDERS = ("KBS", "VCI")
STATEMENT_KEY = ("ticker", "statement_type", "period")
FETCH_KEY = (*STATEMENT_KEY, "retrieved_at")
DEFAULT_PRICE_YEARS = 5
NON_FINITE_ERROR = "non-finite figure"

# Metadata columns that describe a row's origin rather than its content.
PROVENANCE_COLUMNS = frozenset(
    "row_id ticker dataset backend source_name source_url retrieved_at document_id".split()
)


def get_provider_order(primary_provider: str) -> list[str]:
    """Return the providers in priority order, starting with ``primary_provider``."""
    require_one_of("provider", PROVIDERS, primary_provider)
    return sorted(PROVIDERS, key=lambda provider: provider != primary_provider)


def newest_statements(
    sheets: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Return the distinct rows of each statement's latest fetch, from the highest-priority
    provider that responded."""
    priority = array_position(lit(list(reversed(providers))), col("backend"))
    order_by = ["retrieved_at", priority.alias("preference")]
    latest_df = latest_rows_with_ties(sheets, STATEMENT_KEY, order_by, distinct=True)
    return latest_df.filter(col("backend").isin(*providers))


def resolve_provider_failover(
    sheets: DataFrame, providers: Sequence[str] = PROVIDERS
) -> DataFrame:
    """Return one row per fetch with the first valid response's ``backend`` and prior ``failures``.

    A whole response fails if any row has an invalid value or a message in the optional ``error``
    column. A missing response does not count as a failure, and backends not in ``providers`` are
    ignored. If no response is valid, ``backend`` is null and ``error`` holds the last failure
    message, if any.
    """
    error_message = when(bool_or(has_invalid_value(sheets)), NON_FINITE_ERROR)
    if "error" in sheets.columns:
        error_message = coalesce(F.max("error"), error_message)
    attempt = array_position(lit(list(providers)), col("backend")).alias("turn")
    fetches_df = (
        sheets.groupBy(*FETCH_KEY, "backend")
        .agg(error_message.alias("error"))
        .groupBy(*FETCH_KEY)
        .agg(
            sort_array(
                collect_list(when(attempt > 0, struct(attempt, "backend", "error")))
            )
        )
        .toDF(*FETCH_KEY, "answers")
        .withColumn(
            "sound", expr("get(filter(answers, answer -> answer.error IS NULL), 0)")
        )
    )
    return fetches_df.selectExpr(
        *FETCH_KEY,
        "sound.backend",
        "filter(answers, answer -> sound IS NULL OR answer.turn < sound.turn) AS failures",
        "if(sound IS NULL, try_element_at(answers, -1).error, NULL) AS error",
    )


def filter_selected_responses(sheets: DataFrame, fetches_df: DataFrame) -> DataFrame:
    """Return the rows of the responses selected by ``resolve_provider_failover``."""
    return sheets.drop("error").join(fetches_df, [*FETCH_KEY, "backend"], "left_semi")


def has_invalid_value(df: DataFrame) -> Column:
    """Return whether a row has an infinite value, or non-numeric text in a period column.
    NaN is treated as missing, not invalid."""
    double_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    text_cols = [
        name for name in find_period_columns(df.columns) if name not in double_cols
    ]
    infinite_checks = (
        f"abs({name}) = double('inf')" for name in map(quoted, double_cols)
    )
    non_numeric_checks = (
        f"trim({name}) != '' AND try_cast({name} AS double) IS NULL"
        for name in map(quoted, text_cols)
    )
    return expr(" OR ".join(["false", *infinite_checks, *non_numeric_checks]))


def select_lookback_periods(
    sheets: DataFrame, as_of: date, years: int = DEFAULT_LOOKBACK_YEARS
) -> DataFrame:
    """Drop period columns that precede the lookback window, keeping all other columns."""
    first_year = first_lookback_year(as_of, years)
    periods = find_period_columns(sheets.columns)
    return sheets.drop(
        *(name for name, period in periods.items() if period.year < first_year)
    )


def with_provenance(sheets: DataFrame, source_url: str | None = None) -> DataFrame:
    """Add the source name, source URL and document ID to each row."""
    return sheets.withColumns(
        {
            "source_name": concat(lit("statements_"), lower("backend")),
            "source_url": lit(source_url).cast("string"),
            "document_id": concat_ws(
                "_", *STATEMENT_KEY, compact_utc_text("retrieved_at")
            ),
        }
    )


def with_content_digest(df: DataFrame) -> DataFrame:
    """Add a ``digest`` column that hashes all non-provenance columns."""
    content_fields = [
        field for field in df.schema if field.name not in PROVENANCE_COLUMNS
    ]
    return df.withColumn("digest", row_digest(content_fields))


def get_latest_documents(responses_df: DataFrame, tickers_df: DataFrame) -> DataFrame:
    """Return the rows of each ticker's latest document. IDs sort by their fetch-time suffix."""
    return latest_rows_with_ties(responses_df, ["ticker"], ["document_id"], tickers_df)


def filter_recent_prices(
    prices_df: DataFrame, as_of: date, years: int = DEFAULT_PRICE_YEARS
) -> DataFrame:
    """Return price bars from ``365 * years`` days before ``as_of`` through ``as_of``, inclusive."""
    return prices_df.filter(
        utc_date("time").between(as_of - timedelta(days=365 * years), as_of)
    )
