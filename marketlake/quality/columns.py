"""Column completeness profiling. Each profile takes one scan, regardless of the column count."""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_distinct,
    expr,
    inline,
    posexplode,
)

from marketlake.concurrency import try_map_concurrently
from marketlake.functions.literals import literal_table, quoted
from marketlake.functions.numbers import count_percentage
from marketlake.operators.union import tagged_union
from marketlake.sources import paths
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Multiple columns whose names contain one of these would be near-duplicate model features.
EXACT_MATCH_FEATURES = ("roe", "roa")

# Valuations and models default nulls to 0 in columns whose names contain one of these keywords.
CRITICAL_KEYWORDS = ("mcap", "market_cap", "net_income", "loi_nhuan")

MARGIN_KEYWORDS = ("gross", "margin")


@dataclass(frozen=True)
class ProfilingResult:
    """Column profiles for readable tables, the text report, and errors for unreadable tables."""

    columns: DataFrame
    report: str
    errors: dict[str, str]


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with its ordinal, data type, null count and null percentage."""
    aggregates = {"total_rows": "count(*)", "null_rows": "count(*) - count({})"}
    profile = _compute_stats_per_column(df, df.columns, aggregates)
    return profile.withColumn("null_pct", count_percentage("null_rows", "total_rows"))


def find_populated_columns(df: DataFrame) -> DataFrame:
    """Return the columns with any non-null value, renumbered from 1, and their ``filled_rows``.

    Duplicate rows are counted once. Deduplication shuffles only each row's ID and null mask.
    """
    flags_sql = ", ".join(
        f"if({quoted(name)} IS NULL, '0', '1')" for name in df.columns
    )
    mask_counts = df.groupBy(expr(f"concat({flags_sql}) AS pattern")).agg(
        count_distinct("row_id").alias("n")
    )
    non_null_exprs = (
        f"n * int(substr(pattern, {index + 1}, 1))" for index in range(len(df.columns))
    )
    non_null_counts = mask_counts.selectExpr(*non_null_exprs).toDF(*df.columns)
    stats_df = _aggregate_column_stats(
        non_null_counts, df.columns, {"filled_rows": "sum({})"}
    )
    populated = posexplode(expr("filter(figures, figure -> figure.filled_rows > 0)"))
    return stats_df.select(populated.alias("index", "figure")).selectExpr(
        "figure.about.column_name", "index + 1 AS ordinal", "figure.filled_rows"
    )


def count_usable_values(
    df: DataFrame, keywords: Sequence[str] = MARGIN_KEYWORDS
) -> DataFrame:
    """Count distinct rows and tickers with a non-null, non-zero value in each column whose name
    contains a keyword. Providers send 0 for ratios they did not compute."""
    column_names = [
        name
        for name in df.columns
        if any(keyword in name.lower() for keyword in keywords)
    ]
    if not column_names:
        raise ValueError(
            f"no column of {df.columns} has any of {list(keywords)} in its name"
        )
    deduped_df = df.select("row_id", "ticker", *map(quoted, column_names)).distinct()
    per_ticker = deduped_df.groupBy("ticker").agg(
        count("*").alias("_rows"),
        *(
            expr(f"count_if({name} != 0) AS {name}")
            for name in map(quoted, column_names)
        ),
    )
    aggregates = {
        "total_rows": "coalesce(sum(_rows), 0)",
        "valid_rows": "coalesce(sum({}), 0)",
        "valid_tickers": "count_if({} > 0)",
    }
    return _compute_stats_per_column(per_ticker, column_names, aggregates).select(
        "column_name", *aggregates
    )


def diagnose(
    spark: SparkSession,
    read_table: Callable[[str], DataFrame],
    tables: Iterable[str],
    report_path: str,
) -> ProfilingResult:
    """Profile the tables and write a text report, which also lists any unreadable tables."""
    profiles, errors = try_map_concurrently(
        spark,
        lambda name: materialize(profile_nulls(read_table(name)), "profile").rows,
        tables,
    )
    if not profiles:
        raise RuntimeError(f"no table could be read: {errors}")
    profile_df = tagged_union(profiles, "table_name")
    report = _format_report(profile_df.collect(), errors)
    paths.write_text(spark, report_path, report)
    return ProfilingResult(profile_df, report, errors)


def _aggregate_column_stats(
    df: DataFrame, column_names: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Return a single row whose ``figures`` array holds each column's metadata and aggregates.
    Each aggregate is a SQL template in which ``{}`` is the placeholder for the column.
    """
    metadata = literal_table(
        (
            {"column_name": name, "ordinal": ordinal, "data_type": data_type}
            for ordinal, (name, data_type) in enumerate(df.dtypes, 1)
            if name in column_names
        ),
        "column_name string, ordinal int, data_type string",
    )
    array_exprs = [
        f"array({', '.join(template.format(quoted(name)) for name in column_names)}) AS {metric}"
        for metric, template in aggregates.items()
    ]
    aggregated_df = df.selectExpr(*array_exprs).withColumn("about", metadata)
    return aggregated_df.select(arrays_zip("about", *aggregates).alias("figures"))


def _compute_stats_per_column(
    df: DataFrame, column_names: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    stats_df = _aggregate_column_stats(df, column_names, aggregates)
    return stats_df.select(inline("figures")).select("about.*", *aggregates)


def _format_report(profile: Sequence[Row], errors: Mapping[str, str]) -> str:
    lines = []
    for table in sorted({row.table_name for row in profile}):
        columns = sorted(
            (c for c in profile if c.table_name == table), key=lambda c: c.ordinal
        )
        lines.append(f"{table}: {columns[0].total_rows} rows, {len(columns)} columns")
        for column in columns:
            null_summary = (
                f"{column.null_rows} null ({column.null_pct}%)"
                if column.null_rows
                else "full"
            )
            lines.append(f"  {column.column_name} {column.data_type}: {null_summary}")
        for warning in _generate_warnings(columns):
            log.warning("%s: %s", table, warning)
            lines.append(f"  WARNING: {warning}")
    lines += [f"{table}: unreadable ({error})" for table, error in errors.items()]
    return "\n".join(lines) + "\n"


def _generate_warnings(columns: Sequence[Row]) -> Iterator[str]:
    for feature in EXACT_MATCH_FEATURES:
        variants = [c.column_name for c in columns if feature in c.column_name.lower()]
        if len(variants) > 1:
            yield f"several columns hold {feature}: {', '.join(variants)}"
    for column in columns:
        if column.null_rows and any(
            keyword in column.column_name.lower() for keyword in CRITICAL_KEYWORDS
        ):
            yield f"{column.column_name} is null in {column.null_rows} rows"
