"""Per-company lookups and previews of the stored gold tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    isnull,
    lit,
    struct,
    unix_seconds,
)

from marketlake.functions.literals import quoted
from marketlake.operators.columns import column_or_null
from marketlake.operators.groups import with_sequence
from marketlake.operators.union import tagged_union
from marketlake.parameters import require_one_of, require_between
from marketlake.plans.gold import DATASET_TABLES, read_gold
from marketlake.sources.lake import Lake

MAX_PREVIEW_ROWS = 100_000

# Maps each section to its dataset and the source columns for each field, in priority order.
_SECTIONS = {
    "prices": ("price_history", {"time": ["time"], "close": ["close"]}),
    "officers": (
        "officers",
        {
            "name": ["officer_name", "name"],
            "title": ["officer_position", "position"],
            "own_percent": ["officer_own_percent"],
        },
    ),
    "shareholders": (
        "shareholders",
        {"name": ["share_holder"], "own_percent": ["share_own_percent"]},
    ),
}
_FIELD_TYPES = {
    "time": "timestamp",
    "close": "double",
    "name": "string",
    "title": "string",
    "own_percent": "double",
}

# Width of the bucket that one task numbers: in seconds, or in row ids when the time is null.
_SPAN_SECONDS, _SPAN_IDS = 24 * 3600, 1 << 20


def get_company_rows(
    spark: SparkSession, lake: Lake, table: str, ticker: str
) -> DataFrame:
    """Return one ticker's rows from a gold table, with all columns. The ticker must match exactly."""
    return read_gold(spark, lake, table).filter(col("ticker") == ticker)


def preview(df: DataFrame, count: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``count`` rows, sorted by ``order_by`` and then by all other columns,
    ascending with nulls last. This is a total order, so the result is deterministic."""
    require_between("count", count, 1, MAX_PREVIEW_ROWS)
    require_one_of("column", df.columns, *order_by)
    sort_columns = dict.fromkeys([*order_by, *df.columns])
    return df.orderBy(*(asc_nulls_last(quoted(name)) for name in sort_columns)).limit(
        count
    )


def get_company_records(spark: SparkSession, lake: Lake, ticker: str) -> DataFrame:
    """Return a company's prices, officers and shareholders from all fetches in a common schema.

    ``seq`` numbers the rows of each ``section`` by time, nulls last, and then by ingestion order.
    An unknown ticker returns no rows.
    """

    def read_section(dataset: str, source_columns: dict[str, list[str]]) -> DataFrame:
        company_df = get_company_rows(spark, lake, DATASET_TABLES[dataset], ticker)

        def resolve_field(name: str, data_type: str) -> Column:
            candidates = (
                column_or_null(company_df, [source], data_type)
                for source in source_columns.get(name, [])
            )
            return coalesce(*candidates, lit(None).cast(data_type)).alias(name)

        return company_df.select(
            "row_id",
            "document_id",
            *map(resolve_field, _FIELD_TYPES, _FIELD_TYPES.values()),
        )

    records_df = tagged_union(
        {name: read_section(*spec) for name, spec in _SECTIONS.items()}, "section"
    )
    is_time_null = isnull("time").alias("timeless")
    bucket = floor(
        coalesce(unix_seconds("time") / _SPAN_SECONDS, col("row_id") / _SPAN_IDS)
    )
    keyed_df = records_df.withColumn("place", struct(is_time_null, "time", "row_id"))
    numbered_df = with_sequence(
        keyed_df, ["section"], "place", struct(is_time_null, bucket), "row_id"
    )
    return numbered_df.selectExpr(
        "section", "row_id", "position AS seq", "document_id", *_FIELD_TYPES
    )
