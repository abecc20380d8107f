"""Operators with a bounded result size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    posexplode,
    sort_array,
    struct,
)

MAX_DICTIONARY_ROWS = 10_000


def top_n_rows(df: DataFrame, n: int, order_col: str, ties: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by non-null numeric ``order_col``, with a 1-based ``place``.

    Ties are broken by the ``ties`` columns in ascending order. Each task keeps only its local
    top rows, and at most ``n`` rows are collected for numbering.
    """
    if n < 1:
        raise ValueError(f"the number of rows must be at least 1, not {n}")
    top_df = df.filter(isnotnull(order_col)).orderBy(desc(order_col), *ties).limit(n)
    sort_struct = struct(-col(order_col), *ties, struct("*").alias("row"))
    ranking_df = top_df.agg(sort_array(collect_list(sort_struct)).alias("ranking"))
    return ranking_df.select(posexplode("ranking")).selectExpr(
        "pos + 1 AS place", "col.row.*"
    )


def collect_dictionary_rows(
    df: DataFrame, table_name: str, limit: int = MAX_DICTIONARY_ROWS
) -> list[Row]:
    """Collect a manually maintained lookup table to the driver for inlining into expressions.
    Raise ``ValueError`` rather than truncate if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"{table_name} has more than {limit} rows, too many for a dictionary"
        )
    return rows
