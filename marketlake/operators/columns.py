"""Column resolution and normalization for inputs with varying schemas."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from marketlake.functions.literals import quoted
from marketlake.functions.times import parse_instant

_PROBE_ROWS = 1_000


def find_column(df: DataFrame, aliases: Sequence[str]) -> str | None:
    """Return the column name for the first matching alias, ignoring case and outer whitespace."""
    name_lookup = {name.strip().lower(): name for name in reversed(df.columns)}
    return next(
        (
            name_lookup[alias.lower()]
            for alias in aliases
            if alias.lower() in name_lookup
        ),
        None,
    )


def require_column(df: DataFrame, aliases: Sequence[str]) -> str:
    """Like ``find_column``, but raise an error listing the available columns if none matches."""
    name = find_column(df, aliases)
    if name is None:
        raise ValueError(f"none of the columns {list(aliases)} is among {df.columns}")
    return name


def column_or_null(
    df: DataFrame, aliases: Sequence[str], data_type: str = "string"
) -> Column:
    """Cast the first matching column to ``data_type``; null if it is missing or the cast fails."""
    name = find_column(df, aliases)
    if name is None:
        return lit(None).cast(data_type)
    if data_type == "timestamp" and isinstance(df.schema[name].dataType, StringType):
        return parse_instant(quoted(name))
    return expr(f"try_cast({quoted(name)} AS {data_type})")


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    aliases: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Select exactly the columns of ``schema``, matched by name or alias; missing ones are null."""
    columns = []
    for field in schema:
        candidates = (aliases or {}).get(field.name, [field.name])
        columns.append(
            column_or_null(df, candidates, field.dataType.simpleString()).alias(
                field.name
            )
        )
    return df.select(columns)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase and trim column names, keeping the first column when names collide."""
    names = [name.strip().lower() for name in df.columns]
    indexed_df = df.toDF(*(f"c{index}" for index in range(len(names))))
    return indexed_df.selectExpr(
        *(f"c{names.index(name)} AS {quoted(name)}" for name in dict.fromkeys(names))
    )


def select_renamed(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, skipping any that are missing."""
    existing_cols = [name for name in column_mapping if name in df.columns]
    return df.select(*map(quoted, existing_cols)).toDF(
        *(column_mapping[name] for name in existing_cols)
    )


def drop_empty_columns(
    df: DataFrame, has_values: Mapping[str, bool] | None = None
) -> DataFrame:
    """Drop all-null columns. An empty DataFrame keeps all of its columns.

    Most columns have a non-null value in the first few rows, so those rows are probed first and
    only the remaining columns are fully scanned. Columns listed in ``has_values`` are not read.
    """
    known = has_values or {}
    unchecked_cols = [name for name in df.columns if name not in known]
    candidate_cols = _find_empty_columns(df.limit(_PROBE_ROWS), unchecked_cols)
    return df.drop(
        *_find_empty_columns(df, candidate_cols),
        *(name for name in known if not known[name]),
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since files written by pandas may use NaN for missing values."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in float_cols}
    )


def _find_empty_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    if not columns:
        return []
    null_checks = ", ".join(f"bool_and({quoted(name)} IS NULL)" for name in columns)
    return list(
        itertools.compress(columns, df.selectExpr(f"array({null_checks})").first()[0])
    )
