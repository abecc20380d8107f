"""Union DataFrames with different schemas."""

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NullType,
    StructField,
    StructType,
    TimestampType,
)

from marketlake.functions.literals import quoted
from marketlake.functions.times import iso_text


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name after ``align_types``, filling missing columns with null."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), align_types(dfs)
    )


def align_types(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Cast columns whose types conflict across the DataFrames to string, to avoid data loss."""
    dfs = list(dfs)
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            if not isinstance(field.dataType, NullType):
                types_by_column[field.name.lower()].add(field.dataType.simpleString())

    def cast_conflicting_columns(df: DataFrame) -> DataFrame:
        casts = {
            f.name: cast_to_string(f)
            for f in df.schema
            if len(types_by_column[f.name.lower()]) != 1
        }
        return df.withColumns(casts) if casts else df

    return list(map(cast_conflicting_columns, dfs))


def tagged_union(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Like ``union_by_name``, with a leading ``tag_col`` column naming each row's source."""
    return union_by_name(
        df.drop(tag_col).select(lit(name).alias(tag_col), "*")
        for name, df in dfs.items()
    )


def cast_to_string(field: StructField) -> Column:
    """Cast a column to string: timestamps as ISO 8601, nested types as JSON. Nulls are preserved."""
    name = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        return iso_text(name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return to_json(name)
    return col(name).cast("string")
