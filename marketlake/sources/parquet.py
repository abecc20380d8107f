"""Parquet table writers that collect row counts during the write to avoid a second scan."""

import io
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import compress
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, bool_or, count, isnotnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.concurrency import map_concurrently
from marketlake.functions.literals import quoted
from marketlake.operators.union import align_types, tagged_union
from marketlake.sources import paths

log = logging.getLogger(__name__)

REPLACED_TABLES_DIR = "_replaced"
_SUMMARY_FILE = "_common_metadata"

# Maps each non-empty partition to the lowercase names of its columns with any non-null value.
PopulatedColumns = Mapping[str, frozenset[str]]


@dataclass(frozen=True)
class WriteResult:
    """Result of a write: ``rows`` reads the full table, and ``totals`` holds the write metrics."""

    location: str
    rows: DataFrame
    totals: dict[str, Any]

    @property
    def written(self) -> int:
        return self.totals["rows"]


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **totals: Column
) -> WriteResult:
    """Overwrite a table by writing to a staging directory and swapping it in on success.

    A failed write leaves the existing table intact, and ``rows`` may be derived from that table.
    ``totals`` are aggregate metrics to collect during the write.
    """
    with _staged_overwrite(rows.sparkSession, path) as staging_path:
        result = append_table(rows, staging_path, partition_by, **totals)
    return WriteResult(
        path, rows.sparkSession.read.schema(rows.schema).parquet(path), result.totals
    )


def replace_union_table(
    tables: Mapping[str, DataFrame], path: str, tag_column: str
) -> WriteResult:
    """Like ``replace_table``, but write the ``tagged_union`` of ``tables``, partitioned by tag.

    Each partition stores only its own columns, since writing the others as nulls would take
    several times as long. The Parquet summary file is written last and holds the merged schema.
    The ``filled`` metric holds the table's ``PopulatedColumns``.
    """
    union_df = tagged_union(tables, tag_column)
    spark = union_df.sparkSession
    partitions = dict(
        zip(tables, align_types(df.drop(tag_column) for df in tables.values()))
    )
    summary_buffer = io.BytesIO()
    pq.write_table(
        to_arrow_schema(union_df.drop(tag_column).schema).empty_table(), summary_buffer
    )

    def write_partition(name: str, staging_path: str) -> WriteResult:
        has_values = [
            bool_or(isnotnull(quoted(column))) for column in partitions[name].columns
        ]
        partition_path = paths.join(staging_path, f"{tag_column}={name}")
        return append_table(
            partitions[name], partition_path, has_values=array(has_values)
        )

    with _staged_overwrite(spark, path) as staging_path:
        results = map_concurrently(
            spark, lambda name: write_partition(name, staging_path), partitions
        )
        paths.write_bytes(
            spark, paths.join(staging_path, _SUMMARY_FILE), summary_buffer.getvalue()
        )
    populated = {
        name: _get_populated_columns(result, tag_column)
        for name, result in results.items()
        if result.written
    }
    totals = {
        "rows": sum(result.written for result in results.values()),
        "filled": populated,
    }
    return WriteResult(path, spark.read.schema(union_df.schema).parquet(path), totals)


def read_union_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``replace_union_table``, raising if the write did not complete."""
    if not paths.exists(spark, paths.join(path, _SUMMARY_FILE)):
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> WriteResult:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    return _write(
        rows, path, "overwrite", partition_by, {}, partitionOverwriteMode="dynamic"
    )


def append_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **totals: Column
) -> WriteResult:
    """Append rows to a table, creating it if it does not exist."""
    return _write(rows, path, "append", partition_by, totals)


def append_new_rows(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
    within: DataFrame | None = None,
) -> WriteResult:
    """Append only the rows whose keys are not yet in the table, so that reruns are idempotent.

    ``within`` lists the values that a subset of the key columns takes in ``rows``. If given, it
    filters the existing keys before the anti join, to avoid comparing every key of a large table.
    """
    spark = rows.sparkSession
    if paths.contains_parquet(spark, path):
        existing_keys = spark.read.schema(rows.select(*keys).schema).parquet(path)
        if within is not None:
            existing_keys = existing_keys.join(within, within.columns, "left_semi")
        rows = rows.join(existing_keys, list(keys), "left_anti").select(
            *map(quoted, rows.columns)
        )
    return append_table(rows, path, partition_by)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)


def counted(rows: DataFrame, **totals: Column) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an observation that collects its row count and ``totals`` on write."""
    observation = Observation()
    metrics = [
        metric.alias(name) for name, metric in {"rows": count("*"), **totals}.items()
    ]
    return rows.observe(observation, *metrics), observation


def _get_populated_columns(result: WriteResult, tag_column: str) -> frozenset[str]:
    names = [tag_column, *compress(result.rows.columns, result.totals["has_values"])]
    return frozenset(name.lower() for name in names)


@contextmanager
def _staged_overwrite(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces ``path`` if the block succeeds. Existing data is moved to
    ``REPLACED_TABLES_DIR`` under the same parent, for a retention job to clean up."""
    parent, _, name = paths.qualify_path(spark, path).rpartition("/")
    staging_dir = paths.make_temporary_folder(spark, parent, "_draft")
    try:
        yield paths.join(staging_dir, name)
        if paths.exists(spark, path):
            paths.move(
                spark,
                path,
                paths.join(parent, REPLACED_TABLES_DIR, f"{uuid.uuid4().hex}-{name}"),
            )
        paths.move(spark, paths.join(staging_dir, name), path)
    finally:
        paths.remove_temporary_folder(spark, staging_dir)


def _write(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: Sequence[str],
    totals: dict[str, Column],
    **options: str,
) -> WriteResult:
    observed_df, observation = counted(rows, **totals)
    observed_df.write.options(**options).parquet(path, mode, list(partition_by) or None)
    result = WriteResult(
        path, rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get
    )
    log.debug("wrote %d rows to %s", result.written, path)
    return result
