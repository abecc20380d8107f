"""Recursively read directories of Parquet files whose schemas have drifted over time."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    try_url_decode,
    when,
)

from marketlake.concurrency import map_concurrently
from marketlake.functions.literals import quoted
from marketlake.functions.times import from_epoch_nanos, from_utc_ntz
from marketlake.operators.groups import with_group_aggregates
from marketlake.operators.union import union_by_name
from marketlake.sources import paths
from marketlake.sources.inspection import SUBFOLDER, inspect_files
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_TYPES = ("int", "bigint", "date", "string")


@dataclass(frozen=True)
class ScanResult:
    """One DataFrame per schema for the readable files, plus the paths of skipped files."""

    parts: list[DataFrame] = field(default_factory=list)
    unreadable: list[str] = field(default_factory=list)

    @property
    def rows(self) -> DataFrame | None:
        """The union of all parts by column name, or ``None`` if there are no parts."""
        return union_by_name(self.parts) if self.parts else None


def scan_directory(
    spark: SparkSession, folder: str, verify: bool = False
) -> ScanResult:
    """Recursively scan a directory for Parquet files.

    Each ``name=value`` directory becomes a partition column, which is null for files outside such
    a directory. Timestamps without a time zone are treated as UTC, and nanoseconds are truncated.

    Uses Spark's schema merging where possible. Otherwise the executors read every footer and each
    schema is scanned separately. Files without a valid footer are skipped with a warning; with
    ``verify``, so are files with any page that cannot be decoded.
    """
    if not paths.contains_parquet(spark, folder):
        return ScanResult()
    scan = (
        None if verify else _try_scan_merged_schema(spark, folder)
    ) or _scan_by_schema(spark, folder, verify)
    depth = paths.depth(spark, folder)
    partition_types = _infer_partition_types(spark, folder, depth)
    return ScanResult(
        [
            _add_partitions_and_normalize_timestamps(df, partition_types, depth)
            for df in scan.parts
        ],
        scan.unreadable,
    )


def read_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows from ``scan_directory``, raising if no file is readable."""
    return _require_rows(scan_directory(spark, folder), folder)


def run_on_directories(
    spark: SparkSession,
    folders: Mapping[str, str],
    job: Callable[[dict[str, ScanResult]], Result],
) -> Result:
    """Scan the named directories and run an idempotent job on the results.

    Corruption in a file with a valid footer only surfaces when its rows are read. If the job
    fails, all files are verified and the job is retried once, skipping corrupt files entirely.
    """
    scans = map_concurrently(
        spark, lambda name: scan_directory(spark, folders[name]), folders
    )
    try:
        return job(scans)
    except _SPARK_EXCEPTIONS:
        verified_scans = map_concurrently(
            spark, lambda name: scan_directory(spark, folders[name], True), folders
        )
        if all(
            verified_scans[name].unreadable == scans[name].unreadable
            for name in folders
        ):
            raise
    return job(verified_scans)


def run_on_directory(
    spark: SparkSession, folder: str, job: Callable[[DataFrame], Result]
) -> Result:
    """Run a job on one directory's rows via ``run_on_directories``; raise if no file is readable."""
    return run_on_directories(
        spark, {folder: folder}, lambda scans: job(_require_rows(scans[folder], folder))
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-empty Parquet file under ``folder``. Files are opened lazily."""
    return (
        _build_recursive_reader(spark)
        .format("binaryFile")
        .load(paths.escape_glob(folder))
    )


def _require_rows(scan: ScanResult, folder: str) -> DataFrame:
    if not scan.parts:
        raise FileNotFoundError(f"no readable Parquet file at {folder}")
    return scan.rows


def _build_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        pathGlobFilter=f"*{paths.PARQUET_SUFFIX}", recursiveFileLookup=True
    )


def _try_scan_merged_schema(spark: SparkSession, folder: str) -> ScanResult | None:
    try:
        return ScanResult(
            [
                _build_recursive_reader(spark).parquet(
                    paths.escape_glob(folder), mergeSchema=True
                )
            ]
        )
    except _SPARK_EXCEPTIONS:
        log.info(
            "the files under %s do not merge; reading them layout by layout", folder
        )
        return None


def _scan_by_schema(spark: SparkSession, folder: str, verify: bool) -> ScanResult:
    """Group files by schema and scan each group separately.

    A directory whose files share one schema is read with a single glob; only mixed directories
    are listed file by file.
    """
    files_df = inspect_files(
        list_files(spark, folder), paths.qualify_path(spark, folder), verify
    )
    files_df = materialize(
        files_df.withColumn("folder", regexp_replace("path", "/[^/]*$", "")), "files"
    ).rows
    has_uniform_schema = expr(
        "count(layout) = count(*) AND min(layout) = max(layout) AND count(*) > 1"
    )
    sources_df = (
        with_group_aggregates(files_df, ["folder"], alike=has_uniform_schema)
        .filter(~col("layout").eqNullSafe(SUBFOLDER))
        .groupBy(expr("if(alike, folder, path)"), "alike", "layout", "untyped", "nanos")
        .agg(F.min("path"))
    )
    patterns = defaultdict(list)
    samples = {}
    unreadable = []
    for (
        path,
        is_directory,
        schema_hash,
        untyped_cols,
        nanos_cols,
        sample_path,
    ) in sorted(sources_df.collect()):
        if schema_hash is None:
            unreadable.append(path)
            log.warning("skipped unreadable file %s", path)
        else:
            glob_suffix = f"/*{paths.PARQUET_SUFFIX}" if is_directory else ""
            patterns[schema_hash].append(paths.escape_glob(path) + glob_suffix)
            samples[schema_hash] = (sample_path, untyped_cols, nanos_cols)
    dfs = [
        _read_schema_group(spark, patterns[schema_hash], *samples[schema_hash])
        for schema_hash in patterns
    ]
    return ScanResult(dfs, unreadable)


def _read_schema_group(
    spark: SparkSession,
    patterns: list[str],
    sample_path: str,
    untyped_cols: list[str],
    nanos_cols: list[str],
) -> DataFrame:
    inference_session = spark
    if nanos_cols:
        # Only schema inference needs this setting, so keep it out of the caller's session.
        inference_session = spark.newSession()
        inference_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", True)
    schema = inference_session.read.parquet(paths.escape_glob(sample_path)).schema
    df = _build_recursive_reader(spark).schema(schema).parquet(*patterns)
    timestamp_exprs = {name: from_epoch_nanos(quoted(name)) for name in nanos_cols}
    return df.withColumns(dict.fromkeys(untyped_cols, lit(None)) | timestamp_exprs)


def _relative_file_path(depth: int) -> Column:
    """Return each row's URL-encoded source file path, relative to the root directory."""
    return regexp_extract(
        "_metadata.file_path", f"^[^/]*(?://[^/]*)?(?:/[^/]*){{{depth}}}(.*)", 1
    )


def _decode_partition_value(encoded: Column) -> Column:
    """Decode twice: first the path's URL encoding, then the writer's partition value escaping."""

    def url_decode(text: Column) -> Column:
        return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

    return when(
        ~encoded.isin("", _HIVE_DEFAULT_PARTITION), url_decode(url_decode(encoded))
    )


def _infer_partition_types(
    spark: SparkSession, folder: str, depth: int
) -> dict[str, str]:
    """Map each ``name=value`` partition column to the first type in which all its values
    round-trip unchanged."""
    if paths.is_file(spark, folder):
        return {}
    partition_segments = regexp_extract_all(
        _relative_file_path(depth), lit("/([^/=]+=[^/]*)(?=/)")
    )
    pairs_df = list_files(spark, folder).select(
        explode(partition_segments).alias("pair")
    )
    name, value = (split("pair", "=", 2)[index] for index in (0, 1))
    value = _decode_partition_value(value)
    round_trip_checks = [
        bool_and(value.try_cast(dtype).cast("string").eqNullSafe(value))
        for dtype in _PARTITION_TYPES
    ]
    check_results = sorted(pairs_df.groupBy(name).agg(*round_trip_checks).collect())
    return {
        name: _PARTITION_TYPES[type_matches.index(True)]
        for name, *type_matches in check_results
    }


def _add_partitions_and_normalize_timestamps(
    df: DataFrame, partition_types: Mapping[str, str], depth: int
) -> DataFrame:
    """Add partition columns and interpret ``timestamp_ntz`` columns as UTC.

    Non-null values stored in a file take precedence over partition values from its path.
    """
    file_dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    partition_exprs = {}
    for encoded_name, dtype in partition_types.items():
        name = paths.decode_uri(encoded_name)
        value = _decode_partition_value(
            regexp_extract(
                _relative_file_path(depth), rf".*/\Q{encoded_name}\E=([^/]*)/", 1
            )
        )
        value = value.try_cast(file_dtypes.get(name.lower(), dtype))
        partition_exprs[name] = (
            coalesce(quoted(name), value) if name.lower() in file_dtypes else value
        )
    ntz_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        partition_exprs | {name: from_utc_ntz(quoted(name)) for name in ntz_cols}
    )
