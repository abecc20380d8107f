"""Idempotent document upserts into bronze, which stores one version of each document."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    when,
    xxhash64,
)

from marketlake.functions.hashes import multiset_hash
from marketlake.operators.union import union_by_name
from marketlake.plans.answers import (
    NON_FINITE_ERROR,
    has_invalid_value,
    with_content_digest,
)
from marketlake.sources import paths
from marketlake.sources.bronze import scan_directory
from marketlake.sources.parquet import append_new_rows
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Readers ignore these directories. Files are staged in the first while their non-stale rows are
# restored, then archived in the second until a retention job deletes them.
_SUPERSEDING = "_superseding"
SUPERSEDED = "_superseded"


def land_documents(
    df: DataFrame,
    bronze_dir: str,
    keys: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate rows and upsert the valid documents into a bronze directory.

    Unchanged documents are skipped. A document whose content or source has changed replaces the
    stored version entirely, which requires rewriting the files that contained that version.

    Returns one row per document with the ``keys``, ``document_id``, ``row_count``,
    ``document_hash``, ``bronze_path`` and, for rejected documents, the ``error``.
    """
    # Document IDs only have second precision, so also match on the exact timestamp if it is a key.
    merge_keys = ["document_id", *({"retrieved_at"} & set(keys))]
    # Sorting rows by document greatly improves compression, here and in every downstream layer.
    sort_columns = ["document_id", *({"row_id"} & set(df.columns))]
    df = materialize(df.distinct().sortWithinPartitions(sort_columns), "answers").rows
    error = when(bool_or(has_invalid_value(df)), NON_FINITE_ERROR).alias("error")
    metadata_df = (
        with_content_digest(df)
        .groupBy(*keys, "document_id")
        .agg(*_version_aggregates(), error)
    )
    documents = materialize(metadata_df, "documents", failed=count("error"))
    if documents.totals["failed"]:
        df = df.join(documents.rows.dropna(subset="error"), list(keys), "left_anti")
    valid_documents = documents.rows.filter("error IS NULL")
    # Recover any files staged by an interrupted run, which has not superseded anything yet.
    _restore_non_stale_rows(
        valid_documents.select(merge_keys).limit(0), bronze_dir, partition_by
    )
    _restore_non_stale_rows(
        _move_stale_files(valid_documents, bronze_dir, merge_keys),
        bronze_dir,
        partition_by,
    )
    append_new_rows(
        df,
        bronze_dir,
        merge_keys,
        partition_by,
        within=valid_documents.select("document_id"),
    )
    partition_dirs = (concat(lit(f"{name}="), name) for name in partition_by)
    bronze_path = concat_ws("/", lit(bronze_dir), *partition_dirs)
    return documents.rows.drop("source").withColumn("bronze_path", bronze_path)


def _version_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        multiset_hash("digest").alias("document_hash"),
        F.max(xxhash64("source_name")).alias("source"),
    ]


def _move_stale_files(
    documents: DataFrame, bronze_dir: str, merge_keys: list[str]
) -> DataFrame:
    """Move files containing a different version of any given document to the staging directory,
    and return the keys of those documents."""
    spark = documents.sparkSession
    existing = scan_directory(spark, bronze_dir)
    # Fast path: most runs only add new documents, which a key-only check can confirm.
    if (
        not existing.parts
        or not existing.rows.join(documents, merge_keys, "left_semi").count()
    ):
        return documents.select(merge_keys).limit(0)
    digest_dfs = (
        with_content_digest(part).select(
            *merge_keys, "source_name", "digest", "_metadata.file_path"
        )
        for part in existing.parts
    )
    stale = (
        union_by_name(digest_dfs)
        .join(documents, merge_keys, "left_semi")
        .groupBy(*merge_keys)
        .agg(*_version_aggregates(), collect_set("file_path").alias("files"))
        .join(documents, [*merge_keys, "document_hash", "source"], "left_anti")
    )
    stale = materialize(stale, "superseded")
    for (uri,) in stale.rows.select(explode("files")).distinct().toLocalIterator():
        relative_path = paths.get_relative_path(
            spark, paths.decode_uri(uri), bronze_dir
        )
        paths.move(
            spark,
            paths.join(bronze_dir, relative_path),
            paths.join(bronze_dir, _SUPERSEDING, relative_path),
        )
    log.info("%d documents under %s are superseded", stale.written, bronze_dir)
    return stale.rows.select(merge_keys)


def _restore_non_stale_rows(
    stale_keys: DataFrame, bronze_dir: str, partition_by: Sequence[str]
) -> None:
    """Restore staged rows that are missing from bronze and not stale, then archive the files."""
    spark = stale_keys.sparkSession
    staging_dir = paths.join(bronze_dir, _SUPERSEDING)
    if not paths.exists(spark, staging_dir):
        return
    for part in scan_directory(spark, staging_dir).parts:
        non_stale_df = part.join(stale_keys, stale_keys.columns, "left_anti")
        append_new_rows(
            non_stale_df, bronze_dir, [*stale_keys.columns, "row_id"], partition_by
        )
    paths.move(spark, staging_dir, paths.join(bronze_dir, SUPERSEDED, uuid.uuid4().hex))
