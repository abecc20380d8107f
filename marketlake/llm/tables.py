"""Read corpus tables and write staging tables for the operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from marketlake.session import session_defaults
from marketlake.sources import paths, scratch
from marketlake.sources.parquet import WriteResult
from marketlake.sources.raw import raw_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

TOXIC_GRADE, JUNK_GRADE, CLEAN_GRADE = 0, 1, 2

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(raw_path(folder, table))


def read_texts(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    """Read a table whose rows are expensive to process. A single small file is read by only one
    task, so it is repartitioned across all cores."""
    df = read_table(spark, folder, table)
    path = raw_path(folder, table)
    if (
        paths.is_file(spark, path)
        and paths.size_in_bytes(spark, path) <= _ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def read_label_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels as one ordinal ``grade``: toxic, non-toxic junk, or clean. The grade is null
    when a label needed to determine it is missing."""
    grade = (
        when(col("toxic") == 1, TOXIC_GRADE)
        .when(expr("toxic = 0 AND quality = 0"), JUNK_GRADE)
        .when(expr("toxic = 0 AND quality = 1"), CLEAN_GRADE)
    )
    return read_table(spark, folder, "labels").select("doc_id", grade.alias("grade"))


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def write_staging_table(df: DataFrame, label: str, **metrics: Column) -> WriteResult:
    """Write a DataFrame to the shared scratch folder and let Spark clean up its shuffle files.

    Later stages recover from the written table, so a multi-step job only needs enough local disk
    for its largest step, not for all steps combined.
    """
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return scratch.materialize(df, label, **metrics)
