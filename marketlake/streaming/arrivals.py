"""Streaming sources for incoming Parquet files."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from marketlake.functions.periods import find_period_columns
from marketlake.sources import paths
from marketlake.sources.raw import SCHEMAS, raw_path

DEFAULT_BATCH_BYTES = 64 * 2**30
_SHEETS_TABLE = "statement_sheets"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. A backlog is processed in micro-batches of
    about ``batch_bytes``, which limits the work lost when the query stops."""
    # Wrap the name in a single-alternative glob so the path can be a file or a directory.
    parent, _, name = paths.qualify_path(spark, path).rpartition("/")
    pattern = f"{paths.escape_glob(parent)}/{{{paths.escape_glob(name)}}}"
    # By default Spark ignores files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options).parquet(pattern)


def read_raw_stream(
    spark: SparkSession, folder: str, table: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream a raw table with its declared schema. Statement sheets also get a ``file`` column,
    which ``with_period_columns`` uses to load the period columns that cannot be declared up front.
    """
    df = read_file_stream(spark, raw_path(folder, table), SCHEMAS[table], batch_bytes)
    return (
        df.withColumn("file", col("_metadata.file_path"))
        if table == _SHEETS_TABLE
        else df
    )


def with_period_columns(batch_df: DataFrame) -> DataFrame:
    """Re-read the source files of a statement sheet micro-batch with all their period columns."""
    uris = batch_df.select("file").distinct().collect()
    if not uris:
        return batch_df.drop("file")
    spark = batch_df.sparkSession
    files = [paths.escape_glob(paths.decode_uri(uri)) for (uri,) in uris]
    schema = StructType.fromDDL(SCHEMAS[_SHEETS_TABLE])
    for name in find_period_columns(
        spark.read.parquet(*files, mergeSchema=True).columns
    ):
        schema.add(name, "double")
    return spark.read.schema(schema).parquet(*files)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream on ``row_id``, emitting each ID in the first micro-batch that has it.

    Streaming ``dropDuplicates`` shuffles every duplicate, so a heavily repeated row would skew
    one task. Each Arrow batch is therefore deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["row_id"].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(["row_id"])
