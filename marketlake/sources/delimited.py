"""Read and write UTF-8 CSV files with a header row and RFC 4180 quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_count
from pyspark.sql.types import StructType

from marketlake.sources import paths

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is the NUL character, which would cause NULs to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema, failing on a header mismatch or malformed value.

    Large files are split across tasks unless ``multiline`` is true, which fields containing line
    breaks require. If it is ``None``, it is detected first with a parallel pass over the lines.
    """
    if multiline is None:
        multiline = _requires_multiline(spark, path)
    reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
    return reader.csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV directory that round-trips via ``read_csv``, except empty strings become null."""
    df.write.options(**_CSV_OPTIONS).csv(
        path, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_parquet_or_csv(
    spark: SparkSession,
    stem: str,
    schema: StructType | str,
    multiline: bool | None = None,
) -> DataFrame:
    """Read ``<stem>.parquet``, falling back to ``<stem>.csv`` if it does not exist."""
    parquet_path = stem + paths.PARQUET_SUFFIX
    csv_path = f"{stem}.csv"
    if paths.exists(spark, parquet_path):
        return spark.read.schema(schema).parquet(parquet_path)
    if paths.exists(spark, csv_path):
        return read_csv(spark, csv_path, schema, multiline)
    raise FileNotFoundError(f"neither {parquet_path} nor {csv_path} exists")


def _requires_multiline(spark: SparkSession, path: str) -> bool:
    """Return whether any line ends inside quotes or is whitespace-only.

    Whitespace-only lines count because single-line mode drops them.
    """
    line = col("value")
    has_unclosed_quote = regexp_count(line, lit('"')) % 2 == 1
    return (
        spark.read.text(path)
        .filter(has_unclosed_quote | line.rlike(r"\A[\x00- ]+\z"))
        .count()
        > 0
    )
