"""Import a price archive written by external tools into the data lake."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators.columns import column_or_null
from marketlake.operators.union import union_by_name
from marketlake.sources.bronze import ScanResult, run_on_directories, list_files
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import WriteResult, replace_table

log = logging.getLogger(__name__)

ARCHIVED_PRICES = "archived_prices"
_TIMESTAMP_COLUMNS = ("time", "retrieved_at")


@dataclass(frozen=True)
class ArchiveReport:
    """Import summary: the write result, the number of files found and the skipped files."""

    table: WriteResult
    files_found: int
    skipped: list[str]


def import_prices(spark: SparkSession, archive_dir: str, lake: Lake) -> ArchiveReport:
    """Overwrite the silver archived prices table with all rows and columns under ``archive_dir``.

    ``name=value`` partition directories become columns. ``time`` and ``retrieved_at`` are converted
    to timestamps, whether stored as timestamps, nanoseconds or ISO 8601 strings. Corrupt files are
    skipped entirely. The archive is never modified, and the table is unchanged if the import fails.
    """

    def write_archive(scans: dict[str, ScanResult]) -> ArchiveReport:
        scan = scans[ARCHIVED_PRICES]
        if not scan.parts:
            raise FileNotFoundError(f"no readable Parquet file at {archive_dir}")
        write_result = replace_table(
            union_by_name(map(_cast_timestamps, scan.parts)),
            lake.silver(ARCHIVED_PRICES),
        )
        return ArchiveReport(
            write_result, list_files(spark, archive_dir).count(), scan.unreadable
        )

    report = run_on_directories(spark, {ARCHIVED_PRICES: archive_dir}, write_archive)
    counts = (report.files_found, len(report.skipped), report.table.written)
    log.info("found %d files, skipped %d and wrote %d rows", *counts)
    return report


def _cast_timestamps(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: column_or_null(rows, [name], "timestamp") for name in _TIMESTAMP_COLUMNS}
    )
