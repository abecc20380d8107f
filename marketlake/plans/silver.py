"""Silver layer: union bronze files, deduplicate, drop warrants and unpivot to long format."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, get, length, posexplode

from marketlake.concurrency import map_concurrently
from marketlake.functions.literals import literal_table, quoted
from marketlake.functions.periods import DEFAULT_LOOKBACK_YEARS, find_period_columns
from marketlake.operators.columns import nan_to_null
from marketlake.operators.copies import (
    IdUniquenessCheck,
    check_id_uniqueness,
    drop_duplicate_rows,
)
from marketlake.operators.union import union_by_name
from marketlake.plans.answers import newest_statements, select_lookback_periods
from marketlake.session import SKEW_JOIN_SETTINGS, session_defaults
from marketlake.sources.bronze import ScanResult, run_on_directories
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import (
    PopulatedColumns,
    WriteResult,
    empty_table,
    replace_table,
    replace_union_table,
)
from marketlake.sources.raw import SCHEMAS

log = logging.getLogger(__name__)

CORPORATE_MASTER = "corporate_master"
FINANCIALS_MASTER = "financials_master"
LINE_ITEMS = "line_items"

# Shares have tickers of up to three characters; longer ones are warrants.
MAX_SHARE_TICKER_LENGTH = 3

# The bronze input row count and a callback that writes the silver table.
PreparedWrite = tuple[int, Callable[[], WriteResult]]


@dataclass(frozen=True)
class SilverReport:
    """The master's rows (``None`` if no file was readable), row counts and unreadable files.

    For the corporate master, ``filled`` lists each dataset's populated columns.
    """

    rows: DataFrame | None
    rows_read: int
    rows_written: int
    unreadable: list[str]
    filled: PopulatedColumns | None = None

    def master(self) -> DataFrame:
        """Return the rows, or raise ``FileNotFoundError`` if no bronze file was readable."""
        if self.rows is None:
            raise FileNotFoundError("no readable bronze file was found")
        return self.rows


def filter_shares(rows: DataFrame) -> DataFrame:
    """Drop warrant rows and rows with a null ticker."""
    return rows.filter(_is_share())


def deduplicate_shares(
    rows: DataFrame, ids: IdUniquenessCheck | None = None
) -> DataFrame:
    """Filter to shares, replace NaN with null and drop duplicate rows."""
    return drop_duplicate_rows(
        nan_to_null(filter_shares(rows)), ids=ids or _check_share_ids(rows)
    )


def financials_master(
    sheets: DataFrame, ids: IdUniquenessCheck | None = None
) -> DataFrame:
    """Return the deduplicated share rows of wide statements, with missing amounts set to 0."""
    return deduplicate_shares(sheets, ids).fillna(
        0, list(map(quoted, find_period_columns(sheets.columns)))
    )


def line_items(
    sheets: DataFrame, as_of: date, years: int = DEFAULT_LOOKBACK_YEARS
) -> DataFrame:
    """Unpivot the periods in the lookback window into one row per non-null ``value``.

    Period columns are detected by name, so new periods in the input need no code change.
    """
    recent_df = select_lookback_periods(sheets, as_of, years)
    periods = find_period_columns(recent_df.columns)
    id_columns = [quoted(name) for name in recent_df.columns if name not in periods]
    amounts_sql = ", ".join(f"try_cast({quoted(name)} AS double)" for name in periods)
    period_lookup = literal_table(
        (
            {
                "report_period": p.label,
                "report_year": p.year,
                "report_quarter": p.quarter,
            }
            for p in periods.values()
        ),
        "report_period string, report_year int, report_quarter int",
    )
    exploded_amounts = posexplode(expr(f"array({amounts_sql})").cast("array<double>"))
    return (
        recent_df.select(*id_columns, exploded_amounts.alias("_cell", "value"))
        .dropna(subset="value")
        .withColumn("_period", get(period_lookup, "_cell"))
        .select(*id_columns, "_period.*", "value")
    )


def build_corporate_master(
    spark: SparkSession, folders: Mapping[str, str], lake: Lake
) -> SilverReport:
    """Overwrite the corporate master from each dataset's bronze directory. The table has the
    union of all dataset schemas and is partitioned by source ``dataset``.

    Dict strings are stored as is, even if malformed; see ``overviews.parse_analyst_insights``.
    """

    def write(
        tables: Mapping[str, DataFrame], ids: Mapping[str, IdUniquenessCheck]
    ) -> WriteResult:
        deduped_tables = {
            dataset: deduplicate_shares(df, ids[dataset])
            for dataset, df in tables.items()
        }
        return replace_union_table(
            deduped_tables, lake.silver(CORPORATE_MASTER), "dataset"
        )

    def prepare(tables: Mapping[str, DataFrame]) -> PreparedWrite:
        id_checks = map_concurrently(
            spark, lambda dataset: _check_share_ids(tables[dataset]), tables
        )
        return sum(check.rows_read for check in id_checks.values()), lambda: write(
            tables, id_checks
        )

    return _build_silver_table(spark, folders, prepare)


def build_financials_master(
    spark: SparkSession, folders: Sequence[str], lake: Lake
) -> SilverReport:
    """Overwrite the wide statement master from all files under the bronze directories."""
    target = lake.silver(FINANCIALS_MASTER)

    def prepare(tables: Mapping[str, DataFrame]) -> PreparedWrite:
        sheets_df = union_by_name(tables.values())
        id_check = _check_share_ids(sheets_df)
        return id_check.rows_read, lambda: replace_table(
            financials_master(sheets_df, id_check), target
        )

    return _build_silver_table(spark, {folder: folder for folder in folders}, prepare)


def build_line_items(
    sheets: DataFrame, lake: Lake, as_of: date, years: int = DEFAULT_LOOKBACK_YEARS
) -> WriteResult:
    """Overwrite the silver line items table from wide statements, which must be deduplicated."""
    result = replace_table(line_items(sheets, as_of, years), lake.silver(LINE_ITEMS))
    log.info("wrote %d line items to %s", result.written, result.location)
    return result


def build_current_line_items(
    spark: SparkSession, folder: str, lake: Lake, as_of: date
) -> WriteResult:
    """Replace the line items with those of each share's newest statements in a bronze folder.

    They do not come from the statement master, where a missing amount has already become 0.
    """

    def write(scans: Mapping[str, ScanResult]) -> WriteResult:
        empty_df = empty_table(spark, SCHEMAS["statement_sheets"])
        sheets_df = union_by_name(scans[LINE_ITEMS].parts or [empty_df])
        with session_defaults(spark, SKEW_JOIN_SETTINGS):
            return build_line_items(
                newest_statements(filter_shares(sheets_df)), lake, as_of
            )

    return run_on_directories(spark, {LINE_ITEMS: folder}, write)


def consolidate_tree(
    spark: SparkSession, folder: str, lake: Lake, table: str
) -> SilverReport:
    """Overwrite a silver table with the unmodified rows of all readable files in a bronze tree."""

    def prepare(tables: Mapping[str, DataFrame]) -> PreparedWrite:
        return tables[table].count(), lambda: replace_table(
            tables[table], lake.silver(table)
        )

    return _build_silver_table(spark, {table: folder}, prepare)


def _is_share() -> Column:
    return length("ticker") <= MAX_SHARE_TICKER_LENGTH


def _check_share_ids(rows: DataFrame) -> IdUniquenessCheck:
    """Count all rows and check the share rows for ID uniqueness in a single pass."""
    # Row IDs are scoped to a dataset. Keying on that column also prevents it from being pruned,
    # even though the master drops it, so rows that need a full comparison and rows already known
    # to be unique can reuse the same scan and shuffle.
    scope_columns = ["dataset"] if "dataset" in rows.columns else []
    return check_id_uniqueness(rows, within=scope_columns, wanted=_is_share())


def _build_silver_table(
    spark: SparkSession,
    folders: Mapping[str, str],
    prepare: Callable[[Mapping[str, DataFrame]], PreparedWrite],
) -> SilverReport:
    """Scan the directories, ``prepare`` their tables and write the result unless they are empty."""

    def build(scans: Mapping[str, ScanResult]) -> SilverReport:
        unreadable_files = [file for scan in scans.values() for file in scan.unreadable]
        tables = {
            name: scan.rows for name, scan in scans.items() if scan.rows is not None
        }
        rows_read, write = prepare(tables) if tables else (0, None)
        if not rows_read:
            log.warning(
                "no bronze rows under %s; nothing is written",
                ", ".join(folders.values()),
            )
            bronze_df = union_by_name(tables.values()) if tables else None
            return SilverReport(bronze_df, 0, 0, unreadable_files)
        result = write()
        log.info(
            "read %d rows and wrote %d to %s",
            rows_read,
            result.written,
            result.location,
        )
        populated_columns = result.totals.get("filled")
        return SilverReport(
            result.rows, rows_read, result.written, unreadable_files, populated_columns
        )

    return run_on_directories(spark, folders, build)
