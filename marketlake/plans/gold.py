"""Build the gold layer: dimension, fact and ratio tables."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.concurrency import map_concurrently, run_concurrently
from marketlake.operators.columns import (
    column_or_null,
    drop_empty_columns,
    select_renamed,
)
from marketlake.operators.latest import earliest_per_key
from marketlake.plans.measures import (
    CORE_MEASURES,
    RATIOS,
    REPORT_KEY,
    Rules,
    compute_financial_ratios,
    pivot_measures,
    drop_incomplete_reports,
    with_ratios,
)
from marketlake.plans.overviews import build_company_dimension
from marketlake.sources import paths
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import PopulatedColumns, WriteResult, replace_table

log = logging.getLogger(__name__)

# Target gold table for each corporate dataset.
DATASET_TABLES = {
    "overview": "dim_company",
    "shareholders": "dim_shareholders",
    "officers": "dim_officers",
    "ratio_summary": "fact_ratio_summary",
    "price_history": "fact_daily_prices",
}

# Built from each company's latest overview, whereas `dim_company` uses the earliest.
PROFILES = "dim_company_profile"

# Built from provider statements. Both hold the core measures and ratios; MEASURES adds all others.
FINANCIALS = "fact_financials"
MEASURES = "fact_report_measures"

# Target ratio table for each null policy, built from previously loaded line items.
RATIO_TABLES = {"keep": "fact_loaded_financials", "zero": "gold_financial_ratios"}

# Maps overview columns to company dimension columns.
COMPANY_COLUMNS = {
    "ticker": "ticker",
    "organ_name_vci": "company_name",
    "icb_name3_vci": "industry",
    "icb_name2_vci": "sector",
    "tax_id_kbs": "tax_id",
    "address_kbs": "address",
    "phone_kbs": "phone",
    "website_kbs": "website",
    "ceo_kbs": "ceo_name",
}

# These columns are cast in gold, so they may be all null here even if populated in silver.
_CONVERTED_COLUMNS = frozenset({"retrieved_at", "volume"})


@dataclass(frozen=True)
class RatioReport:
    """The write result of a ratio table and its distinct ticker count."""

    table: WriteResult
    tickers: int


def read_gold(spark: SparkSession, lake: Lake, table: str) -> DataFrame:
    """Read a gold table, raising ``FileNotFoundError`` if it has not been built."""
    if not paths.contains_parquet(spark, lake.gold(table)):
        raise FileNotFoundError(
            f"there is no gold table {table} in {lake.root}; build gold first"
        )
    return spark.read.parquet(lake.gold(table))


def filter_dataset(corporate: DataFrame, dataset: str) -> DataFrame:
    """Filter the corporate master to one dataset partition and cast ``retrieved_at`` back to a
    timestamp. The master stores that column as a string if any dataset does."""
    df = corporate.filter(col("dataset") == dataset)
    return df.withColumn(
        "retrieved_at", column_or_null(df, ["retrieved_at"], "timestamp")
    )


def get_earliest_overviews(corporate: DataFrame) -> DataFrame:
    """Return the first ingested overview per ticker, with whichever mapped columns are present."""
    overviews = filter_dataset(corporate, "overview")
    renamed = select_renamed(overviews, {"row_id": "row_id", **COMPANY_COLUMNS})
    return earliest_per_key(renamed, ["ticker"], ["row_id"]).drop("row_id")


def own_columns(
    corporate: DataFrame,
    dataset: str,
    has_copies: bool = False,
    filled: PopulatedColumns | None = None,
) -> DataFrame:
    """Return one dataset's rows, dropping columns that are entirely null."""
    df = filter_dataset(corporate, dataset)
    fill_status = (
        _get_column_fill_status(df, filled[dataset])
        if filled and dataset in filled
        else None
    )
    df = drop_empty_columns(df, fill_status)
    return df.distinct() if has_copies else df


def build_dimensions(
    corporate: DataFrame,
    lake: Lake,
    has_copies: bool = False,
    filled: PopulatedColumns | None = None,
) -> dict[str, WriteResult]:
    """Rebuild the company, officer and shareholder dimensions from the corporate master.

    Set ``has_copies`` to deduplicate input that the silver job has not already deduplicated.
    Pass ``filled`` from the report of the job that wrote this master to skip the null-column scan.
    """

    def build_dimension(dataset: str) -> DataFrame:
        if dataset == "overview":
            return get_earliest_overviews(corporate)
        return own_columns(corporate, dataset, has_copies, filled)

    return _replace(
        corporate.sparkSession,
        ["overview", "officers", "shareholders"],
        build_dimension,
        lake,
    )


def build_facts(
    corporate: DataFrame,
    lake: Lake,
    has_copies: bool = False,
    filled: PopulatedColumns | None = None,
) -> dict[str, WriteResult]:
    """Rebuild the daily price and ratio series facts. See ``build_dimensions`` for the options."""
    typed_df = corporate.withColumn(
        "volume", column_or_null(corporate, ["volume"], "double")
    )
    build_fact = partial(own_columns, typed_df, has_copies=has_copies, filled=filled)
    return _replace(
        corporate.sparkSession, ["price_history", "ratio_summary"], build_fact, lake
    )


def build_profiles(corporate: DataFrame, lake: Lake) -> dict[str, WriteResult]:
    """Rebuild the current company profiles from the corporate master."""
    profiles = build_company_dimension(corporate.filter("dataset = 'overview'"))
    return {PROFILES: replace_table(profiles, lake.gold(PROFILES))}


def build_financial_facts(
    line_items: DataFrame, rules: Rules, lake: Lake
) -> dict[str, WriteResult]:
    """Rebuild both financial fact tables from a single pivot of the silver line items."""
    reports = drop_incomplete_reports(
        pivot_measures(line_items, rules, list(dict.fromkeys([*CORE_MEASURES, *rules])))
    )
    measures_result = replace_table(with_ratios(reports), lake.gold(MEASURES))
    core_df = measures_result.rows.select(*REPORT_KEY, *CORE_MEASURES, *RATIOS)
    return {
        MEASURES: measures_result,
        FINANCIALS: replace_table(core_df, lake.gold(FINANCIALS)),
    }


def build_ratios(
    line_items: DataFrame, rules: Rules, lake: Lake, nulls: str = "keep"
) -> RatioReport:
    """Rebuild the ratio table for a null policy from long-format line items and export a copy."""
    ratios = compute_financial_ratios(line_items, rules, nulls)
    table_name = RATIO_TABLES[nulls]
    result = replace_table(ratios, lake.gold(table_name))
    _, ticker_count = run_concurrently(
        line_items.sparkSession,
        lambda: replace_table(result.rows, lake.export(table_name)),
        lambda: result.rows.select("ticker").distinct().count(),
    )
    log.info("%s: %d rows of %d tickers", table_name, result.written, ticker_count)
    return RatioReport(result, ticker_count)


def _get_column_fill_status(df: DataFrame, filled: frozenset[str]) -> dict[str, bool]:
    """Map each column to whether it has non-null values, where silver's ``filled`` determines it."""
    unknown_columns = _CONVERTED_COLUMNS & {name.strip() for name in filled}
    return {
        name: name.lower() in filled
        for name in df.columns
        if name not in unknown_columns
    }


def _replace(
    spark: SparkSession,
    datasets: list[str],
    build_df: Callable[[str], DataFrame],
    lake: Lake,
) -> dict[str, WriteResult]:
    datasets_by_table = {DATASET_TABLES[dataset]: dataset for dataset in datasets}

    def write_table(table: str) -> WriteResult:
        result = replace_table(build_df(datasets_by_table[table]), lake.gold(table))
        log.info("%s: %d rows", table, result.written)
        return result

    return map_concurrently(spark, write_table, datasets_by_table)
