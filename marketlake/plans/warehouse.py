"""Jobs that publish files as warehouse tables."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from marketlake.concurrency import map_concurrently, try_map_concurrently
from marketlake.operators.union import tagged_union
from marketlake.plans.gold import DATASET_TABLES
from marketlake.plans.manifest import CORPORATE_DATASETS
from marketlake.plans.overviews import build_company_dimension
from marketlake.sources import paths
from marketlake.sources.bronze import run_on_directory
from marketlake.sources.catalog import Warehouse
from marketlake.sources.delimited import read_csv
from marketlake.sources.parquet import WriteResult
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

PUBLISHED_TABLES = (
    "dim_officers",
    "dim_shareholders",
    "fact_ratio_summary",
    "fact_daily_prices",
)

# Candidate dataset paths relative to the data folder, in priority order.
DATASET_PATH_TEMPLATES = (
    "silver/{}.parquet",
    "bronze/{}.parquet",
    "silver/{}",
    "bronze/{}",
)

DELIVERED_RATIOS = "delivered_ratios"
RATIO_CSV_SCHEMA = """
    row_id bigint, ticker string, year string, quarter bigint, ratio_type string,
    market_cap double, debt_to_equity double, roe double, roa double, retrieved_at timestamp"""


@dataclass(frozen=True)
class CorporateSyncReport:
    """Per-dataset raw table results and errors, plus the company dimension and its sector count.
    If no overviews were loaded, the dimension is not updated and ``companies`` is ``None``.
    """

    tables: dict[str, WriteResult]
    errors: dict[str, str]
    companies: WriteResult | None
    sectors: int


def raw_table_name(dataset: str) -> str:
    """Return the name of the raw warehouse table for a corporate dataset."""
    return f"corporate_{dataset}"


def sync_corporate(
    folders: Mapping[str, str], warehouse: Warehouse
) -> CorporateSyncReport:
    """Overwrite each dataset's raw table from bronze, then rebuild the company dimension."""
    tables, errors = _load_datasets(folders, warehouse)
    if "overview" not in tables:
        log.warning("no overviews were loaded; the company dimension is left as it is")
        return CorporateSyncReport(tables, errors, None, 0)
    dimension_df = build_company_dimension(tables["overview"].rows)
    companies = warehouse.replace(DATASET_TABLES["overview"], dimension_df)
    sector_count = companies.rows.agg(count_distinct("sector_level1")).first()[0]
    log.info(
        "company dimension: %d companies in %d sectors", companies.written, sector_count
    )
    return CorporateSyncReport(tables, errors, companies, sector_count)


def sync_first_found(
    folder: str,
    warehouse: Warehouse,
    datasets: Sequence[str] = CORPORATE_DATASETS,
    path_templates: Sequence[str] = DATASET_PATH_TEMPLATES,
) -> DataFrame:
    """Load each dataset from the first candidate path that contains Parquet data.

    Returns ``dataset``, ``found_at`` and ``row_count``. Missing or unreadable datasets are logged
    and have a null ``row_count``.
    """
    spark, dataset_paths = warehouse.spark, {}
    for dataset in datasets:
        candidates = (template.format(dataset) for template in path_templates)
        matches = (
            path
            for path in candidates
            if paths.contains_parquet(spark, paths.join(folder, path))
        )
        if path := next(matches, None):
            dataset_paths[dataset] = path
        else:
            log.warning("dataset %s was not found under %s", dataset, folder)
    tables, _ = _load_datasets(
        {d: paths.join(folder, p) for d, p in dataset_paths.items()}, warehouse
    )

    def summarize(dataset: str) -> DataFrame:
        found_at = lit(dataset_paths.get(dataset)).cast("string").alias("found_at")
        if dataset in tables:
            return tables[dataset].rows.agg(found_at, count("*").alias("row_count"))
        return spark.range(1).select(
            found_at, lit(None).cast("bigint").alias("row_count")
        )

    return tagged_union(
        {dataset: summarize(dataset) for dataset in datasets}, "dataset"
    )


def load_folder(folder: str, warehouse: Warehouse) -> DataFrame:
    """Load each ``<name>.parquet`` in a folder as table ``name``; return the sizes of all tables."""
    spark = warehouse.spark

    def load(entry: str) -> WriteResult:
        table = re.sub(
            r"\W", "_", entry.removesuffix(paths.PARQUET_SUFFIX), flags=re.ASCII
        )
        return run_on_directory(
            spark, paths.join(folder, entry), partial(warehouse.replace, table)
        )

    map_concurrently(
        spark, load, paths.matching(spark, folder, f"*{paths.PARQUET_SUFFIX}")
    )
    return warehouse.sizes()


def publish_tables(
    source: Warehouse, target: Warehouse, tables: Iterable[str] = PUBLISHED_TABLES
) -> DataFrame:
    """Copy tables from the source warehouse to the target, overwriting existing tables.

    Returns ``table_name``, ``rows_before`` (null for a new table), ``rows_after`` and ``tickers``.
    """

    def publish(table: str) -> DataFrame:
        rows_before = target.read(table).count() if target.has(table) else None
        return target.replace(table, source.read(table)).rows.agg(
            lit(rows_before).cast("bigint").alias("rows_before"),
            count("*").alias("rows_after"),
            count_distinct("ticker").alias("tickers"),
        )

    return tagged_union(map_concurrently(source.spark, publish, tables), "table_name")


def load_csv_table(
    path: str,
    warehouse: Warehouse,
    table: str = DELIVERED_RATIOS,
    schema: str = RATIO_CSV_SCHEMA,
    line_breaks: bool | None = None,
) -> WriteResult:
    """Overwrite a table from a CSV file, using the ratios table and schema by default.

    The CSV is materialized first, so malformed input leaves the existing table unchanged.
    """
    staged = materialize(
        read_csv(warehouse.spark, path, schema, line_breaks), "delivery"
    )
    result = warehouse.replace(table, staged.rows)
    log.info("%s: %d rows from %s", table, result.written, path)
    return result


def _load_datasets(
    folders: Mapping[str, str], warehouse: Warehouse
) -> tuple[dict[str, WriteResult], dict[str, str]]:
    def load(dataset: str) -> WriteResult:
        overwrite_table = partial(warehouse.replace, raw_table_name(dataset))
        result = run_on_directory(warehouse.spark, folders[dataset], overwrite_table)
        log.info(
            "%s: %d rows from %s", result.location, result.written, folders[dataset]
        )
        return result

    return try_map_concurrently(warehouse.spark, load, folders)
