"""Data quality checks exposed as named queries over a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.concurrency import map_concurrently
from marketlake.operators.latest import FETCH_ORDER
from marketlake.operators.union import tagged_union
from marketlake.plans.inputs import read_accepted_listings, read_lines_and_rules
from marketlake.plans.listings import build_current_master, deduplicate_per_run
from marketlake.plans.measures import get_reported_measures
from marketlake.plans.silver import filter_shares
from marketlake.quality import accounts, columns, coverage, figures, lineage, universe
from marketlake.sources.lake import Lake
from marketlake.sources.raw import CORPORATE_TABLES, read_raw_inferred_schema, read_raw

# Business key of each large table, excluding fetch metadata.
BUSINESS_KEYS = {
    "price_history": ("ticker", "time"),
    "statement_lines": figures.LINE_ITEM_KEY,
    "ratio_summaries": ("ticker", "year", "quarter"),
}


def universe_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Report master size, active companies per exchange, duplicate listings and missing names."""
    return universe.audit_master(
        _build_company_master(spark, folder), Lake.scratch(spark)
    )


def duplicate_active_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickers that are active on the same exchange under multiple company IDs."""
    return universe.find_duplicate_listings(_build_company_master(spark, folder))


def incomplete_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Return companies in the master that lack a required field, along with the field name."""
    return universe.incomplete_companies(_build_company_master(spark, folder))


def bronze_progress_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's statement count and whether any has at least eight reporting periods."""
    sheets = read_raw_inferred_schema(spark, folder, "statement_sheets")
    return coverage.report_progress(sheets, Lake.scratch(spark)).rows


def warehouse_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report table sizes and the coverage of known companies by financial facts and ratios."""

    def read_ratios() -> DataFrame:
        ratios_df = read_raw(spark, folder, "ratio_summaries")
        return ratios_df.select("row_id", "ticker", "roe", "roa").distinct()

    return coverage.audit_coverage(
        spark,
        companies=lambda: read_raw(spark, folder, "company_overviews"),
        financials=lambda: get_reported_measures(*read_lines_and_rules(spark, folder)),
        ratios=read_ratios,
    )


def missing_statements_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export and return the companies that have no usable financial statements."""
    companies = read_raw(spark, folder, "company_overviews")
    financials = get_reported_measures(*read_lines_and_rules(spark, folder))
    return coverage.export_uncovered_tickers(
        companies, financials, Lake.scratch(spark)
    ).rows


def approx_table_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return row counts and approximate distinct tickers and keys for the three largest tables."""
    cardinalities = {
        table: coverage.estimate_table_cardinality(read_raw(spark, folder, table), key)
        for table, key in BUSINESS_KEYS.items()
    }
    return tagged_union(cardinalities, "table_name")


def warehouse_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the data type and null rate of each column in the corporate and line item tables."""
    return columns.diagnose(
        spark,
        lambda table: read_raw_inferred_schema(spark, folder, table),
        [*CORPORATE_TABLES.values(), "statement_lines"],
        Lake.scratch(spark).control("diagnosis.txt"),
    ).columns


def gold_kept_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns that remain in each gold table after all-null columns are dropped."""

    def get_retained_columns(table: str) -> DataFrame:
        return columns.find_populated_columns(
            filter_shares(read_raw_inferred_schema(spark, folder, table))
        )

    tables = [
        table for dataset, table in CORPORATE_TABLES.items() if dataset != "overview"
    ]
    return tagged_union(
        map_concurrently(spark, get_retained_columns, tables), "table_name"
    )


def ratio_column_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-null, non-zero values in each margin column of the provider's ratio series."""
    return columns.count_usable_values(
        read_raw_inferred_schema(spark, folder, "ratio_summaries")
    )


def document_content_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Hash each shareholder document and flag those unchanged since the previous fetch."""
    shareholders = read_raw(spark, folder, "company_shareholders")
    return lineage.compute_document_fingerprints(shareholders, "shareholders")


def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the fetch manifest against the stored corporate documents."""
    datasets = {
        name: read_raw(spark, folder, table) for name, table in CORPORATE_TABLES.items()
    }
    return lineage.reconcile_manifest(
        read_raw(spark, folder, "fetch_manifest"), datasets
    )


def ratio_reconciliation(
    spark: SparkSession, folder: str, *, tolerance: float = 1.0
) -> DataFrame:
    """Reconcile the provider's annual ROE against the ROE computed from raw statements."""
    ratios = read_raw(spark, folder, "ratio_summaries")
    return figures.reconcile_roe(
        ratios, *read_lines_and_rules(spark, folder), tolerance
    )


def restated_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return line items whose value changed between a statement's earliest and latest loads."""
    return figures.find_restatements(read_raw(spark, folder, "statement_lines"))


def measure_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return gold measures sourced from an unrelated line due to an account code collision."""
    return figures.find_code_conflicts(*read_lines_and_rules(spark, folder))


def unbalanced_statements(
    spark: SparkSession, folder: str, *, tolerance_pct: float = 1.0
) -> DataFrame:
    """Return balance sheets where assets do not equal liabilities plus equity."""
    return figures.find_unbalanced_reports(
        *read_lines_and_rules(spark, folder), tolerance_pct
    )


def statement_units(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each company's reporting unit to detect amounts implicitly stated in billions."""
    return figures.infer_reporting_units(
        get_reported_measures(*read_lines_and_rules(spark, folder))
    )


def line_item_account_mapping(
    spark: SparkSession,
    folder: str,
    *,
    accept_from: float = accounts.ACCEPT_THRESHOLD,
    review_from: float = accounts.REVIEW_THRESHOLD,
) -> DataFrame:
    """Map raw labels to canonical accounts, marking each as accepted, for review or unmapped."""
    return accounts.map_accounts(
        *read_lines_and_rules(spark, folder), accept_from, review_from
    )


def _build_company_master(spark: SparkSession, folder: str) -> DataFrame:
    required_columns = (
        "company_id",
        "company_name",
        "status",
        "source_name",
        *FETCH_ORDER,
    )
    return build_current_master(
        deduplicate_per_run(read_accepted_listings(spark, folder), *required_columns)
    )
