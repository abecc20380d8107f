"""Main end-to-end pipeline, from the providers' wide statements to the gold ratio table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from marketlake.functions.periods import DEFAULT_LOOKBACK_YEARS
from marketlake.plans import answers, silver
from marketlake.plans.gold import FINANCIALS
from marketlake.plans.measures import Rules, compute_financial_ratios
from marketlake.session import SKEW_JOIN_SETTINGS, session_defaults
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import WriteResult, replace_table

log = logging.getLogger(__name__)

# Separate from the directory that collection runs append to, since this job overwrites its output.
CURRENT_STATEMENTS = "current_statements"


@dataclass(frozen=True)
class LayerTables:
    """Write results for the bronze, silver and gold tables."""

    bronze: WriteResult
    silver: WriteResult
    gold: WriteResult


def build_all_layers(
    sheets: DataFrame,
    rules: Rules,
    lake: Lake,
    as_of: date,
    *,
    years: int = DEFAULT_LOOKBACK_YEARS,
    providers: Sequence[str] = answers.PROVIDERS,
    source_url: str | None = None,
) -> LayerTables:
    """Write each company's newest statements to bronze, their line items to silver and their
    ratios to gold. Each layer is replaced from the one before, so a rerun gives the same tables.
    """
    latest_df = answers.newest_statements(
        answers.select_lookback_periods(sheets, as_of, years), providers
    )
    bronze_df = answers.with_provenance(latest_df, source_url)
    with session_defaults(sheets.sparkSession, SKEW_JOIN_SETTINGS):
        bronze_result = replace_table(bronze_df, lake.bronze(CURRENT_STATEMENTS))
    silver_result = silver.build_line_items(
        silver.filter_shares(bronze_result.rows), lake, as_of, years
    )
    gold_result = replace_table(
        compute_financial_ratios(silver_result.rows, rules), lake.gold(FINANCIALS)
    )
    log.info(
        "rows: bronze %d, silver %d, gold %d",
        bronze_result.written,
        silver_result.written,
        gold_result.written,
    )
    return LayerTables(bronze_result, silver_result, gold_result)
