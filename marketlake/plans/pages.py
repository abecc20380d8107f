"""Extract valuation metrics from fetched web pages."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    max_by,
    posexplode_outer,
    translate,
    upper,
    when,
)

from marketlake.functions.markup import (
    extract_cell_text,
    extract_data_cells,
    extract_rows_with_id,
)
from marketlake.functions.text import first_matching_keyword, trim_to_null
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import WriteResult, append_new_rows
from marketlake.sources.scratch import materialize

log = logging.getLogger(__name__)

PAGE_METRICS = "fact_page_metrics"

# Maps HTML table row labels to metric columns. The first matching label takes precedence.
METRIC_LABELS = {"EPS": "eps", "P/E": "pe", "P/B": "pb", "BVPS": "bvps"}

_PAGE_COLUMNS = ("row_id", "ticker", "url", "retrieved_at")
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


@dataclass(frozen=True)
class PageReport:
    """The fact table after the append, and the failed pages with their ``failure`` reasons."""

    facts: WriteResult
    failed_pages: DataFrame


def extract_page_metrics(pages: DataFrame) -> DataFrame:
    """Return one row per distinct page with its four metrics and a ``failure`` reason, if any.

    Each metric is read from the second cell of the last table row that has an id and whose first
    cell contains the metric's label.
    """
    fetch_failure = expr(
        """CASE WHEN http_status != 200 THEN concat('http_', http_status)
                                   WHEN html IS NULL THEN 'no_content' END"""
    )
    fetched_df = pages.withColumns(
        {"ticker": upper("ticker"), "failure": fetch_failure}
    )
    table_rows = extract_rows_with_id(when(isnull("failure"), col("html")))
    cells_df = (
        fetched_df.select(
            *_PAGE_COLUMNS,
            "failure",
            posexplode_outer(table_rows).alias("position", "row")
        )
        .withColumn("cells", extract_data_cells("row"))
        .withColumns(
            {
                "label": extract_cell_text(get("cells", 0)),
                "text": extract_cell_text(get("cells", 1)),
            }
        )
    )
    labelled_df = cells_df.withColumns(
        {
            "label": when(
                isnotnull("text"), first_matching_keyword(col("label"), METRIC_LABELS)
            ),
            "text": trim_to_null(translate("text", ",", "")),
        }
    )
    metric_value = col("text").try_cast("double")
    metric_aggs = [
        max_by(metric_value, when(col("label") == label, col("position"))).alias(metric)
        for label, metric in METRIC_LABELS.items()
    ]
    has_invalid_number = bool_or(
        isnotnull("label") & ~col("text").rlike(_DECIMAL_PATTERN)
    )
    return (
        labelled_df.groupBy(*_PAGE_COLUMNS, "failure")
        .agg(*metric_aggs, has_invalid_number.alias("unreadable"))
        .withColumn("failure", expr("if(unreadable, 'not_a_number', failure)"))
        .drop("unreadable")
    )


def append_page_metrics(pages: DataFrame, lake: Lake) -> PageReport:
    """Append page metrics to the fact table, skipping pages that are already loaded.
    Failed pages are reported without failing the job."""
    extracted = materialize(
        extract_page_metrics(pages), "pages", failed=count("failure")
    )
    metrics_df = extracted.rows.filter("failure IS NULL").drop("failure")
    facts = append_new_rows(metrics_df, lake.gold(PAGE_METRICS), _PAGE_COLUMNS)
    log.info("appended the figures of %d pages", facts.written)
    if extracted.totals["failed"]:
        log.warning(
            "%d of %d pages failed", extracted.totals["failed"], extracted.written
        )
    return PageReport(
        facts, extracted.rows.dropna(subset="failure").select(*_PAGE_COLUMNS, "failure")
    )
