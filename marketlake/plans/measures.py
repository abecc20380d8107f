"""Compute measures and ratios per company and reporting period from long-format line items."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, upper, when

from marketlake.functions.numbers import rounded_ratio
from marketlake.operators.bounded import collect_dictionary_rows
from marketlake.operators.latest import latest_per_key
from marketlake.parameters import require_one_of

REPORT_KEY = ("ticker", "period", "report_period")
CORE_MEASURES = (
    "net_revenue",
    "gross_profit",
    "net_income",
    "total_assets",
    "total_liabilities",
    "total_equity",
)

# Maps each ratio to its (numerator, denominator, multiplier).
RATIOS = {
    "roe_pct": ("net_income", "total_equity", 100),
    "roa_pct": ("net_income", "total_assets", 100),
    "debt_to_equity": ("total_liabilities", "total_equity", 1),
    "gross_margin_pct": ("gross_profit", "net_revenue", 100),
    "net_margin_pct": ("net_income", "net_revenue", 100),
}
NULL_POLICIES = ("keep", "zero")


@dataclass(frozen=True)
class MeasureRule:
    """Matches line items whose lowercased label contains ``phrase`` or whose ID is in ``codes``."""

    phrase: str
    codes: Sequence[str]


Rules = Mapping[str, MeasureRule]


def load_rules(rules_df: DataFrame) -> dict[str, MeasureRule]:
    """Collect a (``measure``, ``phrase``, ``codes``) table into a dict of rules keyed by measure."""
    rows = collect_dictionary_rows(rules_df, "the table of measure rules")
    return {row.measure: MeasureRule(row.phrase, row.codes) for row in rows}


def pivot_measures(
    line_items: DataFrame,
    rules: Rules,
    measures: Sequence[str] = CORE_MEASURES,
    keys: Sequence[str] = REPORT_KEY,
    statement_types: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot to one row per key and one column per measure: the maximum matching value, or null.

    The rules compile to expressions in a single hash aggregate, so there is no join and only one
    partial aggregate per key and task is shuffled. Account codes repeat across statements, and
    matches from all of them are considered unless ``statement_types`` filters the line items.
    """
    if statement_types is not None:
        line_items = line_items.filter(col("statement_type").isin(*statement_types))
    normalized = line_items.filter("value IS NOT NULL").selectExpr(
        *keys, "lower(item) AS label", "item_id", "try_cast(value AS double) AS amount"
    )
    label = col("label")
    code = col("item_id")
    amount = col("amount")

    def matches_rule(rule: MeasureRule | None) -> Column:
        return (
            label.contains(rule.phrase) | code.isin(*rule.codes) if rule else lit(False)
        )

    return normalized.groupBy(*keys).agg(
        *(
            F.max(when(matches_rule(rules.get(name)), amount)).alias(name)
            for name in measures
        )
    )


def drop_incomplete_reports(reports: DataFrame) -> DataFrame:
    """Drop reports where both revenue and assets are null."""
    return reports.filter("net_revenue IS NOT NULL OR total_assets IS NOT NULL")


def get_reported_measures(
    line_items: DataFrame, rules: Rules, measures: Sequence[str] = ()
) -> DataFrame:
    """Return revenue, assets and the given measures for every report with revenue or assets."""
    required_measures = list(dict.fromkeys(["net_revenue", "total_assets", *measures]))
    return drop_incomplete_reports(pivot_measures(line_items, rules, required_measures))


def with_ratios(reports: DataFrame) -> DataFrame:
    """Add the five ratio columns. A ratio is null if an operand is null or the denominator is 0."""
    return reports.withColumns(
        {name: rounded_ratio(*operands) for name, operands in RATIOS.items()}
    )


def compute_financial_ratios(
    line_items: DataFrame,
    rules: Rules,
    nulls: str = "keep",
    statement_types: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the core measures and ratios for every report.

    With ``nulls="keep"``, missing values stay null. With ``"zero"``, they are filled with 0 for
    consumers that cannot handle nulls, and reports with 0 for both revenue and assets are dropped.
    """
    require_one_of("null policy", NULL_POLICIES, nulls)
    reports = pivot_measures(line_items, rules, statement_types=statement_types)
    if nulls == "keep":
        return with_ratios(drop_incomplete_reports(reports))
    zero_filled = reports.fillna(0).filter("net_revenue != 0 OR total_assets != 0")
    return with_ratios(zero_filled).fillna(0)


def latest_report_per_ticker(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``report_period`` and given columns of each ticker's latest report.

    Labels are compared in uppercase, so ``2025-q4`` sorts after ``2025-Năm``. A label that does
    not start with a year, such as "previous period", is used only if there is no dated one.
    """
    label = col("report_period")
    with_sort_key = reports.withColumn(
        "_age", struct(label.rlike(r"\A[0-9]{4}"), upper(label))
    )
    order_by = ["_age", "period", "report_period"]
    return latest_per_key(
        with_sort_key, ["ticker"], order_by, ["report_period", *columns]
    )


def get_latest_measures(
    line_items: DataFrame, rules: Rules, measures: Sequence[str]
) -> DataFrame:
    """Return the given measures for the reports selected by ``latest_report_per_ticker``."""
    return latest_report_per_ticker(
        get_reported_measures(line_items, rules, measures), measures
    )


def get_last_reports_by_label(
    line_items: DataFrame, rules: Rules, measures: Sequence[str]
) -> DataFrame:
    """Return each ticker's report whose period label sorts last lexicographically, dated or not."""
    reports = get_reported_measures(line_items, rules, measures)
    return latest_per_key(reports, ["ticker"], ["report_period", "period"])


def period_measures(
    line_items: DataFrame, rules: Rules, measures: Sequence[str]
) -> DataFrame:
    """Pivot measures by ticker and period label for joining to the provider's ratio series."""
    return pivot_measures(line_items, rules, measures, ["ticker", "report_period"])
