"""Consistency checks for financial figures within a report, across sources and across loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from marketlake.functions.numbers import (
    MAX_VALUE_IN_BILLIONS,
    as_percent,
    rounded_ratio,
)
from marketlake.functions.periods import YEAR_SUFFIX
from marketlake.functions.text import phrase_pattern, trimmed
from marketlake.operators.latest import FETCH_ORDER, latest_per_key
from marketlake.plans.measures import CORE_MEASURES, REPORT_KEY, Rules, period_measures

LINE_ITEM_KEY = ("ticker", "statement_type", "period", "report_period", "item_id")

_BALANCE_SHEET_TOTALS = ("total_assets", "total_liabilities", "total_equity")
_NUMBERING = r"(?:\w+[.)]\s*)*"
_NOTE = r"(?:\s*\([^()]*\))?"


def reconcile_roe(
    ratios: DataFrame, lines: DataFrame, rules: Rules, tolerance: float = 1.0
) -> DataFrame:
    """Compare the provider's annual ROE with the ROE computed from statements, both in percent.
    The verdict is ``match`` if they differ by at most ``tolerance`` percentage points.
    """
    annual_ratios = ratios.filter("ratio_type = 'RATIO_YEAR' AND year IS NOT NULL")
    provider_df = latest_per_key(
        annual_ratios, ["ticker", "year"], FETCH_ORDER, ["roe"]
    ).select(
        "ticker",
        concat("year", lit(YEAR_SUFFIX)).alias("report_period"),
        as_percent("roe").alias("provider_roe"),
    )
    annual_lines = lines.filter(col("report_period").endswith(YEAR_SUFFIX))
    computed_df = period_measures(
        annual_lines, rules, ["net_income", "total_equity"]
    ).selectExpr(
        "ticker",
        "report_period",
        "try_divide(net_income, total_equity) * 100 AS computed_roe",
    )
    verdict = (
        when(isnull("computed_roe"), "provider_only")
        .when(isnull("provider_roe"), "computed_only")
        .when(expr("abs(provider_roe - computed_roe)") <= tolerance, "match")
        .otherwise("mismatch")
    )
    return (
        provider_df.join(computed_df, ["ticker", "report_period"], "full")
        .dropna(how="all", subset=["provider_roe", "computed_roe"])
        .withColumn("verdict", verdict)
    )


def find_restatements(lines: DataFrame) -> DataFrame:
    """Return line items whose value differs between their earliest and latest loads."""
    values_per_load = (
        lines.filter("item_id IS NOT NULL AND value IS NOT NULL")
        .groupBy(*LINE_ITEM_KEY, "retrieved_at")
        .agg(F.max("value").alias("value"))
    )
    return (
        values_per_load.groupBy(*LINE_ITEM_KEY)
        .agg(
            count("*").alias("loads"),
            min_by("value", "retrieved_at").alias("earliest_value"),
            max_by("value", "retrieved_at").alias("latest_value"),
        )
        .filter("earliest_value != latest_value")
    )


def find_code_conflicts(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return core measures whose ``used_value`` comes from a line matched only by account code.

    ``used_item`` and ``used_statement`` identify that line. ``labelled_value`` comes from a line
    whose label matches the measure in any Unicode normalization form, or is null if there is none.
    Codes are not unique across statements: 60 is net income in one and opening cash in another.
    """
    label = col("label")

    def build_match_flags(measure: str) -> Column:
        rule = rules[measure]
        is_candidate = label.contains(rule.phrase) | col("item_id").isin(*rule.codes)
        matches_label = label.rlike(phrase_pattern(rule.phrase))
        return struct(
            lit(measure).alias("measure"),
            is_candidate.alias("competes"),
            matches_label.alias("labelled"),
        )

    match_flags = array(
        *(build_match_flags(measure) for measure in CORE_MEASURES if measure in rules)
    )
    return (
        lines.filter("value IS NOT NULL")
        .withColumn("label", lower("item"))
        .select(
            "*",
            inline(
                F.filter(match_flags, lambda flags: flags.competes | flags.labelled)
            ),
        )
        .groupBy(*REPORT_KEY, "measure")
        .agg(
            expr(
                "max(struct(value, item, statement_type)) FILTER (WHERE competes) AS used"
            ),
            expr("max(value) FILTER (WHERE labelled) AS labelled_value"),
            expr("max(value) FILTER (WHERE labelled AND competes) AS rightful"),
        )
        .filter("NOT used.value <=> rightful AND NOT used.value <=> labelled_value")
        .selectExpr(
            *REPORT_KEY,
            "measure",
            "used.value AS used_value",
            "labelled_value",
            "used.item AS used_item",
            "used.statement_type AS used_statement",
        )
    )


def find_unbalanced_reports(
    lines: DataFrame, rules: Rules, tolerance_pct: float = 1.0
) -> DataFrame:
    """Return balance sheets where assets differ from liabilities plus equity beyond the tolerance.

    All three totals come from the report's latest load and require a full label match, ignoring
    numbering and a parenthesized note. Balance sheets missing any of the totals are skipped.
    """
    label = lower(trimmed("item"))

    def extract_total(measure: str) -> Column:
        label_pattern = (
            rf"\A{_NUMBERING}{phrase_pattern(rules[measure].phrase)}{_NOTE}\z"
        )
        return F.max(when(col("label").rlike(label_pattern), col("value"))).alias(
            measure
        )

    load_key = ["retrieved_at", "source_name"]
    balance_sheets = lines.filter("statement_type = 'balance_sheet'").withColumn(
        "label", label
    )
    totals_per_load = balance_sheets.groupBy(*REPORT_KEY, *load_key).agg(
        *map(extract_total, _BALANCE_SHEET_TOTALS)
    )
    imbalance = expr("total_assets - (total_liabilities + total_equity)")
    return (
        latest_per_key(totals_per_load, REPORT_KEY, load_key, _BALANCE_SHEET_TOTALS)
        .filter(F.abs(imbalance) > F.abs("total_assets") * tolerance_pct / 100)
        .withColumn("gap_pct", rounded_ratio(imbalance, "total_assets", 100))
    )


def infer_reporting_units(reports: DataFrame) -> DataFrame:
    """Infer each company's reporting unit: ``dong``, ``billion`` or ``mixed``.

    Statements omit the unit, and amounts in different units cannot be ranked or summed. No listed
    company has both revenue and assets under a million dong, so such a report must be in billions.
    """
    magnitudes = reports.selectExpr(
        "ticker", "greatest(abs(net_revenue), abs(total_assets)) AS size"
    )
    unit = expr(
        """CASE reports_in_billions WHEN 0 THEN 'dong' WHEN reports THEN 'billion'
                     ELSE 'mixed' END"""
    )
    return (
        magnitudes.filter("size > 0")
        .groupBy("ticker")
        .agg(
            count("*").alias("reports"),
            count_if(col("size") <= MAX_VALUE_IN_BILLIONS).alias("reports_in_billions"),
        )
        .withColumn("unit", unit)
    )
