"""Tests for the silver and gold layer jobs."""

import ast
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from marketlake.plans import gold, overviews, queries, refresh, silver, statements
from marketlake.plans.inputs import read_lines_and_rules, measure_rules
from marketlake.plans.measures import (
    MeasureRule,
    compute_financial_ratios,
    latest_report_per_ticker,
)
from marketlake.sources.raw import corporate_paths, read_raw_inferred_schema
from tests.support import (
    write_corrupt_parquet,
    rows_of,
    rows_read,
    table,
    collect_sorted_values,
)

TODAY = date(2026, 8, 31)
RULES = {
    "net_revenue": MeasureRule("doanh thu thuần", ["10"]),
    "net_income": MeasureRule("lợi nhuận sau thuế", ["60"]),
}


def lines(spark, *rows):
    """Build annual 2025 statement lines from (ticker, statement_type, item_id, value) tuples."""
    fields = ("ticker", "statement_type", "item_id", "value")
    defaults = {"period": "year", "report_period": "2025-Năm"}
    return table(
        spark, "statement_lines", *(defaults | dict(zip(fields, row)) for row in rows)
    )


def test_financials_master_cleans_rows_and_skips_unreadable_files(spark, lake):
    old_df = table(
        spark, "ticker string, item string, y2024 double", ("AAA", None, float("nan"))
    )
    new_df = table(
        spark,
        "ticker string, y2025 double",
        ("BBB", 1.0),
        ("BBB", 1.0),
        ("CBBB2601", 1.0),
    )
    old_df.write.parquet(lake.bronze("year"))
    new_df.write.parquet(lake.bronze("quarter", "later"))
    # Synthetic files, deliberately corrupted for this test.
    Path(lake.bronze("year", "broken.parquet")).write_text("no footer")
    write_corrupt_parquet(
        new_df.toArrow(), Path(lake.bronze("quarter", "damaged.parquet"))
    )
    bronze_paths = [lake.bronze("year"), lake.bronze("quarter")]

    report = silver.build_financials_master(spark, bronze_paths, lake)

    assert rows_of(report.master()) == [("AAA", None, 0, 0), ("BBB", None, 0, 1)]
    assert (report.rows_read, report.rows_written, len(report.unreadable)) == (4, 2, 2)


def test_master_is_not_written_when_input_is_missing(spark, lake, caplog):
    report = silver.build_corporate_master(
        spark, {"overview": lake.bronze("absent")}, lake
    )
    assert (report.rows, report.rows_written) == (None, 0)
    assert not Path(lake.root).exists()
    assert "no bronze rows" in caplog.text


@pytest.mark.parametrize(
    "build", [silver.build_corporate_master, silver.build_financials_master]
)
def test_bronze_row_count_needs_no_extra_scan(spark, lake, build):
    bronze_path = lake.bronze("rows")
    spark.range(5_000).selectExpr("id AS row_id", "'AAA' AS ticker").write.parquet(
        bronze_path
    )
    bronze_paths = (
        {"overview": bronze_path}
        if build is silver.build_corporate_master
        else [bronze_path]
    )
    assert (
        5_000
        <= rows_read(spark, lambda: build(spark, bronze_paths, lake))
        < 2.1 * 5_000
    )


def test_rows_read_includes_rows_dropped_by_silver(spark, lake):
    schema = "row_id bigint, ticker string"
    edge_case_rows = [
        (1, "AAA"),
        (2, None),
        (3, "CAAA2601"),
        (None, "BBB"),
        (None, "BBB"),
    ]
    datasets = {
        "odd": table(
            spark, schema, *((row_id, "AAA") for row_id in range(40)), *edge_case_rows
        ),
        "warrants": table(spark, schema, (1, "CAAA2601"), (1, "CAAA2601")),
        "unnumbered": table(spark, "ticker string", ("AAA",), ("AAA",), (None,)),
        "empty": table(spark, schema),
    }
    for name, df in datasets.items():
        df.write.parquet(lake.bronze(name))

    report = silver.build_corporate_master(spark, {"empty": lake.bronze("empty")}, lake)
    assert report.master().isEmpty() and not Path(lake.root, "silver").exists()

    bronze_paths = {name: lake.bronze(name) for name in datasets}
    report = silver.build_corporate_master(spark, bronze_paths, lake)
    assert (report.rows_read, report.rows_written, report.master().count()) == (
        50,
        42,
        42,
    )


def test_gold_tables_keep_only_master_columns_populated_for_their_dataset(
    spark, lake, small_market
):
    spark.range(1).write.parquet(
        lake.silver(silver.CORPORATE_MASTER) + "/dataset=stale"
    )
    report = silver.build_corporate_master(
        spark, corporate_paths(small_market.folder), lake
    )
    master_df = spark.read.parquet(lake.silver(silver.CORPORATE_MASTER))
    assert (master_df.dtypes, master_df.count()) == (
        report.master().dtypes,
        report.rows_written,
    )
    source_overviews = small_market.sql(
        "FROM company_overviews WHERE length(ticker) < 4"
    )
    assert set(rows_of(master_df, "prev_insight_vci")) == set(
        rows_of(source_overviews, "prev_insight_vci")
    )
    assert dict(master_df.dtypes)["retrieved_at"] == "string"

    tables = gold.build_dimensions(master_df, lake) | gold.build_facts(master_df, lake)

    for name, source, null_columns in [
        ("dim_shareholders", "company_shareholders", set()),
        ("fact_ratio_summary", "ratio_summaries", {"equity"}),
    ]:
        expected = small_market.sql(
            f"SELECT DISTINCT * FROM {source} WHERE length(ticker) < 4"
        )
        populated_columns = [
            c
            for c in expected.column_names
            if expected[c].null_count < expected.num_rows
        ]
        assert set(tables[name].rows.columns) == set(
            populated_columns
        ) and null_columns.isdisjoint(populated_columns)
        assert rows_of(tables[name].rows, *populated_columns) == rows_of(
            expected, *populated_columns
        )
        assert tables[name].written == expected.num_rows


def test_gold_scans_master_once_when_populated_columns_are_precomputed(spark, lake):
    base_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS row_id", "'AAA' AS ticker"
    )
    base_df.withColumn("close", lit(1.0)).write.parquet(lake.bronze("price_history"))
    base_df.limit(1).withColumn("roe", lit(0.1)).write.parquet(
        lake.bronze("ratio_summary")
    )
    bronze_paths = {
        name: lake.bronze(name) for name in ("price_history", "ratio_summary")
    }
    report = silver.build_corporate_master(spark, bronze_paths, lake)

    scanned_row_count = rows_read(
        spark, lambda: gold.build_facts(report.master(), lake, filled=report.filled)
    )

    assert 50_000 <= scanned_row_count < 1.2 * 50_000


def test_precomputed_and_detected_populated_columns_produce_same_gold_rows(spark, lake):
    datasets = {
        # `close` has only NaN, `high` is set only for a warrant, and both strings fail to cast.
        "price_history": table(
            spark,
            "ticker string, close double, high double, Volume string, retrieved_at string",
            ("AAA", float("nan"), None, "many", "yesterday"),
            ("CAAA2601", None, 1.0, None, None),
        ),
        "ratio_summary": table(
            spark,
            "ticker string, CLOSE double, `p.e` double, retrieved_at string",
            *[("AAA", None, None, None)] * 2,
            ("BBB", 1.0, 2.0, "2026-06-01"),
        ),
        "officers": table(spark, "ticker string, name string", (None, "a")),
    }
    for name, df in datasets.items():
        df.write.parquet(lake.bronze(name))
    bronze_paths = {name: lake.bronze(name) for name in [*datasets, "shareholders"]}
    report = silver.build_corporate_master(spark, bronze_paths, lake)

    def build_and_collect(populated_columns):
        facts = gold.build_facts(report.master(), lake, filled=populated_columns)
        dfs = [fact_table.rows for fact_table in facts.values()]
        for empty_dataset in ("officers", "shareholders"):
            dfs.append(
                gold.own_columns(
                    report.master(), empty_dataset, filled=populated_columns
                )
            )
        return [(df.dtypes, rows_of(df)) for df in dfs]

    expected = build_and_collect(None)
    assert build_and_collect(report.filled) == expected
    assert [len(dtypes) for dtypes, _ in expected] == [2, 5, 8, 8]


def test_new_period_columns_are_unpivoted_to_line_items_automatically(spark):
    schema = (
        "ticker string, y2016 double, y2031_q2 string, `2020-Năm` int, y2021 double"
    )
    sheets_df = table(spark, schema, ("AAA", 1.0, "2.5", 0, float("nan")))
    assert rows_of(silver.line_items(sheets_df, TODAY)) == [
        ("AAA", "2020-Năm", 2020, None, 0.0),
        ("AAA", "2031-Q2", 2031, 2, 2.5),
    ]
    assert silver.line_items(sheets_df.select("ticker"), TODAY).isEmpty()


def test_build_all_layers_is_idempotent(spark, lake, small_market, monkeypatch):
    sheets_df = read_raw_inferred_schema(spark, small_market.folder, "statement_sheets")
    rules = measure_rules(spark, small_market.folder)

    def run_job():
        layers = statements.build_all_layers(sheets_df, rules, lake, TODAY)
        return [(layer.written, rows_of(layer.rows)) for layer in vars(layers).values()]

    first_result = run_job()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(silver, "build_line_items", lambda *_: 1 / 0)
        run_job()
    assert run_job() == first_result
    assert all(written_count == len(rows) > 0 for written_count, rows in first_result)


def test_ratio_tables_are_exported_and_reported(spark, lake, small_market):
    report = gold.build_ratios(
        *read_lines_and_rules(spark, small_market.folder), lake, nulls="zero"
    )
    export_df = spark.read.parquet(lake.export("gold_financial_ratios"))
    assert rows_of(export_df) == rows_of(report.table.rows)
    assert report.tickers == len(set(collect_sorted_values(export_df, "ticker")))


def test_item_codes_collide_across_statements_unless_filtered_by_type(spark):
    income_rows = [("A", "income", "10", 8.0), ("A", "income", "60", 1.0)]
    lines_df = lines(spark, *income_rows, ("A", "cash", "60", 4.0))
    assert collect_sorted_values(
        compute_financial_ratios(lines_df, RULES), "net_margin_pct"
    ) == [50]
    income_ratios_df = compute_financial_ratios(
        lines_df, RULES, statement_types=["income"]
    )
    assert collect_sorted_values(income_ratios_df, "net_margin_pct") == [12.5]
    with pytest.raises(ValueError, match="unknown null policy"):
        compute_financial_ratios(lines_df, RULES, nulls="drop")


def test_latest_report_prefers_dated_periods_and_ignores_label_case(spark):
    rows = [
        ("A", "2026-q1"),
        ("A", "2026-Q2"),
        ("A", "2026-Năm"),
        ("A", "Kỳ trước"),
        ("B", "Kỳ"),
    ]
    reports_df = table(
        spark, "ticker string, report_period string, period string", *rows
    )
    assert rows_of(latest_report_per_ticker(reports_df, [])) == [
        ("A", "2026-Q2"),
        ("B", "Kỳ"),
    ]


def test_refresh_upserts_only_changes_and_retains_partial_reports(spark, lake):
    initial_df = lines(
        spark, ("A", "s", "10", 5.0), ("B", "s", "10", 5.0), ("C", "s", "60", 1.0)
    )
    updates_df = lines(
        spark, ("A", "s", "10", 4.0), ("B", "s", "10", 6.0), ("C", "s", "10", 2.0)
    )
    refresh.refresh_measures(initial_df, RULES, lake)
    before_df = refresh.read_stored_reports(spark, lake)

    assert refresh.refresh_measures(updates_df, RULES, lake) == 2
    assert refresh.refresh_measures(updates_df, RULES, lake) == 0

    after_df = refresh.with_change_type(
        refresh.read_stored_reports(spark, lake), before_df
    )
    assert rows_of(after_df, "ticker", "net_revenue", "net_income", "change") == [
        ("A", 5, None, "unchanged"),
        ("B", 6, None, "updated"),
        ("C", 2, 1, "inserted"),
    ]


def test_company_dimension_prefers_registry_name_and_tolerates_missing_columns(spark):
    schema = "row_id int, ticker string, organ_name_kbs string, organ_name_vci string"
    sparse_rows = [(1, "A", "Registry", "Market"), (2, "B", None, "Market"), (3, "C")]
    dimension_df = overviews.build_company_dimension(table(spark, schema, *sparse_rows))
    assert rows_of(
        dimension_df, "ticker", "company_name", "market_cap", "phone", "retrieved_at"
    ) == [
        ("A", "Registry", 0, None, None),
        ("B", "Market", 0, None, None),
        ("C", "C", 0, None, None),
    ]


def test_analyst_view_parsing_matches_literal_eval_on_delivered_data(spark, delivery):
    def parse_reference_fields(text):
        try:
            view = ast.literal_eval(text)
        except (SyntaxError, ValueError):
            return (False, None, None, None, None)
        field_types = {
            "targetPrice": (int, float),
            "rating": (str,),
            "upgraded": (bool,),
            "note": (str,),
        }
        return (
            True,
            *(
                view[k] if type(view.get(k)) in field_types[k] else None
                for k in field_types
            ),
        )

    views = delivery.sql(
        """SELECT DISTINCT row_id, ticker, prev_insight_vci FROM company_overviews
                            WHERE prev_insight_vci LIKE '{%'"""
    )
    expected = [
        (row_id, ticker, *parse_reference_fields(text))
        for row_id, ticker, text in rows_of(views)
    ]
    assert rows_of(queries.analyst_insight_parse(spark, delivery.folder)) == expected
