import logging
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from marketlake.plans.inputs import measure_rules
from marketlake.quality import accounts, columns, coverage, figures, queries, sql
from marketlake.sources.raw import raw_path
from tests.support import (
    assert_same_table,
    make_timestamp,
    rows_of,
    table,
    collect_sorted_values,
)


def test_progress_report_counts_max_periods_per_ticker(spark, delivery, caplog):
    with caplog.at_level(logging.INFO, "marketlake"):
        progress_df = queries.bronze_progress_report(spark, delivery.folder)
    assert_same_table(
        progress_df.drop("sample_periods"), delivery.sql(sql.SHEET_PERIOD_COUNTS_SQL)
    )
    for max_periods, sample_periods in rows_of(
        progress_df, "max_periods", "sample_periods"
    ):
        assert len(re.findall(r"y20\d\d", sample_periods)) == min(max_periods, 3)
    complete_flags = collect_sorted_values(progress_df, "complete")
    assert (
        f"{sum(complete_flags)} tickers reach 8 periods and {complete_flags.count(False)} do"
        in caplog.text
    )


def test_document_hashes_match_iff_contents_match(spark, delivery):
    actual = queries.document_content_hash(spark, delivery.folder).toArrow()
    expected = delivery.sql(sql.DOCUMENT_CONTENTS_SQL)
    assert_same_table(actual.drop("document_hash"), expected.drop("content_number"))
    pairs = {(a[3], b[3]) for a, b in zip(rows_of(actual), rows_of(expected))}
    hashes, content_ids = map(set, zip(*pairs))
    assert len(pairs) == len(hashes) == len(content_ids)
    assert all(re.fullmatch("[0-9a-f]{64}", digest) for digest in hashes)


def test_approx_coverage_is_within_tolerance_of_exact_counts(spark, delivery):
    exact_rows = rows_of(delivery.sql(sql.EXACT_TABLE_COVERAGE_SQL))
    approx_rows = rows_of(queries.approx_table_coverage(spark, delivery.folder))
    for actual, expected in zip(approx_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_uncovered_tickers_export_is_sorted_on_disk(spark, lake):
    companies_df = spark.range(500).selectExpr("md5(string(id)) AS ticker", "id")
    result = coverage.export_uncovered_tickers(
        companies_df, companies_df.filter("id < 100"), lake
    )
    tickers = pq.read_table(result.location)["ticker"].to_pylist()
    assert tickers == collect_sorted_values(companies_df.filter("id >= 100"), "ticker")


def test_missing_table_nulls_only_dependent_metrics(spark, tmp_path, caplog):
    audit_df = coverage.audit_coverage(
        spark,
        companies=lambda: table(spark, "ticker string", ("A",), ("B",)),
        financials=lambda: spark.read.parquet(str(tmp_path / "absent")),
        ratios=lambda: table(
            spark, "ticker string, roe_pct double", ("A", 1), ("C", 1), ("C",)
        ),
    )
    assert rows_of(audit_df) == [(2, None, None, 3, 2, None, 1, None, 1, 33.33, 100)]
    assert "financial failed" in caplog.text


def test_diagnose_reports_warnings_and_continues_after_unreadable_table(
    spark, tmp_path
):
    tables = {
        "ratios": table(
            spark, "roe double, roe_ttm double, market_cap double", (1, 1, 1), (1, 1)
        ),
        "empty": table(spark, "net_income double"),
    }
    report_path = tmp_path / "report.txt"
    diagnosis = columns.diagnose(
        spark, tables.__getitem__, ["gone", *tables], str(report_path)
    )

    assert collect_sorted_values(diagnosis.columns, "null_pct") == [None, 0, 0, 50]
    assert report_path.read_text().splitlines() == [
        "empty: 0 rows, 1 columns",
        "  net_income double: full",
        "ratios: 2 rows, 3 columns",
        "  roe double: full",
        "  roe_ttm double: full",
        "  market_cap double: 1 null (50.0%)",
        "  WARNING: several columns hold roe: roe, roe_ttm",
        "  WARNING: market_cap is null in 1 rows",
        "gone: unreadable (KeyError: 'gone')",
    ]


NFD_LABEL = unicodedata.normalize("NFD", " Tổng  tài sản (hợp nhất)\xa0")

# (label, code, expected account, expected decision), as an accountant would classify them.
# The misspellings are intentional, synthetic test data.
LABEL_CASES = [
    ("15. DOANH THU THUẦN", "net_sales", "net_revenue", "accepted"),
    (NFD_LABEL, None, "total_assets", "accepted"),
    ("IV. Hang ton kho", None, "inventory", "accepted"),
    ("1.2 Nợ ngắn hạn", "310", "current_liabilities", "accepted"),
    ("Tiền và tương đương tiền", "110", "cash_and_equivalents", "accepted"),
    ("Vốn chủ sở hũư", "400", "total_equity", "accepted"),
    ("Lợi nhuậnn gộp", "20", "gross_profit", "accepted"),
    ("Lợi nhuận sau thếu", None, "net_income", "review"),
    ("Dự phòng giảm giá hàng tồn kho", "149", "inventory", "review"),
    ("Lợi nhuận sau thuế chưa phân phối", "421", "retained_earnings", "review"),
    ("Tài sản dài hạn", "200", None, "unmapped"),
    ("Tiền đầu kỳ", "60", None, "unmapped"),
    ("", "10", None, "unmapped"),
]


def test_map_accounts_classifies_labels_as_accepted_review_or_unmapped(
    spark, small_market
):
    lines_df = table(
        spark,
        "item string, item_id string",
        *(case[:2] for case in LABEL_CASES),
        (None, "1"),
    )
    mapping_df = accounts.map_accounts(
        lines_df, measure_rules(spark, small_market.folder)
    )
    expected = sorted(
        (item, account, decision) for item, _, account, decision in LABEL_CASES
    )
    assert rows_of(mapping_df, "item", "account", "decision") == expected


def test_accepted_mappings_agree_with_held_out_english_labels(spark, market):
    mapping = queries.line_item_account_mapping(spark, market.folder).toArrow()
    label_counts = market.sql(
        "SELECT item, count(*) FROM statement_lines WHERE item NOTNULL GROUP BY 1"
    )
    assert rows_of(mapping, "item", "lines") == rows_of(label_counts)

    account_by_item = {
        item: account if decision == "accepted" else None
        for item, account, decision in rows_of(mapping, "item", "account", "decision")
    }
    label_variants = market.sql(
        """SELECT item_en, list(DISTINCT item) FROM statement_lines
                              WHERE item_en != '' AND item IS NOT NULL GROUP BY item_en"""
    )
    actual = {
        item_en: {account_by_item[item] for item in items}
        for item_en, items in rows_of(label_variants)
    }
    assert actual["Sales, net"] == {"net_revenue"}
    assert actual["Cash and near cash"] == {"cash_and_equivalents"}
    assert actual["Opening cash"] == actual["Return on funds"] == {None}
    assert all(len(mapped_accounts) == 1 for mapped_accounts in actual.values())


def make_statement_lines(spark, *rows):
    """Build one period's statement lines from (ticker, statement type, label, code, value, load day)."""
    fields = ("ticker", "statement_type", "item", "item_id", "value")
    defaults = {"period": "year", "report_period": "2025-Năm", "source_name": "feed"}
    records = (
        defaults | dict(zip(fields, row), retrieved_at=make_timestamp(row[-1]))
        for row in rows
    )
    return table(spark, "statement_lines", *records)


def balance_sheet(ticker, *values, day=1, spell=str):
    labels = ["8. Tổng tài sản", "NỢ  PHẢI TRẢ ", "Vốn chủ sở hữu (hợp nhất)"]
    return [
        (ticker, "balance_sheet", spell(label), None, value, day)
        for label, value in zip(labels, values)
    ]


def decomposed(label):
    return unicodedata.normalize("NFD", label)


def test_find_unbalanced_reports_has_no_false_positives(spark, small_market):
    lines_df = make_statement_lines(
        spark,
        *balance_sheet("NEG", 100, 130, -30),
        ("NEG", "ratio", "Sinh lời trên vốn chủ sở hữu (%)", "r1", -0.31, 1),
        ("NEG", "balance_sheet", "Tổng nợ phải trả và vốn chủ sở hữu", "440", 100, 1),
        *balance_sheet("NEW", 100, 90, 10),
        *balance_sheet("NEW", 90, 50, 40, day=2),
        *balance_sheet("TWO", 100, None, 10),
        ("TWO", "balance_sheet", "Nợ ngắn hạn", "310", 20, 1),
        *balance_sheet("TIE", 100, 50, 49),
        *balance_sheet("BAD", 100, 50, 40, spell=decomposed),
    )
    unbalanced_df = figures.find_unbalanced_reports(
        lines_df, measure_rules(spark, small_market.folder)
    )
    assert rows_of(unbalanced_df) == [("BAD", "year", "2025-Năm", 100, 50, 40, 10)]


def test_unbalanced_statements_match_reference_sql_on_large_sample(spark, large_market):
    expected = large_market.sql(sql.UNBALANCED_STATEMENTS_SQL)
    assert expected.num_rows > 0
    assert_same_table(
        queries.unbalanced_statements(spark, large_market.folder), expected
    )


def test_code_conflicts_are_reported_with_or_without_label_match(spark, small_market):
    income_label = "Lợi nhuận sau thuế"
    cash_line = ("cash_flow", "Tiền đầu kỳ", "60", 9, 1)
    lines_df = make_statement_lines(
        spark,
        *((ticker, *cash_line) for ticker in ("NFC", "NFD", "NIL", "WON", "TIE")),
        ("NFC", "income_statement", income_label, "60", 2, 1),
        ("NFD", "income_statement", decomposed(income_label), "profit", 3, 1),
        ("WON", "income_statement", decomposed(income_label), "60", 10, 1),
        ("TIE", "income_statement", income_label, None, 9, 1),
    )
    conflicts_df = figures.find_code_conflicts(
        lines_df, measure_rules(spark, small_market.folder)
    )
    assert rows_of(conflicts_df.drop("period", "report_period")) == [
        (ticker, "net_income", 9, labelled_value, "Tiền đầu kỳ", "cash_flow")
        for ticker, labelled_value in [("NFC", 2), ("NFD", 3), ("NIL", None)]
    ]


def test_null_blank_and_nan_company_names_are_flagged_incomplete(spark, tmp_path):
    company_names = {
        "AAA": None,
        "BBB": " \t",
        "CCC": " nan",
        "DDD": "DDD",
        "EEE": "Công ty",
    }
    defaults = {
        "exchange": "HOSE",
        "source_name": "feed",
        "retrieved_at": make_timestamp(1),
    }
    records = (
        defaults | {"ticker": ticker, "company_name": name}
        for ticker, name in company_names.items()
    )
    table(spark, "listing_records", *records).write.parquet(
        raw_path(tmp_path, "listing_records")
    )
    incomplete_df = queries.incomplete_companies(spark, str(tmp_path))
    assert rows_of(incomplete_df, "ticker", "missing_field") == [
        (3 * c, "company_name") for c in "ABC"
    ]
    summary_df = queries.universe_quality_summary(spark, str(tmp_path))
    assert ("missing_name", "ALL", 1) in rows_of(summary_df)
