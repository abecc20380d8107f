import pytest

from marketlake.functions.periods import Period
from marketlake.lookups import display, line_items, queries
from marketlake.sources.delimited import write_csv
from marketlake.sources.raw import read_raw
from tests.support import rows_of, table, collect_sorted_values


def test_top_roe_ranks_any_measure_and_rejects_unknown_column(spark, small_market):
    top_df = queries.top_roe(spark, small_market.folder, column="total_assets", count=3)
    ranks, amounts = zip(*rows_of(top_df, "place", "total_assets"))
    assert ranks == (1, 2, 3) and list(amounts) == sorted(amounts, reverse=True)
    with pytest.raises(
        ValueError, match="unknown column 'roi'; choose from net_revenue"
    ):
        queries.top_roe(spark, small_market.folder, column="roi")


def test_ratio_history_ticker_filter_is_case_insensitive(spark, small_market):
    all_tickers_df = queries.company_ratio_history(spark, small_market.folder)
    ticker_df = queries.company_ratio_history(spark, small_market.folder, ticker="zQx")
    assert rows_of(ticker_df) == rows_of(all_tickers_df.filter("ticker = 'ZQX'")) != []


def test_lookup_parameters_are_treated_as_literals(spark, awkward):
    lines_df = read_raw(spark, awkward.folder, "statement_lines")
    assert not line_items.get_company_statement(
        lines_df, "o'k", Period(2026, 1)
    ).isEmpty()
    injection_df = line_items.get_company_statement(
        lines_df, "x' OR '1'='1", Period(2026, 1)
    )
    assert injection_df.isEmpty() and injection_df.columns == [
        "statement_type",
        "item",
        "value",
    ]
    assert collect_sorted_values(line_items.search_labels(lines_df, "%"), "item") == [
        " 1. 100% 'GIỮ_LẠI'"
    ]


def test_statement_lookup_returns_same_rows_for_csv_and_parquet(
    spark, small_market, tmp_path
):
    lines_df = read_raw(spark, small_market.folder, "statement_lines")
    write_csv(lines_df, str(tmp_path / "statement_lines.csv"))
    expected = rows_of(queries.statement_lookup(spark, small_market.folder))
    assert rows_of(queries.statement_lookup(spark, str(tmp_path))) == expected != []


def test_statement_amounts_are_formatted_in_requested_unit(spark):
    lines_df = table(spark, "statement_lines", {"statement_type": "CF", "value": 2.5e9})
    expected_by_unit = {"raw": "2.500.000.000", "million": "2.500", "billion": "2,50"}
    for unit, expected in expected_by_unit.items():
        assert collect_sorted_values(
            display.format_statement_sections(lines_df, unit), "amount_text"
        ) == [expected]
    with pytest.raises(ValueError, match="unknown unit"):
        display.format_statement_sections(lines_df, "dozen")


def test_years_and_ids_are_not_formatted_as_amounts(spark):
    wide_df = table(
        spark, "report_year int, row_id bigint, dividends_paid double", (2025, 7, 1.5e6)
    )
    assert rows_of(display.format_amounts(wide_df, "million")) == [(2025, 7, "1,50")]
