import bisect
import math
import statistics
from datetime import timedelta

import pytest

from marketlake.analytics import (
    balance,
    credit,
    geography,
    prices,
    queries,
    ratios,
    sql,
    valuation,
)
from marketlake.analytics.valuation import DcfModel
from tests.support import (
    assert_same_table,
    make_timestamp,
    rows_of,
    table,
    collect_sorted_values,
)


def test_ratio_column_aliases_map_to_canonical_names(spark):
    raw_df = spark.sql(
        "SELECT 'A' AS ` Mã CK`, 0.1D AS ROE, 9D AS roe, 2D AS debtEquity"
    )
    assert ratios.to_canonical_series(raw_df).first().asDict() == {
        "ticker": "A",
        "report_period": "Q/Y",
        "roe_pct": 0.1,
        "roa_pct": None,
        "debt_to_equity": 2,
        "gross_margin_pct": None,
        "net_margin_pct": None,
    }
    with pytest.raises(ValueError, match=r"among \['name'\]"):
        ratios.to_canonical_series(spark.sql("SELECT 'A' AS name"))


def test_credit_ratings_at_threshold_boundaries(spark):
    cases = [
        (-1.0, 16.0, "AAA"),
        (0.9, 0.15, "A+"),
        (1.0, 0.2, "A+"),
        (1.9, 0.1, "BBB"),
        (2.0, 0.2, "BBB"),
        (3.5, 0.2, "CCC"),
    ]
    rated_df = credit.with_rating(
        table(spark, "debt_to_equity double, roe double", *cases)
    )
    assert rows_of(rated_df, "debt_to_equity", "roe", "rating") == cases


def test_daily_returns_forward_fill_missing_closes_across_multi_year_gaps(spark):
    closes = [None, 10.0, None, None, 12.0, 0.0, 5.0]
    bars = [
        {
            "row_id": n,
            "ticker": "A",
            "time": make_timestamp(1) + timedelta(days=400 * n),
            "close": close,
        }
        for n, close in enumerate(closes)
    ]
    returns_df = prices.compute_daily_returns(table(spark, "price_history", *bars))
    actual = [value for _, value in rows_of(returns_df, "time", "daily_return")]
    assert actual == [None, None, 0, 0, pytest.approx(0.2), -1, None]

    risk = prices.compute_annualized_risk(returns_df).first()
    volatility = statistics.stdev([0, 0, 0.2, -1]) * math.sqrt(252)
    assert risk[1:] == pytest.approx(
        (4, -50.4, volatility, (-50.4 - 0.045) / volatility)
    )


def test_dcf_value_is_null_for_unprofitable_companies(spark):
    dcf_df = valuation.with_dcf_value(
        table(spark, "net_income double", (100,), (0,), (-5,))
    )
    assert collect_sorted_values(dcf_df, "intrinsic_value") == [
        None,
        None,
        pytest.approx(1140.6834764),
    ]


@pytest.mark.parametrize(
    "unusual", [{"cost_of_capital": 0.07}, {"terminal_growth": 0.06}, {"years": 11}]
)
def test_dcf_model_rejects_out_of_range_assumptions(unusual):
    with pytest.raises(ValueError, match=next(iter(unusual))):
        DcfModel(**unusual)


def test_altman_z_score_matches_manual_calculation(spark):
    schema = ", ".join(
        f"{name} double" for name in (*valuation.DISTRESS_MEASURES, "market_cap")
    )
    reports_df = table(spark, schema, (150, 8, 100, 50, 40, 20, 10, 1e11), ())
    expected = 1.2 * 0.2 + 1.4 * 0.1 + 3.3 * 0.1 + 0.6 * 2 + 1.5
    actual = rows_of(valuation.with_altman_z_score(reports_df), "z_score", "zone")
    assert actual == [(0, "distress"), (pytest.approx(expected), "safe")]
    unscaled_df = valuation.with_altman_z_score(
        reports_df, market_cap_in_billions=False
    )
    assert collect_sorted_values(unscaled_df, "z_score")[1] == pytest.approx(
        0.6 * 1e11 / 50
    )


def test_missing_balance_sheet_is_imputed_only_when_enabled(spark):
    amount_columns = ("net_revenue", "total_assets", *balance.ASSET_TYPES)
    schema = "ticker string, report_period string, " + ", ".join(
        f"{name} double" for name in amount_columns
    )
    reports_df = table(spark, schema, ("REAL", "2025", 1, 10, 4), ("BARE", "2025", 200))
    assert collect_sorted_values(balance.get_asset_components(reports_df), "share") == [
        0.4,
        0.6,
    ]
    imputed_df = balance.get_asset_components(reports_df, impute=True)
    assert collect_sorted_values(imputed_df.filter("NOT is_imputed"), "share") == [
        0.4,
        0.6,
    ]
    imputed_amounts = collect_sorted_values(imputed_df.filter("is_imputed"), "amount")
    assert imputed_amounts == pytest.approx([16, 20, 30, 40, 44, 50])


def test_companies_are_geocoded_by_keyword_lookup_order(spark, delivery):
    markers_df = queries.company_geocode(spark, delivery.folder)
    assert_same_table(
        markers_df.drop("map_lat", "map_lon"), delivery.sql(sql.COMPANY_PLACES_SQL)
    )
    for marker in markers_df.collect():
        offset = max(abs(marker.map_lat - marker.lat), abs(marker.map_lon - marker.lon))
        assert 0 < offset <= 0.03 if marker.zoom == 14 else offset == 0


def test_marker_jitter_is_uniform_independent_and_deterministic(spark):
    schema = "ticker string, region string, lat double, lon double, zoom int"
    colocated_df = table(spark, schema, *((str(n), "X", 0, 0, 14) for n in range(6000)))
    markers = rows_of(geography.build_map_markers(colocated_df))
    assert rows_of(geography.build_map_markers(colocated_df.repartition(3))) == markers
    *_, lats, lons = zip(*markers)
    sextiles = statistics.quantiles(lats, n=6)
    assert sextiles == pytest.approx([-0.02, -0.01, 0, 0.01, 0.02], abs=0.002)
    assert abs(statistics.correlation(lats, lons)) < 0.05


def test_approx_sector_quartiles_are_within_rank_tolerance(spark, delivery):
    values_by_group = {
        row[:2]: row[2] for row in rows_of(delivery.sql(sql.SECTOR_RATIO_VALUES_SQL))
    }
    actual = rows_of(queries.approx_sector_ratio_quantiles(spark, delivery.folder))
    assert [row[:3] for row in actual] == [
        (*key, len(sorted_values)) for key, sorted_values in values_by_group.items()
    ]
    for sector, metric, n, *quartiles in actual:
        sorted_values = values_by_group[sector, metric]
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles):
            ranks = range(
                bisect.bisect_left(sorted_values, value) + 1,
                bisect.bisect(sorted_values, value) + 1,
            )
            assert any(abs(rank - fraction * n) <= 0.001 * n + 1 for rank in ranks)


def test_altman_z_score_lists_missing_inputs(spark):
    columns = [*valuation.DISTRESS_MEASURES, "market_cap"]
    complete_row = [0.0] * len(columns)
    incomplete_row = [None, *[1.0] * (len(columns) - 2), None]
    reports_df = table(
        spark,
        ", ".join(f"{name} double" for name in columns),
        complete_row,
        incomplete_row,
    )
    scored_df = valuation.with_altman_z_score(reports_df)
    assert collect_sorted_values(scored_df, "inputs_missing") == [
        "",
        "net_revenue,market_cap",
    ]


def test_merge_spellings_groups_place_name_variants_into_one_region(spark, market):
    unmerged_df = queries.region_sector_counts(spark, market.folder)
    merged_df = queries.region_sector_counts(spark, market.folder, merge_spellings=True)
    labels = market.sql(
        "SELECT arg_min(region, ord) FROM place_keywords GROUP BY lat, lon"
    )
    canonical_regions = {*labels[0].to_pylist(), geography.UNKNOWN_REGION}
    assert set(collect_sorted_values(merged_df, "region")) <= canonical_regions
    assert not set(collect_sorted_values(unmerged_df, "region")) <= canonical_regions
    assert sum(collect_sorted_values(merged_df, "companies")) == sum(
        collect_sorted_values(unmerged_df, "companies")
    )
