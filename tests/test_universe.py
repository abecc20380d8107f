import hashlib
from datetime import date

import pytest

from marketlake.plans import identity, listings, universe
from marketlake.plans.audit import RUN_AUDIT
from marketlake.quality.universe import audit_master
from tests.support import make_timestamp, rows_of, table, collect_sorted_values


def make_listing_records(spark, *overrides):
    """Build one listing record per override dict, in arrival order, defaulting to ABC on HOSE on 1 June."""
    defaults = {
        "ticker": "ABC",
        "exchange": "HOSE",
        "source_name": "feed",
        "retrieved_at": make_timestamp(1),
    }
    rows = [
        {"row_id": row_id, **defaults, **override}
        for row_id, override in enumerate(overrides)
    ]
    return table(spark, "listing_records", *rows)


def kept(spark, *overrides):
    return listings.deduplicate_per_run(
        listings.get_accepted_records(make_listing_records(spark, *overrides))
    )


def id_of(basis):
    return "CID_" + hashlib.sha256(basis.encode()).hexdigest()[:16]


def test_company_id_uses_isin_and_falls_back_to_ticker_and_exchange(spark):
    overrides = [{"isin": " vn1"}, {"isin": "VN1", "ticker": "NEW"}, {"isin": "\t"}]
    overrides += [{"ticker": "abc "}, {"exchange": "UPCoM (HNX)"}]
    accepted_df = listings.get_accepted_records(make_listing_records(spark, *overrides))
    natural_keys = ["VN1", "VN1", "ABC::HOSE", "ABC::HOSE", "ABC::HNX"]
    assert rows_of(accepted_df, "row_id", "company_id") == list(
        enumerate(map(id_of, natural_keys))
    )


def test_missing_exchange_column_raises_error_listing_available_columns(spark):
    with pytest.raises(ValueError, match=r"exchange.*\['Symbol', 'floor'\]"):
        listings.standardize_records(table(spark, "Symbol string, floor string"))


def test_failed_sources_are_reported_without_blocking_other_sources(spark, lake):
    sources = {
        "standard": lambda: make_listing_records(
            spark, {}, {"ticker": "OTC", "exchange": "OTC"}
        ),
        "aliased": lambda: table(
            spark, "Symbol string, Board string", ("xyz", "Sàn hnx")
        ),
        "fails at once": lambda: 1 / 0,
        "fails when read": lambda: spark.range(9).selectExpr(
            "1 / id AS ticker", "'HNX' exchange"
        ),
    }
    report = universe.build_universe(spark, sources, lake)

    assert rows_of(report.master, "company_name", "exchange", "source_name") == [
        ("ABC", "HOSE", "feed"),
        ("XYZ", "HNX", "aliased"),
    ]
    assert set(report.failed_sources) == {"fails at once", "fails when read"}
    audit_rows = rows_of(report.audit, "records_in", "records_out", "status", "errors")
    assert audit_rows == [(1, 1, "success", 2), (2, 1, "success", 2)]
    rejected_df = spark.read.parquet(lake.control("rejected_listings"))
    assert rows_of(rejected_df, "ticker", "reason") == [("OTC", "unknown_exchange")]


def test_run_without_valid_records_fails_and_is_audited(spark, lake):
    with pytest.raises(universe.NoRecordsError):
        universe.build_universe(
            spark,
            {"feed": lambda: make_listing_records(spark, {})},
            lake,
            exchange="HNX",
        )
    with pytest.raises(universe.NoRecordsError):
        universe.build_universe(spark, {"feed": lambda: 1 / 0}, lake)
    audit_df = spark.read.parquet(lake.control(RUN_AUDIT))
    assert collect_sorted_values(audit_df, "status") == ["failed", "failed"]
    assert not universe.MASTER_LAYOUT.open(spark, lake).exists()


def test_build_universe_upserts_by_company_id_and_is_idempotent(spark, lake):
    first_df = make_listing_records(spark, {"isin": "VN1"}, {"ticker": "OLD"})
    second_df = make_listing_records(
        spark, {"isin": "VN1", "ticker": "NEW", "retrieved_at": make_timestamp(2)}
    )
    for df in (first_df, second_df, second_df):
        report = universe.build_universe(spark, {"feed": lambda df=df: df}, lake)

    assert collect_sorted_values(report.master, "ticker") == ["NEW", "OLD"]
    assert collect_sorted_values(
        universe.HISTORY_LAYOUT.open(spark, lake).read(), "ticker"
    ) == ["ABC", "NEW", "OLD"]
    assert report.quality_before["total_companies", "ALL"] == 1
    assert report.quality_after["total_companies", "ALL"] == 2
    export_df = spark.read.parquet(lake.export(universe.MASTER_LAYOUT.name))
    assert [
        run_date.day for run_date in collect_sorted_values(export_df, "run_date")
    ] == [1, 1, 2]
    assert export_df.filter("created_at IS NULL OR updated_at IS NULL").isEmpty()


def test_upsert_history_returns_row_counts_per_run(spark, lake):
    assert universe.upsert_history(kept(spark), lake) == {}
    assert universe.HISTORY_LAYOUT.open(spark, lake).read().isEmpty()
    with_listing_date = {"ticker": "XYZ", "listing_date": date(2015, 6, 1)}
    upsert_counts = universe.upsert_history(
        kept(spark, {}, with_listing_date, {"retrieved_at": make_timestamp(2)}), lake
    )
    assert upsert_counts == {date(2026, 6, 1): 2, date(2026, 6, 2): 1}
    valid_from_dates = collect_sorted_values(
        universe.HISTORY_LAYOUT.open(spark, lake).read(), "valid_from"
    )
    assert valid_from_dates == [date(2015, 6, 1), date(2026, 6, 1), date(2026, 6, 2)]


def test_every_record_is_either_accepted_or_rejected(spark, lake):
    invalid_overrides = [
        {"source_name": "", "ticker": None},
        {"ticker": "\xa0"},
        {"exchange": " "},
    ]
    input_df = make_listing_records(spark, {}, *invalid_overrides)
    accepted, rejected = universe.validate_listings(input_df.union(input_df), lake)
    assert collect_sorted_values(accepted.rows, "row_id") == [0]
    expected_reasons = [
        (1, "missing_source"),
        (2, "missing_ticker"),
        (3, "missing_exchange"),
    ]
    assert rows_of(rejected.rows, "row_id", "reason") == expected_reasons


def test_audit_master_warns_on_duplicate_listings_and_writes_incomplete_rows(
    spark, lake, caplog
):
    with_new_isin = {
        "isin": "VN2",
        "company_name": "Named",
        "retrieved_at": make_timestamp(2),
    }
    audit_master(
        listings.build_current_master(kept(spark, {"isin": "VN1"}, with_new_isin)), lake
    )
    assert "1 listings of the stored master are active under several ids" in caplog.text
    incomplete_df = spark.read.parquet(lake.control("incomplete_companies"))
    assert collect_sorted_values(incomplete_df, "company_id") == [id_of("VN1")]


def test_listing_timeline_sets_valid_to_on_superseded_entries(spark):
    exchange_change = {
        "isin": "VN1",
        "exchange": "HNX",
        "retrieved_at": make_timestamp(2),
    }
    ticker_change = {
        **exchange_change,
        "ticker": "NEW",
        "retrieved_at": make_timestamp(3),
    }
    history_df = listings.build_history_rows(
        kept(spark, {"isin": "VN1"}, exchange_change, ticker_change, {"ticker": "XYZ"})
    )
    assert rows_of(
        identity.build_listing_timeline(history_df, id_of("VN1")),
        "seq",
        "valid_to",
        "ended_by",
    ) == [
        (1, date(2026, 6, 2), "exchange_changed"),
        (2, date(2026, 6, 3), "ticker_changed"),
        (3, None, None),
    ]


def test_long_chain_of_identifier_changes_resolves_to_earliest_id(spark):
    linked_records = [
        {"ticker": f"T{n // 2}", "isin": f"VN{(n + 1) // 2}"}
        for n in reversed(range(40))
    ]
    accepted_df = listings.get_accepted_records(
        make_listing_records(spark, *linked_records, {"ticker": "OWN"})
    )
    resolved_df = (
        identity.resolve_company_ids(accepted_df)
        .select("resolved_id", "listings")
        .distinct()
    )
    assert dict(rows_of(resolved_df)) == {id_of("VN20"): 20, id_of("OWN::HOSE"): 1}
