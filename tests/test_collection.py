from datetime import date

import pytest
from marketlake.plans import collection
from marketlake.plans.collection import (
    collect_corporate,
    collect_statements,
    read_manifest,
)
from marketlake.quality.lineage import reconcile_manifest
from marketlake.sources.raw import CORPORATE_TABLES, SCHEMAS, read_raw
from tests.support import (
    make_timestamp,
    rows_of,
    settings,
    table,
    collect_sorted_values,
)

TODAY = date(2026, 8, 31)


def sheets(spark, *rows, cell="double"):
    """Create an annual balance sheet DataFrame from (ticker, backend, fetch day, 2025 value)."""
    full_rows = [
        (
            row_id,
            ticker,
            "balance_sheet",
            "year",
            backend,
            make_timestamp(day),
            "Total",
            "270",
            None,
            1.0,
            value,
        )
        for row_id, (ticker, backend, day, value) in enumerate(rows)
    ]
    return table(
        spark, f"{SCHEMAS['statement_sheets']}, y2011 double, y2025 {cell}", *full_rows
    )


def collect(responses_df, tickers, lake, **options):
    filters = {"statement_types": ["balance_sheet"], "periods": ["year"]}
    return collect_statements(responses_df, tickers, lake, TODAY, **filters, **options)


def bronze(spark, lake):
    return spark.read.parquet(
        lake.bronze(collection.BRONZE_STATEMENTS), mergeSchema=True
    )


def test_ingests_responses_with_provenance_and_logs_every_attempt(spark, lake):
    same_day_rows = [("AAA", "KBS", 1, 1.0), ("AAA", "VCI", 1, 2.0)]
    fallback_rows = [("BBB", "KBS", 1, 3.0), ("BBB", "VCI", 2, 4.0)]
    responses_df = sheets(spark, *same_day_rows, *fallback_rows, ("NOT", "KBS", 1, 5.0))

    report = collect(
        responses_df.union(responses_df),
        [" aaa", "BBB", "CCC", ""],
        lake,
        source_url="feed",
    )

    assert report.counts == {"ok": 2, "empty": 1, "error": 0, "skipped": 0}
    assert "y2011" not in bronze(spark, lake).columns
    assert rows_of(
        bronze(spark, lake), "y2025", "source_name", "source_url", "document_id"
    ) == [
        (1.0, "statements_kbs", "feed", "AAA_balance_sheet_year_20260601000000"),
        (4.0, "statements_vci", "feed", "BBB_balance_sheet_year_20260602000000"),
    ]
    first_entry, second_entry, empty_entry = (
        read_manifest(spark, lake).orderBy("ticker").collect()
    )
    assert first_entry.bronze_path.endswith(
        "statements/statement_type=balance_sheet/period=year"
    )
    assert (
        len(first_entry.document_hash) == 64
        and first_entry.document_hash != second_entry.document_hash
    )
    assert (empty_entry.status, empty_entry.row_count, empty_entry.bronze_path) == (
        "empty",
        0,
        None,
    )


def test_primary_provider_and_lookback_are_configurable(spark, lake):
    responses_df = sheets(spark, ("AAA", "KBS", 1, 1.0), ("AAA", "VCI", 1, 2.0))
    collect(responses_df, ["AAA"], lake, first_provider="VCI", years=20)
    assert rows_of(bronze(spark, lake), "y2011", "y2025") == [(1.0, 2.0)]
    with pytest.raises(ValueError, match="unknown provider"):
        collect(responses_df, ["AAA"], lake, first_provider="other")


def test_unchanged_document_keeps_all_rows_when_one_of_its_files_is_rewritten(
    spark, lake
):
    unchanged_rows = [("BBB", "KBS", 1, value) for value in (3.0, 4.0, 5.0)]
    responses_df = sheets(
        spark, ("AAA", "KBS", 1, 1.0), ("AAA", "VCI", 1, 2.0), *unchanged_rows
    )
    two_rows_per_file = {
        "spark.sql.files.maxRecordsPerFile": 2,
        "spark.sql.files.maxPartitionNum": 1,
    }
    with settings(spark, two_rows_per_file):
        collect(responses_df, ["AAA", "BBB"], lake)
    assert len(bronze(spark, lake).inputFiles()) == 2
    collect(responses_df, ["AAA", "BBB"], lake, first_provider="VCI", resume=False)
    assert collect_sorted_values(bronze(spark, lake), "y2025") == [2, 3, 4, 5]


def test_invalid_response_falls_back_to_other_provider(spark, lake):
    responses_df = sheets(
        spark, ("AAA", "KBS", 1, float("inf")), ("AAA", "VCI", 1, 2.0)
    )
    assert rows_of(
        collect(responses_df, ["AAA"], lake).outcomes, "status", "backend"
    ) == [("ok", "VCI")]
    assert collect_sorted_values(bronze(spark, lake), "y2025") == [2.0]


@pytest.mark.parametrize(
    ("cell", "good", "bad"),
    [("double", float("nan"), float("inf")), ("string", "1.5", "error 500")],
)
def test_failed_document_is_logged_and_retried_on_next_run(
    spark, lake, cell, good, bad
):
    rows = [("AAA", "KBS", 1, good), ("BBB", "KBS", 1, good), ("BBB", "KBS", 1, bad)]
    report = collect(sheets(spark, *rows, cell=cell), ["AAA", "BBB"], lake)
    assert rows_of(report.outcomes, "status", "row_count") == [("error", 0), ("ok", 1)]
    assert collect_sorted_values(bronze(spark, lake), "ticker") == ["AAA"]

    report = collect(
        sheets(spark, *rows, ("BBB", "KBS", 2, good), cell=cell), ["AAA", "BBB"], lake
    )
    assert rows_of(report.outcomes, "ticker", "status") == [
        ("AAA", "skipped"),
        ("BBB", "ok"),
    ]


def test_restart_after_crash_writes_no_duplicate_rows(spark, lake, monkeypatch):
    responses_df = sheets(spark, ("AAA", "KBS", 1, 1.0), ("AAA", "KBS", 1, 2.0))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(collection, "append_table", lambda *_: 1 / 0)
        collect(responses_df, ["AAA"], lake)
    assert (bronze(spark, lake).count(), read_manifest(spark, lake).count()) == (2, 0)

    assert collect(responses_df, ["AAA"], lake).counts["ok"] == 1
    assert collect(responses_df, ["AAA"], lake).counts["skipped"] == 1
    assert collect(responses_df, ["AAA"], lake, resume=False).counts["ok"] == 1
    assert bronze(spark, lake).count() == 2
    manifest_df = read_manifest(spark, lake)
    assert collect_sorted_values(manifest_df, "row_count") == [2, 2]
    assert len(set(collect_sorted_values(manifest_df, "row_id"))) == 2


def test_unreadable_dataset_does_not_block_other_datasets(spark, lake, small_market):
    def read_dataset(dataset):
        if dataset == "officers":
            raise OSError("provider is down")
        return read_raw(spark, small_market.folder, CORPORATE_TABLES[dataset])

    universe_df = read_raw(spark, small_market.folder, "listing_records")
    collect_corporate(spark, read_dataset, universe_df, lake, TODAY, price_years=1)

    manifest_df = read_manifest(spark, lake)
    failures_df = (
        manifest_df.filter("status = 'error'")
        .select("dataset", "period", "error")
        .distinct()
    )
    assert rows_of(failures_df) == [("officers", None, "OSError: provider is down")]
    bronze_tables = {
        dataset: spark.read.parquet(lake.bronze(collection.BRONZE_CORPORATE, dataset))
        for dataset in CORPORATE_TABLES.keys() - {"officers"}
    }
    assert set(
        collect_sorted_values(reconcile_manifest(manifest_df, bronze_tables), "verdict")
    ) == {"match"}
    assert collect_sorted_values(bronze_tables["price_history"], "time")[
        0
    ].date() >= date(2025, 8, 31)
