"""End-to-end tests for refreshing all lake layers and querying from the gold layer only."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlake import commands
from marketlake.analytics.scorecard import SCORECARD_TABLE, ranking
from marketlake.analytics.sql import LAKE_REFRESH_SQL
from marketlake.cli import main
from marketlake.lookups import records
from marketlake.operators.groups import with_rank
from marketlake.plans import archive, gold, layers
from marketlake.plans.audit import RUN_AUDIT
from marketlake.sources.lake import Lake
from marketlake.sources.raw import DELIVERY_DATE
from tests.support import (
    assert_same_table,
    write_corrupt_parquet,
    make_timestamp,
    rows_of,
    table,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def refreshed(spark, small_market, tmp_path_factory):
    """Return a lake whose first refresh failed before gold and whose second succeeded."""
    lake = Lake(str(tmp_path_factory.mktemp("refreshed")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers, "build_gold", lambda *_: 1 / 0)
        commands.refresh_lake(spark, small_market.folder, lake, as_of=DELIVERY_DATE)
    commands.refresh_lake(spark, small_market.folder, lake, as_of=DELIVERY_DATE)
    return lake


def test_ranking_requires_only_gold_layer(spark, small_market, refreshed, lake):
    with pytest.raises(FileNotFoundError, match="build gold first"):
        ranking(spark, lake)
    shutil.copytree(Path(refreshed.root, "gold"), Path(lake.root, "gold"))
    assert_same_table(ranking(spark, lake), small_market.sql(LAKE_REFRESH_SQL))


def test_scorecard_build_requires_only_gold_layer(spark, small_market, refreshed, lake):
    shutil.copytree(Path(refreshed.root, "gold"), Path(lake.root, "gold"))
    assert main(["build-scorecard", lake.root]) == 0
    scorecard_df = gold.read_gold(spark, lake, SCORECARD_TABLE)
    result_columns = [
        "ticker",
        "company_name",
        "rating",
        "volatility",
        "intrinsic_value",
        "z_score",
    ]
    assert_same_table(
        scorecard_df.select(result_columns),
        small_market.sql(LAKE_REFRESH_SQL).select(result_columns),
    )
    profiles_df = gold.read_gold(spark, lake, gold.PROFILES)
    profile_columns = scorecard_df.columns[:4]
    assert rows_of(scorecard_df, *profile_columns) == rows_of(
        profiles_df, *profile_columns
    )


def test_restart_is_idempotent_and_every_run_is_audited(spark, refreshed):
    failed_run, successful_run = (
        spark.read.parquet(refreshed.control(RUN_AUDIT)).orderBy("started_at").collect()
    )
    assert (
        failed_run.status,
        failed_run.errors,
        successful_run.status,
        successful_run.errors,
    ) == ("failed", 1, "success", 0)
    manifest_df = spark.read.parquet(refreshed.control("fetch_manifest")).select(
        "document_id", "row_count"
    )
    assert successful_run.records_in == sum(
        collect_sorted_values(manifest_df.distinct(), "row_count")
    )
    table_dirs = Path(refreshed.root, "gold").iterdir()
    assert successful_run.records_out == sum(
        pq.read_table(table_dir).num_rows for table_dir in table_dirs
    )


def test_gold_reads_support_ticker_filter_and_ordered_preview(spark, refreshed):
    prices_df = gold.read_gold(spark, refreshed, "fact_daily_prices")
    ticker = collect_sorted_values(prices_df, "ticker")[-1]
    ticker_df = commands.read_gold(spark, "fact_daily_prices", refreshed, ticker=ticker)
    assert ticker_df.columns == prices_df.columns and set(
        collect_sorted_values(ticker_df, "ticker")
    ) == {ticker}
    preview_df = commands.read_gold(
        spark, "fact_daily_prices", refreshed, first=3, order=["row_id"]
    )
    assert [row.row_id for row in preview_df.collect()] == collect_sorted_values(
        prices_df, "row_id"
    )[:3]

    company_df = commands.company_records(spark, ticker, refreshed)
    assert collect_sorted_values(
        company_df.filter("section = 'prices'"), "seq"
    ) == list(range(1, ticker_df.count() + 1))
    injection_df = commands.company_records(spark, f"{ticker}' OR ''='", refreshed)
    assert injection_df.isEmpty() and injection_df.dtypes == company_df.dtypes


def test_preview_breaks_ties_by_all_columns_and_sorts_nulls_last(spark):
    df = table(spark, "a int, b int", (None, 0), (2, 1), (1, None), (1, 1), (0, 2))
    assert records.preview(df, 4, ["b"]).collect() == [
        (None, 0),
        (1, 1),
        (2, 1),
        (0, 2),
    ]
    with pytest.raises(ValueError, match="unknown column"):
        records.preview(df, 1, ["c"])


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    values = [None, -1e300, -0.5, -0.0, 0.0, 0.001, 0.002, 7.0, 7.0, 7.01, 1e300]
    ranked_df = with_rank(table(spark, "x double", *zip(values)), "x", "rank")
    assert rows_of(ranked_df) == list(
        zip(values, [None, 10, 9, 7, 7, 6, 5, 3, 3, 2, 1])
    )


def test_archive_import_casts_timestamps_and_leaves_source_unchanged(
    spark, lake, tmp_path
):
    archive_dir = tmp_path / "archive"
    epoch_nanos = int(make_timestamp(1).timestamp()) * 10**9 + 999
    (archive_dir / "old/batch=2").mkdir(parents=True)
    standard_table = pa.table(
        {
            "close": [1.0, 1.0],
            "time": [make_timestamp(1), None],
            "retrieved_at": [make_timestamp(2)] * 2,
        }
    )
    nonstandard_columns = {
        "time": pa.array([epoch_nanos], pa.timestamp("ns")),
        "retrieved_at": ["2026-06-02T07:00+07:00"],
    }
    pq.write_table(standard_table, archive_dir / "plain.parquet")
    pq.write_table(
        pa.table(nonstandard_columns), archive_dir / "old/batch=2/odd.parquet"
    )
    write_corrupt_parquet(standard_table, archive_dir / "old/damaged.parquet")
    original_contents = {file: file.read_bytes() for file in archive_dir.rglob("*.*")}

    for _ in range(2):
        report = archive.import_prices(spark, str(archive_dir), lake)

    assert rows_of(report.table.rows, "batch", "close", "time", "retrieved_at") == [
        (None, 1.0, None, make_timestamp(2)),
        (None, 1.0, make_timestamp(1), make_timestamp(2)),
        (2, None, make_timestamp(1), make_timestamp(2)),
    ]
    assert (report.files_found, [Path(file).name for file in report.skipped]) == (
        3,
        ["damaged.parquet"],
    )
    assert original_contents == {
        file: file.read_bytes() for file in archive_dir.rglob("*.*")
    }
