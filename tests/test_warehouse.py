import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError

from marketlake.plans import warehouse as jobs
from marketlake.sources.catalog import Warehouse
from marketlake.sources.raw import corporate_paths
from tests.support import write_corrupt_parquet, rows_of, table, collect_sorted_values


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


def write_rows(spark, path, num_rows):
    spark.range(num_rows).write.parquet(str(path))


def test_sync_corporate_reports_failed_dataset_and_syncs_the_rest(
    warehouse, small_market, tmp_path
):
    dataset_paths = corporate_paths(small_market.folder) | {"officers": str(tmp_path)}
    report = jobs.sync_corporate(dataset_paths, warehouse)

    assert list(report.errors) == ["officers"]
    assert len(warehouse.names()) == 5 and not warehouse.has("corporate_officers")
    overviews = small_market.sql("FROM company_overviews")
    assert report.tables["overview"].written == overviews.num_rows
    assert report.companies.written == len(
        set(collect_sorted_values(overviews, "ticker"))
    )
    assert report.sectors == len(
        set(collect_sorted_values(report.companies.rows, "sector_level1")) - {None}
    )


def test_load_folder_is_idempotent(spark, warehouse, tmp_path):
    assert jobs.load_folder(str(tmp_path), warehouse).isEmpty()
    write_rows(spark, tmp_path / "first.parquet", 2)
    write_rows(spark, tmp_path / "second-set.parquet", 0)
    write_rows(spark, tmp_path / "not_named_so", 1)
    for _ in range(2):
        table_sizes_df = jobs.load_folder(str(tmp_path), warehouse)
        assert rows_of(table_sizes_df) == [("first", 2, 1), ("second_set", 0, 1)]


def test_load_folder_keeps_all_valid_rows_with_mixed_layout_and_corrupt_file(
    spark, warehouse, tmp_path
):
    write_rows(spark, tmp_path / "prices.parquet", 10)
    write_rows(spark, tmp_path / "prices.parquet/day=1", 8)
    write_corrupt_parquet(
        pa.table({"id": range(50)}), tmp_path / "prices.parquet/legacy/old.parquet"
    )
    assert rows_of(jobs.load_folder(str(tmp_path), warehouse)) == [("prices", 18, 2)]


def test_publish_tables_overwrites_rows_and_schema_and_preserves_source(
    spark, warehouse
):
    source = Warehouse.scratch(spark)
    prices_df = table(
        spark, "ticker string, close double", ("A", 1.5), ("A", 1.5), ("B' --", None)
    )
    source.replace("prices", prices_df)
    warehouse.replace("prices", table(spark, "ticker int", (1,)))

    assert rows_of(jobs.publish_tables(source, warehouse, ["prices"])) == [
        ("prices", 1, 3, 2)
    ]

    assert warehouse.read("prices").dtypes == prices_df.dtypes
    assert (
        rows_of(warehouse.read("prices"))
        == rows_of(source.read("prices"))
        == rows_of(prices_df)
    )
    assert warehouse.read("prices", ticker="B' --").count() == 1


def test_sync_continues_after_missing_and_unreadable_datasets(
    spark, warehouse, tmp_path, caplog
):
    (tmp_path / "silver/overview").mkdir(parents=True)
    write_rows(spark, tmp_path / "bronze/overview", 3)
    # Intentionally corrupt, synthetic test file.
    (tmp_path / "silver/officers.parquet").write_text("no footer")
    datasets = ["overview", "officers", "shareholders"]

    summary_df = jobs.sync_first_found(str(tmp_path), warehouse, datasets)

    assert rows_of(summary_df) == [
        ("officers", "silver/officers.parquet", None),
        ("overview", "bronze/overview", 3),
        ("shareholders", None, None),
    ]
    assert warehouse.names() == ["corporate_overview"]
    assert (
        "officers failed" in caplog.text and "shareholders was not found" in caplog.text
    )


def test_load_csv_table_overwrites_table_unless_csv_is_malformed(warehouse, tmp_path):
    def load_csv(content):
        (tmp_path / "ratios.csv").write_text(content)
        jobs.load_csv_table(
            str(tmp_path / "ratios.csv"), warehouse, "ratios", "year string, roe double"
        )

    load_csv("year,roe\n2024,0.1\n")
    load_csv("year,roe\n02025,0.2\n")
    for malformed_csv in ("year,roe\n2026,high\n", "roe,year\n0.3,2026\n"):
        with pytest.raises(Py4JJavaError):
            load_csv(malformed_csv)
    assert rows_of(warehouse.read("ratios")) == [("02025", 0.2)]
