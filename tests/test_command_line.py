import uuid
from pathlib import Path

import pytest

from marketlake import commands
from marketlake.cli import build_parser, main
from marketlake.named_queries import named_queries, get_public_functions
from marketlake.plans.warehouse import RATIO_CSV_SCHEMA
from marketlake.sources.catalog import Warehouse
from marketlake.sources.delimited import write_csv
from tests.support import table, collect_sorted_values


@pytest.mark.parametrize(
    "command", [[], ["query"], ["collect-statements"], ["query", "top_roe"]]
)
def test_help_is_shown(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([*command, "--help"])
    assert exc_info.value.code == 0 and "usage: marketlake" in capsys.readouterr().out


def test_every_command_and_query_is_documented():
    repo_root = Path(__file__).parents[1]
    docs_text = (repo_root / "README.md").read_text() + (
        repo_root / "docs/queries.md"
    ).read_text()
    command_names = [name.replace("_", "-") for name in get_public_functions(commands)]
    assert [
        name
        for name in [*command_names, *named_queries()]
        if f"`{name}`" not in docs_text
    ] == []


def test_query_accepts_options_and_writes_output(spark, small_market, tmp_path):
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "query",
                "top_roe",
                small_market.folder,
                "--count",
                "2",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_values(spark.read.parquet(output_path), "place") == [1, 2]


def test_invalid_parameter_logs_error_and_returns_nonzero_exit_code(
    spark, small_market, caplog
):
    assert main(["query", "dcf_valuation", small_market.folder, "--years", "50"]) == 1
    assert "years must be from 3 to 10" in caplog.text


def test_single_table_jobs_write_gold_tables(spark, small_market, lake):
    for job in ("append-page-metrics", "refresh-measures", "build-all-layers"):
        assert main([job, small_market.folder, lake.root]) == 0
    assert main(["build-scorecard", lake.root, "--data", small_market.folder]) == 0
    assert sorted(path.name for path in Path(lake.root, "gold").iterdir()) == [
        "fact_financials.parquet",
        "fact_page_metrics.parquet",
        "market_scorecard.parquet",
        "report_measures",
    ]


def test_loads_parquet_and_csv_files_into_database(spark, tmp_path, capsys):
    database = f"test_{uuid.uuid4().hex}"
    spark.range(3).write.parquet(str(tmp_path / "silver/officers"))
    write_csv(table(spark, RATIO_CSV_SCHEMA, (1, "AAA")), str(tmp_path / "ratios.csv"))
    assert main(["sync-first-found", str(tmp_path), database]) == 0
    assert (
        main(
            [
                "load-ratios-csv",
                str(tmp_path / "ratios.csv"),
                database,
                "--no-line-breaks",
            ]
        )
        == 0
    )
    assert "silver/officers" in capsys.readouterr().out
    assert collect_sorted_values(Warehouse(spark, database).sizes(), "row_count") == [
        1,
        3,
    ]


def test_end_to_end_pipeline_from_raw_tables_to_published_warehouse(
    spark, small_market, lake, tmp_path
):
    data_dir = small_market.folder
    report_path = tmp_path / "diagnosis.txt"
    staging_db, published_db = (f"test_{uuid.uuid4().hex}" for _ in range(2))
    for command in [
        ["build-universe", f"{data_dir}/listing_records.parquet", lake.root],
        [
            "collect-statements",
            data_dir,
            lake.root,
            "--as-of",
            "2026-08-31",
            "--periods",
            "year",
        ],
        [
            "collect-corporate",
            data_dir,
            lake.root,
            "--as-of",
            "2026-08-31",
            "--no-resume",
        ],
        ["build-silver", lake.root, "--as-of", "2026-08-31"],
        ["build-gold", data_dir, lake.root],
        ["top-reports", lake.root, "--count", "3", "--output", lake.export("top")],
        ["build-ratios", data_dir, lake.root],
        ["stream", "fetch_manifest", data_dir, lake.root],
        ["compact-table", "fetch_progress", lake.root],
        [
            "read-table",
            "fetch_progress",
            lake.root,
            "--output",
            lake.export("progress"),
        ],
        ["load-folder", f"{lake.root}/gold", staging_db],
        ["publish-tables", staging_db, published_db],
        ["sync-corporate", lake.root, published_db],
        ["diagnose", published_db, str(report_path)],
    ]:
        assert main(command) == 0, command

    attempts = collect_sorted_values(
        spark.read.parquet(lake.export("progress")), "attempts"
    )
    assert (
        sum(attempts)
        == small_market.sql("SELECT DISTINCT * FROM fetch_manifest").num_rows
    )
    assert (
        collect_sorted_values(spark.read.parquet(lake.export("top")), "period")
        == ["year"] * 3
    )
    table_sizes = Warehouse(spark, published_db).sizes().collect()
    assert len(table_sizes) == 10 and all(row.row_count > 0 for row in table_sizes)
    assert all(
        f"{row.table_name}: {row.row_count} rows" in report_path.read_text()
        for row in table_sizes
    )
