import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketlake.plans.inputs import measure_rules
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.raw import DELIVERY_DATE, SCHEMAS, raw_path
from marketlake.streaming import jobs, sql
from marketlake.streaming.arrivals import read_raw_stream
from tests.support import assert_same_table, make_timestamp, rows_of, table

EXPECTED_SQL_BY_TABLE = {
    "statement_sheets": sql.STREAM_SILVER_STATEMENTS_SQL,
    "statement_lines": sql.STREAM_GOLD_RATIOS_SQL,
    "price_history": sql.STREAM_PRICE_UPSERT_SQL,
    "company_overviews": sql.STREAM_DIM_COMPANY_SQL,
    "fetch_manifest": sql.STREAM_FETCH_PROGRESS_SQL,
}


@pytest.fixture
def start(spark, awkward, lake, tmp_path):
    """Return a function that starts a raw table's stream from tmp_path, one file per micro-batch."""
    rules = measure_rules(spark, awkward.folder)
    stream_factories = {
        "statement_sheets": lambda df: jobs.start_line_items_stream(
            df, lake, DELIVERY_DATE
        ),
        "statement_lines": lambda df: jobs.start_ratios_stream(df, rules, lake),
        "price_history": lambda df: jobs.start_prices_stream(df, lake),
        "company_overviews": lambda df: jobs.start_companies_stream(df, lake),
        "fetch_manifest": lambda df: jobs.start_fetch_progress_stream(df, lake),
    }
    return lambda name: stream_factories[name](
        read_raw_stream(spark, str(tmp_path), name, batch_bytes=1)
    )


def split_into_random_batches(dataset, table_name, num_batches):
    raw_table = pq.read_table(raw_path(dataset.folder, table_name))
    shuffled_indices = random.Random(table_name).sample(
        range(raw_table.num_rows), raw_table.num_rows
    )
    return [
        raw_table.take(shuffled_indices[i::num_batches]) for i in range(num_batches)
    ]


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_TABLE)
def test_result_is_independent_of_arrival_order_batching_and_restarts(
    awkward, start, tmp_path, monkeypatch, name
):
    input_dir = tmp_path / f"{name}.parquet"
    input_dir.mkdir()
    first_batch, second_batch, late_batch = split_into_random_batches(awkward, name, 3)
    pq.write_table(first_batch, input_dir / "first.parquet")
    start(name).result()

    # Worst-case failure: the batch is written to the sink but not yet committed to the checkpoint.
    original_upsert = KeyedTable.upsert
    pq.write_table(second_batch, input_dir / "second.parquet")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            KeyedTable, "upsert", lambda self, df: original_upsert(self, df) / 0
        )
        start(name).result()

    pq.write_table(late_batch, input_dir / "late.parquet")
    os.utime(input_dir / "late.parquet", (1e9, 1e9))
    pq.write_table(first_batch, input_dir / "first again.parquet")
    expected = awkward.sql(EXPECTED_SQL_BY_TABLE[name])
    assert_same_table(start(name).result().select(expected.column_names), expected)


def test_running_stream_ingests_new_files(spark, awkward, lake, tmp_path):
    input_dir = tmp_path / "price_history.parquet"
    input_dir.mkdir()
    prices_df = read_raw_stream(spark, str(tmp_path), "price_history")
    stream = jobs.start_prices_stream(prices_df, lake, every="200 milliseconds")
    try:
        for batch in split_into_random_batches(awkward, "price_history", 2):
            spark.createDataFrame(batch).write.parquet(str(input_dir), mode="append")
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    expected = awkward.sql(sql.STREAM_PRICE_UPSERT_SQL)
    assert_same_table(
        jobs.PRICES_SPEC.open(spark, lake).read().select(*jobs.PRICE_COLUMNS), expected
    )


def test_running_stream_ingests_new_period_columns(spark, lake, tmp_path):
    input_dir = tmp_path / "new [1] ổ" / "statement_sheets.parquet"
    input_dir.mkdir(parents=True)
    common_values = (
        "AAA",
        "ratio",
        "quarter",
        "KBS",
        make_timestamp(1),
        "Label",
        "1",
        None,
    )
    sheets_df = read_raw_stream(spark, str(input_dir.parent), "statement_sheets")
    stream = jobs.start_line_items_stream(
        sheets_df, lake, DELIVERY_DATE, every="200 milliseconds"
    )
    try:
        for quarter in (2, 3):
            schema = f"{SCHEMAS['statement_sheets']}, y2026_q{quarter} double"
            table(spark, schema, (quarter, *common_values, quarter / 2)).write.parquet(
                str(input_dir), "append"
            )
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert rows_of(stream.table.read(), "report_period", "value") == [
        ("2026-Q2", 1),
        ("2026-Q3", 1.5),
    ]


def test_stream_uses_rocksdb_state_store_and_restores_session_conf(
    spark, awkward, lake
):
    original_conf = spark.conf.getAll
    stream = jobs.start_fetch_progress_stream(
        read_raw_stream(spark, awkward.folder, "fetch_manifest"), lake
    )
    stream.result()
    operators = stream.query.lastProgress.stateOperators
    assert all("rocksdbSstFileSize" in operator.customMetrics for operator in operators)
    assert len(operators) == 2 and spark.conf.getAll == original_conf


def test_repeated_entries_are_deduplicated_before_shuffle(awkward, start, tmp_path):
    entries = pq.read_table(raw_path(awkward.folder, "fetch_manifest"))
    skewed_entries = entries.take([0] * 200_000 + list(range(entries.num_rows)))
    pq.write_table(skewed_entries, tmp_path / "fetch_manifest.parquet")
    stream = start("fetch_manifest")
    assert_same_table(stream.result(), awkward.sql(sql.STREAM_FETCH_PROGRESS_SQL))
    operators = {
        operator.operatorName: operator
        for operator in stream.query.lastProgress.stateOperators
    }
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] <= 20


def test_stream_without_input_files_returns_empty_table(start, tmp_path):
    (tmp_path / "price_history.parquet").mkdir()
    assert start("price_history").result().select(*jobs.PRICE_COLUMNS).isEmpty()
