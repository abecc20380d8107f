"""Test helpers for building small DataFrames, comparing results and inspecting query plans."""

import math
import uuid
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cached_property

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlake.sources.raw import SCHEMAS, raw_path


class Delivery:
    """A directory of raw tables, exposed as DuckDB views."""

    def __init__(self, folder):
        self.folder = folder

    @cached_property
    def _database(self):
        connection = duckdb.connect()
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            connection.read_parquet(raw_path(self.folder, table_name)).create_view(
                table_name
            )
        return connection

    def sql(self, statement):
        return pa.table(self._database.sql(statement))


def make_timestamp(day, hour=0, month=6):
    """Return a UTC timestamp in 2026."""
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def table(spark, schema, *rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null. ``schema`` is a
    DDL string or the name of a raw table."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    assert all(set(record) <= set(struct.names) for record in records)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def rows_of(frame, *columns):
    """Return the rows of a DataFrame or Arrow table as sorted tuples, with timestamps in UTC."""
    arrow_table = frame if isinstance(frame, pa.Table) else frame.toArrow()
    arrow_table = arrow_table.select(columns or arrow_table.column_names)
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def collect_sorted_values(frame, column):
    """Return the sorted values of one column."""
    return [value for (value,) in rows_of(frame, column)]


def assert_same_table(frame, expected):
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual = frame if isinstance(frame, pa.Table) else frame.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def get_final_plan(frame):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    frame.collect()
    return get_physical_plan(frame).split("== Initial Plan ==")[0]


def get_physical_plan(frame):
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(frame):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children)
        )

    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    return sum_shuffle_records(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def count_aggregated_rows(frame):
    """Execute a DataFrame and return the total number of rows output by its hash aggregates."""

    def sum_aggregate_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return sum_aggregate_rows(node.plan())
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        children_total = sum(map(sum_aggregate_rows, children))
        if node.nodeName() == "HashAggregate":
            return children_total + node.metrics().apply("numOutputRows").value()
        return children_total

    frame.collect()
    return sum_aggregate_rows(frame._jdf.queryExecution().executedPlan().executedPlan())


def get_broadcast_row_counts(frame):
    """Execute a DataFrame and return the row count of each broadcast exchange."""

    def iter_broadcast_counts(node):
        if node.nodeName().endswith("QueryStage"):
            yield from iter_broadcast_counts(node.plan())
        if node.nodeName() == "BroadcastExchange":
            yield node.metrics().apply("numOutputRows").value()
        for index in range(node.children().size()):
            yield from iter_broadcast_counts(node.children().apply(index))

    if "BroadcastExchange" not in get_final_plan(frame):
        return []
    return list(
        iter_broadcast_counts(frame._jdf.queryExecution().executedPlan().executedPlan())
    )


def rows_read(spark, job):
    """Run a job and return the total number of rows its tasks read from files."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, scala_sc.statusTracker().getJobIdsForTag(tag))
    # Spark evicts skipped stages from the status store early, so ignore stages with no info.
    stage_ids = filter(
        tracker.getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    return sum(
        scala_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def write_corrupt_parquet(arrow_table, path):
    """Write a Parquet file with a valid footer and first row group, and a corrupt second one."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table,
        path,
        row_group_size=(arrow_table.num_rows + 1) // 2,
        use_dictionary=False,
    )
    corrupt_offset = pq.read_metadata(path).row_group(1).column(0).data_page_offset
    content = path.read_bytes()
    footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:corrupt_offset]
        + b"\xff" * (footer_offset - corrupt_offset)
        + content[footer_offset:]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(row):
    rounded_values = (
        float(f"{value:.8g}") if isinstance(value, float) else value for value in row
    )
    return [(value is not None, value) for value in rounded_values]
