import io
import random
from datetime import date, datetime, timezone
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import udf

from marketlake.sources import inspection, paths
from marketlake.sources.bronze import run_on_directory, read_tree, scan_directory
from marketlake.sources.delimited import read_csv, read_parquet_or_csv, write_csv
from marketlake.sources.keyed import KeyedTable
from marketlake.sources.parquet import (
    append_new_rows,
    read_union_table,
    replace_partitions,
    replace_table,
    replace_union_table,
)
from marketlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    release_materialized,
    get_checkpoint_dir,
    materialize,
)
from tests.support import (
    write_corrupt_parquet,
    make_timestamp,
    rows_of,
    settings,
    count_shuffled_rows,
    table,
    collect_sorted_values,
)

PAIRS_SCHEMA = "key string, n int"


def write_file(path, **columns):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.mark.parametrize("arrow_reaches_storage", [True, False])
def test_scan_directory_merges_conflicting_schemas_and_skips_corrupt_file(
    spark, tmp_path, caplog, monkeypatch, arrow_reaches_storage
):
    monkeypatch.setattr(inspection, "_arrow_reaches", lambda _: arrow_reaches_storage)
    write_file(tmp_path / "a.parquet", id=[1], since=[2019], blank=[None])
    write_file(tmp_path / "deep [1]/ổ 100%/b.parquet", id=[2, 3], since=["N/A", None])
    write_file(tmp_path / "deep [1]/c.parquet", id=[4], blank=[0.5])
    # Intentionally corrupt, synthetic test file.
    (tmp_path / "deep [1]/broken.parquet").write_bytes(b"PAR1 cut short")
    (tmp_path / "notes.txt").write_text("not data")

    scan = scan_directory(spark, str(tmp_path))

    assert rows_of(scan.rows, "id", "since", "blank") == [
        (1, "2019", None),
        (2, "N/A", None),
        (3, None, None),
        (4, None, 0.5),
    ]
    assert [Path(file).name for file in scan.unreadable] == ["broken.parquet"]
    assert "broken.parquet" in caplog.text


@pytest.mark.parametrize("second_value", [2, "two"])
def test_partition_columns_are_discovered_with_or_without_schema_conflicts(
    spark, tmp_path, second_value
):
    write_file(tmp_path / "kind=a/1.parquet", value=[1])
    write_file(tmp_path / "kind=b/1.parquet", value=[second_value], extra=[True])
    assert rows_of(read_tree(spark, str(tmp_path)), "kind", "extra") == [
        ("a", None),
        ("b", True),
    ]


@pytest.mark.parametrize("last_value", [6, "six"], ids=["merging", "conflicting"])
def test_mixed_partition_layouts_preserve_all_rows_and_partition_columns(
    spark, tmp_path, last_value
):
    root = tmp_path / "above=1"
    write_file(root / "old.parquet", value=[1])
    write_file(root / "older.parquet", value=[1])
    write_file(root / "legacy.parquet/old.parquet", value=[2], day=[7])
    write_file(root / "day=1/new.parquet", value=[3])
    write_file(root / "2026/period=year/on=2026-06-01/a.parquet", value=[4])
    write_file(root / "2026/period=quý 1%2F4+/code=007/a.parquet", value=[5])
    write_file(root / "day=__HIVE_DEFAULT_PARTITION__/a=b.parquet", value=[last_value])
    df = read_tree(spark, str(root))
    assert sorted(df.columns) == ["code", "day", "on", "period", "value"]
    assert rows_of(
        df.selectExpr("string(value)", "int(day)", "period", "code", "on")
    ) == [
        ("1", None, None, None, None),
        ("1", None, None, None, None),
        ("2", 7, None, None, None),
        ("3", 1, None, None, None),
        ("4", None, "year", None, date(2026, 6, 1)),
        ("5", None, "quý 1/4+", "007", None),
        (str(last_value), None, None, None, None),
    ]


def test_uniform_schema_directory_skips_empty_and_hidden_files(spark, tmp_path):
    for name in ("b", "c", "_unfinished"):
        write_file(tmp_path / f"alike/{name}.parquet", id=[name])
    (tmp_path / "alike/a.parquet").touch()
    write_file(tmp_path / "other.parquet", id=[1])
    assert collect_sorted_values(read_tree(spark, str(tmp_path)), "id") == [
        "1",
        "b",
        "c",
    ]


def test_naive_timestamps_are_read_as_utc_and_truncated_to_microseconds(
    spark, tmp_path
):
    # This wall-clock time falls in the daylight saving gap of the test time zone.
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 0, 1, timezone.utc)
    nanos = int(dst_gap_time.timestamp()) * 10**9 + 1_999
    write_file(
        tmp_path / "a.parquet", at=pa.array([nanos, -1, None], pa.timestamp("ns"))
    )
    write_file(
        tmp_path / "b.parquet", at=pa.array([nanos], pa.timestamp("ns", "Asia/Bangkok"))
    )
    write_file(tmp_path / "c.parquet", at=pa.array([nanos // 1000], pa.timestamp("us")))
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    assert collect_sorted_values(read_tree(spark, str(tmp_path)), "at") == [
        None,
        before_epoch,
        *[dst_gap_time] * 3,
    ]


def test_file_with_corrupt_pages_is_skipped_entirely_and_logged(
    spark, tmp_path, caplog
):
    write_file(tmp_path / "sound.parquet", id=[1, 2])
    write_corrupt_parquet(
        pa.table({"id": range(100, 200)}), tmp_path / "damaged.parquet"
    )
    assert run_on_directory(spark, str(tmp_path), rows_of) == [(1,), (2,)]
    assert "damaged.parquet" in caplog.text


def test_error_unrelated_to_corrupt_files_is_propagated(spark, tmp_path):
    write_file(tmp_path / "sound.parquet", id=[0])
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        run_on_directory(
            spark, str(tmp_path), lambda df: df.selectExpr("1 / id").collect()
        )


def test_storage_error_is_not_treated_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size):
            raise OSError("connection reset")

    with pytest.raises(inspection.StorageReadError, match="connection reset"):
        inspection.describe_file(FailingStream(bytes(100)), verify=False)


def test_large_row_group_is_verified_page_by_page():
    read_sizes = []

    class RecordingStream(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    stream = RecordingStream()
    pq.write_table(pa.table({"id": range(1_000_000)}), stream, compression="none")
    assert inspection.describe_file(stream, verify=True)["layout"]
    assert sum(read_sizes) > 8_000_000 and max(read_sizes) < 2_000_000


def test_uncommitted_files_are_ignored(spark, tmp_path):
    write_file(tmp_path / "_temporary/0/a.parquet", id=[1])
    assert not paths.contains_parquet(spark, str(tmp_path))
    assert scan_directory(spark, str(tmp_path / "absent")).rows is None
    with pytest.raises(FileNotFoundError):
        read_tree(spark, str(tmp_path))


def test_csv_round_trip_preserves_all_values_except_empty_strings(spark, tmp_path):
    texts = [' a, "b" ', "x\ny", "x\r\ny", "x\ry", "\\", '\\"', '"', '""']
    texts += ["#1", "ổ\xa0", "null", " "]
    rng = random.Random(9)
    alphabet = "a ,\"'\\#\r\n\t\0\x1a\x85\ufeff\u2028\U0001f600"
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(3000)]
    rows = [
        (text, 0.1 + n / 3e9, make_timestamp(1).replace(microsecond=n))
        for n, text in enumerate(texts)
    ]
    input_df = table(
        spark, "text string, x double, at timestamp", *rows, ("", 1.0, None)
    )
    write_csv(input_df.coalesce(1), str(tmp_path / "t.csv"))
    actual_df = read_csv(spark, str(tmp_path / "t.csv"), input_df.schema)
    assert rows_of(actual_df) == [(None, 1.0, None), *sorted(rows)]


@pytest.mark.parametrize(
    ("last", "line_breaks", "split"),
    [
        ("plain", None, True),
        ("plain", False, True),
        ("plain", True, False),
        ("a\nb", None, False),
    ],
)
def test_large_csv_is_split_unless_multiline(spark, tmp_path, last, line_breaks, split):
    lines = "".join(f'"a, ""{n}""",{n}\n' for n in range(5_000))
    (tmp_path / "t.csv").write_text(f'key,n\n{lines}"{last}",-1\n')
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        df = read_parquet_or_csv(spark, str(tmp_path / "t"), PAIRS_SCHEMA, line_breaks)
        assert (df.rdd.getNumPartitions() > 1) == split
        assert rows_of(df) == sorted(
            [(last, -1), *((f'a, "{n}"', n) for n in range(5_000))]
        )


def test_falls_back_to_csv_only_when_parquet_is_missing(spark, tmp_path):
    base_path = str(tmp_path / "lines")
    with pytest.raises(FileNotFoundError, match=r"lines\.parquet.*lines\.csv"):
        read_parquet_or_csv(spark, base_path, "origin string")
    (tmp_path / "lines.csv").write_bytes(b"origin\r\ncsv\r\n")
    assert rows_of(read_parquet_or_csv(spark, base_path, "origin string")) == [("csv",)]
    write_file(tmp_path / "lines.parquet", origin=["parquet"])
    assert rows_of(read_parquet_or_csv(spark, base_path, "origin string")) == [
        ("parquet",)
    ]


def test_replace_table_overwrites_all_rows_and_reports_metrics(spark, lake):
    replace_table(
        table(spark, PAIRS_SCHEMA, ("a", 1), ("b", 2)), lake.gold("t"), ["key"]
    )
    result = replace_table(
        table(spark, PAIRS_SCHEMA, ("a", 3)), lake.gold("t"), ["key"], top=F.max("n")
    )
    assert (rows_of(result.rows, "key", "n"), result.totals) == (
        [("a", 3)],
        {"rows": 1, "top": 3},
    )


def test_replace_table_keeps_data_on_failure_and_supports_self_overwrite(spark, lake):
    result = replace_table(
        table(spark, PAIRS_SCHEMA, ("a", 0), ("b", 2)), lake.gold("t")
    )
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        replace_table(result.rows.selectExpr("key", "1 / n AS n"), lake.gold("t"))
    assert rows_of(spark.read.parquet(lake.gold("t"))) == [("a", 0), ("b", 2)]
    assert rows_of(replace_table(result.rows.filter("n > 0"), lake.gold("t")).rows) == [
        ("b", 2)
    ]
    assert rows_of(read_tree(spark, f"{lake.root}/gold")) == [("b", 2)]


def test_rows_and_counts_are_exact_after_task_retries(spark, lake):
    @udf("long")
    def fail_once(n):
        if n % 1000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return n

    df = spark.range(2000, numPartitions=2).select(fail_once("id").alias("n"))
    result = replace_table(df, lake.gold("t"))
    assert (result.written, collect_sorted_values(result.rows, "n")) == (
        2000,
        list(range(2000)),
    )


def test_replace_partitions_preserves_other_partitions(spark, lake):
    replace_partitions(
        table(spark, PAIRS_SCHEMA, ("a", 1), ("b", 2)), lake.gold("t"), ["key"]
    )
    result = replace_partitions(
        table(spark, PAIRS_SCHEMA, ("a", 3)), lake.gold("t"), ["key"]
    )
    assert rows_of(result.rows, "key", "n") == [("a", 3), ("b", 2)]


def test_union_table_merges_schemas_and_keeps_data_on_failed_overwrite(spark, lake):
    partitions = {
        "a": table(spark, "x int", (1,)),
        "b": table(spark, "x string, y int", ("two", 2)),
    }
    replace_union_table(partitions, lake.silver("t"), "part")
    assert rows_of(read_union_table(spark, lake.silver("t"))) == [
        ("1", None, "a"),
        ("two", 2, "b"),
    ]

    failing_df = spark.range(1).selectExpr("1 / id AS z")
    with pytest.raises(PySparkException):
        replace_union_table({**partitions, "c": failing_df}, lake.silver("t"), "part")
    assert rows_of(read_union_table(spark, lake.silver("t"))) == [
        ("1", None, "a"),
        ("two", 2, "b"),
    ]
    replace_union_table({"a": partitions["a"]}, lake.silver("t"), "part")
    assert rows_of(read_union_table(spark, lake.silver("t"))) == [(1, "a")]

    partitions["a"].write.parquet(lake.silver("half") + "/part=a")
    with pytest.raises(FileNotFoundError, match="no complete table"):
        read_union_table(spark, lake.silver("half"))


def test_append_new_rows_skips_existing_keys(spark, lake):
    append_new_rows(table(spark, PAIRS_SCHEMA, ("a", 1)), lake.gold("t"), ["key"])
    result = append_new_rows(
        table(spark, PAIRS_SCHEMA, ("a", 2), ("b", 2)), lake.gold("t"), ["key"]
    )
    assert (rows_of(result.rows), result.written) == ([("a", 1), ("b", 2)], 1)


@pytest.fixture
def keyed(spark, lake):
    return KeyedTable(spark, lake.keyed("gold", "t"), ["key"])


def test_upsert_replaces_matching_keys_and_preserves_other_rows(spark, keyed):
    assert keyed.upsert(table(spark, PAIRS_SCHEMA, ("a", 5), ("b", 5))) == 2
    before_df = keyed.read()
    assert keyed.upsert(table(spark, PAIRS_SCHEMA, ("a", None), ("c", 1))) == 2
    assert rows_of(keyed.read()) == [("a", None), ("b", 5), ("c", 1)]
    assert rows_of(before_df) == [("a", 5), ("b", 5)]


def test_empty_upsert_creates_missing_table_and_is_otherwise_noop(spark, keyed):
    with pytest.raises(FileNotFoundError):
        keyed.read()
    assert keyed.upsert(table(spark, PAIRS_SCHEMA)) == 0
    assert keyed.read().columns == ["key", "n"]
    keyed.upsert(table(spark, PAIRS_SCHEMA, ("a", 1)))
    assert keyed.upsert(table(spark, PAIRS_SCHEMA)) == 0
    assert rows_of(keyed.read()) == [("a", 1)]


def test_late_arriving_row_does_not_overwrite_newer_row_in_ordered_table(spark, lake):
    ordered_table = KeyedTable(spark, lake.keyed("gold", "t"), ["key"], ["n"])
    ordered_table.upsert(table(spark, PAIRS_SCHEMA, ("a", 2), ("b", 2), ("b", 1)))
    ordered_table.upsert(table(spark, PAIRS_SCHEMA, ("a", 1), ("b", 3)))
    assert rows_of(ordered_table.read()) == [("a", 2), ("b", 3)]


def test_failed_upsert_leaves_table_unchanged(spark, keyed, monkeypatch):
    keyed.upsert(table(spark, PAIRS_SCHEMA, ("a", 1)))
    with pytest.raises(PySparkException):
        keyed.upsert(spark.range(2).selectExpr("'a' AS key", "int(1 / id) AS n"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(paths, "write_text", lambda *_: 1 / 0)
        keyed.upsert(table(spark, PAIRS_SCHEMA, ("a", 2)))
    keyed.upsert(table(spark, PAIRS_SCHEMA, ("b", 3)))
    assert rows_of(keyed.read()) == [("a", 1), ("b", 3)]


def test_deltas_are_compacted_once_they_exceed_snapshot_size(spark, keyed):
    for n in range(11):
        keyed.upsert(table(spark, PAIRS_SCHEMA, ("same", -n), (f"own {n}", n)))
    assert collect_sorted_values(keyed.read(), "n") == [-10, *range(11)]
    superseded_dirs = keyed.superseded_folders()
    assert len(superseded_dirs) == 9
    assert not any(
        f"{directory}/" in file
        for file in keyed.read().inputFiles()
        for directory in superseded_dirs
    )


def test_small_upsert_and_compaction_do_not_touch_other_partitions(spark, lake):
    partitioned_table = KeyedTable(
        spark, lake.keyed("gold", "t"), ["id"], partition="id DIV 1000"
    )
    partitioned_table.upsert(spark.range(0).selectExpr("id", "0 AS n"))
    assert partitioned_table.read().columns == ["id", "n"]
    partitioned_table.upsert(spark.range(1_000, 5_000).selectExpr("id", "0 AS n"))
    untouched_files = {
        file for file in partitioned_table.read().inputFiles() if "part=2/" not in file
    }
    partitioned_table.upsert(table(spark, "id bigint, n int", (2_001, 1), (None, 2)))

    assert count_shuffled_rows(partitioned_table.read()) <= 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(partitioned_table.read()) < 2_100
    partitioned_table.compact()

    assert count_shuffled_rows(partitioned_table.read()) == 0 and untouched_files < set(
        partitioned_table.read().inputFiles()
    )
    assert all(
        directory.endswith("part=2")
        for directory in partitioned_table.superseded_folders()
    )
    assert (
        partitioned_table.read().count(),
        rows_of(partitioned_table.read().filter("n > 0")),
    ) == (
        4_001,
        [(None, 2), (2_001, 1)],
    )
    with pytest.raises(ValueError, match="another partitioning"):
        KeyedTable(spark, partitioned_table.path, ["id"]).read()


def test_many_small_upserts_do_not_rewrite_large_base_snapshot(
    spark, keyed, monkeypatch
):
    monkeypatch.setattr("marketlake.sources.keyed._FEW_CHANGES", 2)
    monkeypatch.setattr("marketlake.sources.keyed._TOO_MANY_CHANGES", 3)
    keyed.upsert(
        spark.range(20_000).selectExpr(
            "if(id > 0, md5(string(id)), NULL) key", "0 AS n"
        )
    )
    base_files = set(keyed.read().inputFiles())
    for n in range(1, 5):
        keyed.upsert(table(spark, PAIRS_SCHEMA, (None, 10 - n), (f"own {n}", n)))
    assert len(keyed.superseded_folders()) == 3 and base_files < set(
        keyed.read().inputFiles()
    )
    assert collect_sorted_values(keyed.read().filter("n > 0 OR key IS NULL"), "n") == [
        1,
        2,
        3,
        4,
        6,
    ]


def test_release_materialized_deletes_only_temporary_tables(spark, lake):
    temporary = materialize(spark.range(3), "test")
    permanent = replace_table(spark.range(3), lake.gold("t"))
    release_materialized(temporary)
    with pytest.raises(ValueError, match="no temporary folder"):
        release_materialized(permanent)
    assert not paths.exists(spark, temporary.location) and permanent.rows.count() == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized = materialize(spark.range(3), "test")
    assert materialized.location.startswith(get_checkpoint_dir(spark))
    assert collect_sorted_values(materialized.rows, "id") == [0, 1, 2]


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={SHARED_FOLDER_SETTING: "hdfs:///x"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///x"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
