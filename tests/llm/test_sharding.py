import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from marketlake.llm import queries
from marketlake.llm.sharding import assign_shards, plan_shard_quotas, write_shards
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    sort_rows,
    read_sample_rows,
)
from tests.support import get_physical_plan, rows_of


def assert_balanced(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in rows_of(assignments, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert max(shard_sizes) - min(shard_sizes) <= 1


def test_full_shard_overflows_clockwise_on_hash_ring():
    # The ring nodes belong to shards 0, 2, 0 and 1. Nine rows map to the first node, whose shard
    # has capacity for three.
    assert list(map(tuple, plan_shard_quotas([0, 2, 0, 1], {4: 9}))) == [
        (4, 3, 0, 0),
        (4, 3, 2, 0),
        (4, 3, 1, 0),
    ]


def test_group_is_not_split_when_another_shard_has_capacity():
    quotas = plan_shard_quotas([0, 0, 1], {0: 2, 1: 2, 3: 2})
    assert list(map(tuple, quotas)) == [
        (0, 2, 0, 0),
        (1, 2, 1, 0),
        (3, 1, 0, 2),
        (3, 1, 1, 2),
    ]


def test_adding_a_shard_or_rows_reassigns_few_rows(spark):
    def get_assignments(n_rows, n_shards, n_partitions):
        input_df = spark.range(n_rows, numPartitions=n_partitions).toDF("doc_id")
        assignments = assign_shards(input_df, n_shards)
        assert not any(
            keyword in get_physical_plan(assignments)
            for keyword in ("Python", "Arrow", "RDD")
        )
        assert_balanced(assignments := assignments.toArrow(), n_shards)
        return rows_of(assignments)

    def get_reassigned_fraction(new_assignments):
        return sum(
            old[1] != new[1] for old, new in zip(baseline, new_assignments)
        ) / len(baseline)

    baseline = get_assignments(12_000, 12, 2)
    assert get_assignments(12_000, 12, 7) == baseline
    assert get_reassigned_fraction(get_assignments(12_000, 13, 2)) < 2 / 13
    assert get_reassigned_fraction(get_assignments(12_120, 12, 2)) < 0.03


def test_balances_skewed_keys_and_edge_case_rows(spark):
    rows = [
        *((n, "hot") for n in range(900)),
        *((n, str(n // 3)) for n in range(60)),
        *make_edge_case_rows(),
    ]
    input_df = documents(spark, rows).selectExpr("*", "'old' AS shard")
    assignments = assign_shards(input_df, 5, key="text")
    assert assignments.columns == [*input_df.columns, "slot"]
    assert_balanced(assignments := assignments.toArrow(), 5)
    assert rows_of(assignments, "doc_id", "text") == sort_rows(rows)


def test_handles_small_and_empty_input_and_rejects_zero_shards(spark):
    assert_balanced(assign_shards(documents(spark, [(1, "a"), (None, None)]), 24), 24)
    assert assign_shards(documents(spark, []), 24).isEmpty()
    with pytest.raises(ValueError, match="n_shards"):
        assign_shards(documents(spark, []), 0)


def test_write_shards_writes_part_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2), str(tmp_path / "out"), 10
    )
    for shard in range(2):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
        assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_ring_sharding_query_balances_documents_and_colocates_duplicate_texts(
    spark, market
):
    assignments = queries.ring_sharding(spark, market.folder).toArrow()
    assert_balanced(assignments, 24)
    texts_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(market, "documents")
    }
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts_by_id.items()
    )
    assert (
        rows_of(assignments, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    text_shard_pairs = {
        (texts_by_id[doc_id], shard)
        for doc_id, shard in rows_of(assignments, "doc_id", "shard")
    }
    assert set(Counter(text for text, _ in text_shard_pairs).values()) == {1}
