"""Assign rows to equally sized shards using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on a hash ring. A key maps to the next node clockwise, and rows that
exceed a shard's capacity overflow to the following nodes. All keys on the arc between two nodes
share the same probe sequence, so overflow is planned on per-arc row counts and then applied to the
rows by rank.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    floor,
    from_json,
    get,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketlake.functions.literals import ColumnOrName, quoted
from marketlake.llm.quotas import Quota, assign_quotas
from marketlake.llm.tables import write_staging_table
from marketlake.operators.groups import join_aggregate
from marketlake.parameters import require_between

MAX_RING_NODES = 1 << 18

# A key's rows are salted into buckets of about this size, each ranked by a single task.
_RUN_LENGTH = 128


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: ColumnOrName = "doc_id",
    id_col: ColumnOrName = "doc_id",
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's gapless 0-based index within its shard.

    Shard row counts differ by at most one. Adding a shard or a few rows reassigns only a small
    fraction of the rows. Keys with multiple rows are assigned first, so their rows stay co-located
    unless no shard has capacity for all such rows on their arc. ``id_col`` orders the rows within a
    key and salts skewed keys across tasks.

    Null is treated as a regular key. Duplicate rows each get their own slot, and empty input gives
    empty output. The result does not depend on the order or partitioning of the input.
    """
    require_between("virtual_nodes", virtual_nodes, 1, MAX_RING_NODES)
    require_between("n_shards", n_shards, 1, MAX_RING_NODES // virtual_nodes)
    node_hashes, node_shards = _build_hash_ring(
        df.sparkSession, n_shards, virtual_nodes
    )
    hashed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("point"),
        xxhash64(id_col).alias("identity"),
    )
    hashed_df = write_staging_table(
        hashed_df.withColumn("arc", _find_successor_node("point", node_hashes)), "ring"
    ).rows
    duplicate_keys_df = (
        hashed_df.groupBy("point")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    salt_bucket = pmod("identity", ceil(col("copies") / _RUN_LENGTH))
    binned_df = join_aggregate(
        hashed_df, write_staging_table(duplicate_keys_df, "ring-groups").rows, ["point"]
    ).select(
        "row",
        (col("arc") + isnull("copies").cast("int") * len(node_hashes)).alias("bin"),
        xxhash64("point", salt_bucket).alias("salt"),
        struct("point", "identity").alias("order"),
    )
    histogram = dict(binned_df.groupBy("bin").count().collect())
    assigned_df = assign_quotas(binned_df, plan_shard_quotas(node_shards, histogram))
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *(f"row.{quoted(name)}" for name in passthrough_cols),
        col("target").cast("int").alias("shard"),
        col("number").alias("slot"),
    )


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, partitioned as ``shard=<s>/part=<p>`` and sorted by slot.

    The parts of a shard can be written in parallel, each by a single task.
    """
    parts_df = assigned_df.withColumn("part", floor(col("slot") / rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.parquet(path, partitionBy=["shard", "part"])


def plan_shard_quotas(
    node_shards: Sequence[int], histogram: Mapping[int, int]
) -> Iterator[Quota]:
    """Allocate each bin's rows to shards with free capacity, probing clockwise around the ring.

    ``node_shards`` maps each node to its shard. Bin ``b`` starts at node ``b % len(node_shards)``.
    Bins below ``len(node_shards)`` hold the keys with multiple rows and are allocated first.
    """
    n_shards = max(node_shards) + 1
    total = sum(histogram.values())
    capacity = [
        total // n_shards + (shard < total % n_shards) for shard in range(n_shards)
    ]
    remaining = capacity.copy()
    for is_multi_row in (True, False):
        pending = {
            b: histogram[b]
            for b in sorted(histogram)
            if (b < len(node_shards)) == is_multi_row
        }
        step = 0
        while pending:
            for bin_id, count in pending.items():
                shard = node_shards[(bin_id + step) % len(node_shards)]
                fits_elsewhere = is_multi_row and remaining[shard] < count <= max(
                    remaining
                )
                if remaining[shard] and not fits_elsewhere:
                    allocated = min(count, remaining[shard])
                    yield Quota(
                        bin_id, allocated, shard, capacity[shard] - remaining[shard]
                    )
                    remaining[shard] -= allocated
                    pending[bin_id] -= allocated
            pending = {bin_id: count for bin_id, count in pending.items() if count}
            step += 1


def _build_hash_ring(
    spark: SparkSession, n_shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the sorted node hashes and their shards. No node's hash depends on ``n_shards``."""
    nodes_df = spark.range(0, n_shards * virtual_nodes, 1, 1).selectExpr(
        f"xxhash64(id DIV {virtual_nodes}, id % {virtual_nodes})",
        f"id DIV {virtual_nodes}",
    )
    node_hashes, node_shards = zip(*sorted(nodes_df.collect()))
    return list(node_hashes), list(node_shards)


def _find_successor_node(hash_col: str, node_hashes: list[int]) -> Column:
    """Return the index of the first ring node at or after a hash, using binary search."""
    ring = from_json(lit(str(node_hashes)), "array<bigint>")
    strides = [1 << bit for bit in reversed(range(len(node_hashes).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        is_before_key = get(ring, index + stride - 1) < col(hash_col)
        return when(is_before_key, index + stride).otherwise(index)

    return aggregate(lit(strides), lit(0), advance) % len(node_hashes)
