"""Split each key's sets into logical partitions of bounded size and group them for comparison.

Each row gets a comparison group id in the ``meeting`` column. Rows with the same key and group id
are co-located and sorted by the given columns. A set's partition is derived from a hash of its
``set_id``, so the assignment is deterministic across task retries.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from marketlake.operators.groups import with_group_aggregates


def group_within_partitions(
    df: DataFrame, key: str, n_partitions: Column, *sort_cols: str
) -> DataFrame:
    """Make each partition its own comparison group, so each row is shuffled only once."""
    return _repartition_and_sort(
        df.withColumn("meeting", _partition_id(n_partitions)), key, *sort_cols
    )


def group_partition_pairs(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Create a comparison group for every pair of partitions, unless both are settled.

    ``part`` is the row's own partition and ``other`` is the one it is paired with. The input must
    come from ``with_partition_counts``. A settled row is replicated once per open partition.
    """
    is_settled = col("settled")
    own_partition = col("part")
    other_partition = col("other")
    n_open = col("open_parts")
    n_settled = col("settled_parts")
    n_replicas = when(is_settled, n_open).otherwise(n_open + n_settled)
    paired_df = (
        df.withColumn(
            "part",
            when(is_settled, n_open + _partition_id(n_settled)).otherwise(
                _partition_id(n_open)
            ),
        )
        .withColumn("other", explode(sequence(lit(0), n_replicas - 1)))
        .withColumn(
            "meeting",
            greatest(own_partition, other_partition) * n_open
            + least(own_partition, other_partition),
        )
    )
    return _repartition_and_sort(paired_df, key, *sort_cols)


def with_partition_counts(
    df: DataFrame, key: str, count_partitions: Callable[[Column], Column]
) -> DataFrame:
    """Add each key's partition counts as ``open_parts`` and ``settled_parts``.

    ``settled`` rows need no further comparison with each other, so keys with only settled rows are
    dropped. ``count_partitions`` takes a condition and returns an aggregate expression for the
    number of partitions that the matching rows need.
    """
    is_settled = col("settled")
    aggregates = {
        "open_parts": count_partitions(~is_settled),
        "settled_parts": count_partitions(is_settled),
    }
    return with_group_aggregates(df.hint("merge"), [key], **aggregates).filter(
        "open_parts > 0"
    )


def _partition_id(n_partitions: Column) -> Column:
    return pmod(xxhash64("set_id"), n_partitions)


def _repartition_and_sort(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    return df.repartition(key, "meeting").sortWithinPartitions(
        key, "meeting", *sort_cols
    )
