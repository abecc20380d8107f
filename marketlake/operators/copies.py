"""Deduplication optimized for tables with few duplicate rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from marketlake.functions.literals import quoted
from marketlake.sources.parquet import counted
from marketlake.sources.scratch import materialize

# IDs are checked in blocks of 8 consecutive values. Larger blocks would make the check cheaper,
# but each duplicate ID would flag more rows as duplicate candidates.
_BLOCK_BITS = 3


@dataclass(frozen=True)
class IdUniquenessCheck:
    """Counts of rows read, rows checked and duplicate candidates (``doubtful_rows``).

    Candidates are rows whose ``block`` is in ``doubtful_blocks``, or all rows if there are no IDs.
    """

    rows_read: int
    checked_rows: int
    doubtful_rows: int
    block: Column | None = None
    doubtful_blocks: DataFrame | None = None


def check_id_uniqueness(
    df: DataFrame,
    id_column: str = "row_id",
    within: Sequence[str] = (),
    wanted: Column | None = None,
) -> IdUniquenessCheck:
    """Find blocks of integer IDs that contain a null or duplicate. Uniqueness is scoped to the
    ``within`` columns. Rows that fail the ``wanted`` predicate are counted but not checked.
    """
    if dict(df.dtypes).get(id_column) not in ("int", "bigint"):
        row_count = df.count()
        return IdUniquenessCheck(row_count, row_count, row_count)
    block = struct(*map(quoted, within), shiftright(quoted(id_column), _BLOCK_BITS))
    group_key = block if wanted is None else when(wanted, block)
    blocks_df = df.groupBy(group_key.alias("_block")).agg(
        count("*").alias("size"), _all_ids_unique(id_column).alias("proven")
    )
    size = zeroifnull(F.sum("size"))
    checked_size = expr("zeroifnull(sum(if(_block IS NULL, 0, size)))")
    blocks_df, observation = counted(blocks_df, size=size, checked_size=checked_size)
    candidates = materialize(
        blocks_df.filter("_block IS NOT NULL AND NOT proven"), "ids", size=size
    )
    counts = (
        observation.get["size"],
        observation.get["checked_size"],
        candidates.totals["size"],
    )
    return IdUniquenessCheck(*counts, block, candidates.rows)


def drop_duplicate_rows(
    df: DataFrame, id_column: str = "row_id", ids: IdUniquenessCheck | None = None
) -> DataFrame:
    """Deduplicate on all columns. Pass ``ids`` to reuse a ``check_id_uniqueness`` result.

    Duplicate rows share an ID, so IDs are checked first. If every row has a unique integer ID, the
    input is returned in its original order without a shuffle. Otherwise only duplicate candidates
    are held in memory for comparison, while the other rows are streamed. If most rows are
    candidates, the split is not worth its cost and a plain ``distinct`` is used.
    """
    ids = ids or check_id_uniqueness(df, id_column)
    if not ids.doubtful_rows:
        return df
    if ids.doubtful_rows > ids.checked_rows / 2:
        return df.distinct()
    # Both joins reuse one shuffle of the input. Sort-merge joins would sort and buffer every row.
    candidate_blocks_df = ids.doubtful_blocks.select("_block").hint("shuffle_hash")
    join_condition = ids.block == col("_block")
    unique_df = _normalize_negative_zeros(
        df.join(candidate_blocks_df, join_condition, "left_anti")
    )
    return unique_df.union(
        df.join(candidate_blocks_df, join_condition, "left_semi").distinct()
    )


def _all_ids_unique(id_column: str) -> Column:
    """Return whether a block's IDs are all non-null and unique, aggregating them as a bitmask."""
    bitmask = expr(
        f"bit_or(shiftleft(1L, int({quoted(id_column)} & {2**_BLOCK_BITS - 1})))"
    )
    return zeroifnull(bit_count(bitmask)) == count("*")


def _normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Normalize -0.0 to 0.0, matching the behaviour of ``distinct``."""
    float_dtypes = {
        name: dtype for name, dtype in df.dtypes if dtype in ("float", "double")
    }
    return df.withColumns(
        {
            name: col(quoted(name)) + lit(0).cast(dtype)
            for name, dtype in float_dtypes.items()
        }
    )
