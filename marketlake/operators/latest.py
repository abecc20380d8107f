"""Select the latest or earliest rows per key.

These operators use an aggregate rather than a window. Partial aggregation reduces each task's
input to one row per key before the shuffle, so a hot key costs no more than any other. Nulls sort
lowest, and remaining ties are broken deterministically by the selected column values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from marketlake.functions.literals import ColumnOrName, quoted

# Later raw rows supersede earlier ones, ordered by fetch time and then by arrival.
FETCH_ORDER = ("retrieved_at", "row_id")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of the last row per key by ``order_by``."""
    return _select_one_per_key(F.max, df, keys, order_by, columns)


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of the first row per key by ``order_by``."""
    return _select_one_per_key(F.min, df, keys, order_by, columns)


def latest_rows_with_ties(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    key_filter_df: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Return all rows tied for the latest ``order_by`` value per non-null key, e.g. a whole fetch.

    ``key_filter_df`` restricts the result to its keys. It is joined to the per-key aggregate, so
    the input rows are shuffled only once, on the keys alone, and are not sorted. Deduplicating,
    via ``distinct`` or downstream, reuses that shuffle; in that case a hot key is split only if
    ``session.SKEW_JOIN_SETTINGS`` is applied.
    """
    # Grouping by a struct forces separate shuffles for the join, which it needs to split a hot key.
    group_key = struct(*keys).alias("_group")
    sort_key = struct(*order_by)
    latest_df = df.groupBy(group_key).agg(F.max(sort_key).alias("_latest"))
    if key_filter_df is not None:
        latest_df = latest_df.join(
            key_filter_df.select(group_key), "_group", "left_semi"
        )
    latest_df = latest_df.select("_group.*", "_latest").hint("shuffle_hash")
    # No row exceeds the maximum, so >= acts as ==, which would add the sort key to the shuffle key.
    result_df = (
        df.join(latest_df, list(keys))
        .filter(sort_key >= col("_latest"))
        .drop("_latest")
    )
    return result_df.distinct() if distinct else result_df


def _select_one_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    order_by = [name for name in order_by if name not in keys]
    fields = ", ".join(map(quoted, dict.fromkeys([*order_by, *columns])))
    agg_df = df.groupBy(*keys).agg(agg_func(expr(f"struct({fields})")).alias("_chosen"))
    return agg_df.select(*keys, *(f"_chosen.{quoted(name)}" for name in columns))
