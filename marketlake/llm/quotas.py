"""Apply an allocation plan computed from a histogram to the underlying rows."""

from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit, pmod

from marketlake.functions.literals import literal_table
from marketlake.operators.groups import with_sequence

# Each bin is ranked across this many salted partitions, so a skewed bin is still parallelized.
_NUM_PARTITIONS = 1024


class Quota(NamedTuple):
    """Assigns the next ``size`` rows of a ``bin`` to ``target``, numbered from ``first_number``."""

    bin: int
    size: int
    target: int
    first_number: int


def assign_quotas(df: DataFrame, quotas: Iterable[Quota]) -> DataFrame:
    """Rank rows within each ``bin`` and add ``target`` and ``number`` from the matching quota.

    Rows with the same integer ``salt`` are ranked in a single task, sorted by ``order``. The result
    depends only on these three columns, not on the input partitioning. Quotas are broadcast, since
    their count scales with the number of bins rather than the number of rows.
    """
    bin_offsets, quota_rows = Counter(), []
    for quota in quotas:
        quota_rows.append({**quota._asdict(), "dealt": bin_offsets[quota.bin]})
        bin_offsets[quota.bin] += quota.size
    schema = ", ".join(f"{name} bigint" for name in [*Quota._fields, "dealt"])
    plan = df.sparkSession.range(0, 1, 1, 1).select(
        explode(literal_table(quota_rows, schema)).alias("quota")
    )
    ranked = with_sequence(
        df, ["bin"], "order", pmod("salt", lit(_NUM_PARTITIONS)), "salt"
    )
    offset = col("position") - 1 - col("quota.dealt")
    join_condition = (
        (col("bin") == col("quota.bin")) & (offset >= 0) & (offset < col("quota.size"))
    )
    return ranked.join(broadcast(plan), join_condition).select(
        *df.columns,
        "quota.target",
        (col("quota.first_number") + offset).alias("number"),
    )
