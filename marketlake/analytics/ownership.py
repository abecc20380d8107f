"""Direct shareholdings and ultimate parent resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, lower

from marketlake.functions.text import NOT_AVAILABLE, trim_to_null
from marketlake.operators.graph import resolve_roots
from marketlake.operators.groups import join_aggregate, with_group_aggregates
from marketlake.operators.latest import latest_per_key, latest_rows_with_ties

MAJORITY_THRESHOLD = 0.5


def get_latest_holdings(shareholders: DataFrame) -> DataFrame:
    """Return each holder's stake from a company's latest fetch. ``slice`` is that stake as a
    fraction of all reported stakes in the company."""
    stakes = (
        latest_rows_with_ties(shareholders, ["ticker"], ["retrieved_at"])
        .filter("share_own_percent > 0")
        .select("row_id", "ticker", "share_holder", "share_own_percent")
        .distinct()
        .groupBy("ticker", coalesce("share_holder", lit(NOT_AVAILABLE)).alias("holder"))
        .agg(F.sum("share_own_percent").alias("own_percent"))
    )
    return with_group_aggregates(
        stakes, ["ticker"], listed=F.sum("own_percent")
    ).selectExpr("ticker", "holder", "own_percent", "own_percent / listed AS slice")


def find_listed_parents(shareholders: DataFrame, overviews: DataFrame) -> DataFrame:
    """Return the ``parent`` of each company that is majority-owned by another listed company.

    The holder's name is the only available join key. Names that map to more than one ticker are
    ambiguous and are excluded.
    """
    name_lookup = (
        overviews.groupBy(lower(trim_to_null("organ_name_vci")).alias("name"))
        .agg(F.min("ticker").alias("parent"), F.max("ticker").alias("other"))
        .filter("name IS NOT NULL AND parent = other")
    )
    top_holders = latest_per_key(
        shareholders.withColumn("earliness", bitwise_not("row_id")),
        ["ticker"],
        ["retrieved_at", "share_own_percent", "earliness"],
        ["share_holder", "share_own_percent"],
    )
    majority_owned = top_holders.filter(
        col("share_own_percent") > MAJORITY_THRESHOLD
    ).select("ticker", lower(trim_to_null("share_holder")).alias("name"))
    parents = join_aggregate(majority_owned, name_lookup, ["name"])
    return parents.filter("parent != ticker").select("ticker", "parent")


def resolve_ultimate_parents(parents: DataFrame) -> DataFrame:
    """Resolve each ownership chain to its root. Cycles have none and are flagged ``circular``."""
    return resolve_roots(parents.withColumnRenamed("ticker", "node")).selectExpr(
        "node AS ticker",
        "parent",
        "root AS ultimate_parent",
        "int(depth) AS depth",
        "root IS NULL AS circular",
    )
