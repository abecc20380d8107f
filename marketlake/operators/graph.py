"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and limits
recomputation after an executor loss to one iteration. A checkpoint is released as soon as the next
one is complete.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from marketlake.operators.groups import join_aggregate
from marketlake.sources.scratch import release_materialized, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given undirected edges (``a``, ``b``), map each ``node`` to the smallest node in its
    component, as ``root``. Root nodes themselves are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, and the neighbours of a
    high-degree node are only aggregated, never collected.
    """
    directed_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current = materialize(directed_df, "components")
    while True:
        relinked_df = _small_star(_large_star(current.rows.drop("moved")))
        previous = current
        current = materialize(relinked_df, "components", moved=count_if("moved"))
        release_materialized(previous)
        if not current.totals["moved"]:
            return current.rows.drop("moved")


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Given one ``parent`` per ``node``, add each node's ``root`` ancestor and its ``depth`` in
    hops. Both are null if the path leads into a cycle.

    Pointer jumping doubles the distance covered in each iteration. If an iteration resolves no
    path, all remaining paths lead into cycles, because any longer finite path would contain a
    subpath that resolves in that iteration.
    """
    initial_df = edges_df.selectExpr(
        "node", "parent", "parent AS root", "1L AS depth", "false AS ended"
    )
    current = materialize(initial_df, "roots", unended=count("*"))
    previous_unresolved = None
    while current.totals["unended"] not in (0, previous_unresolved):
        previous = current
        previous_unresolved = current.totals["unended"]
        current = materialize(
            _pointer_jump(current.rows), "roots", unended=expr("count_if(NOT ended)")
        )
        release_materialized(previous)
    return current.rows.selectExpr(
        "node",
        "parent",
        "if(ended, root, NULL) AS root",
        "if(ended, depth, NULL) AS depth",
    )


def _with_min_neighbour(edges_df: DataFrame, join_key: str) -> DataFrame:
    # Force a sort-merge join: stored edges compress so well that Spark would underestimate their
    # size and broadcast far too many nodes.
    min_neighbour_df = (
        edges_df.groupBy("node").agg(F.min("root").alias("smallest")).hint("merge")
    )
    return join_aggregate(
        edges_df, min_neighbour_df.withColumnRenamed("node", join_key), [join_key]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges_df, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    relinked_df = _with_min_neighbour(edges_df, "node").selectExpr(
        "if(root = smallest, node, root) AS node",
        "smallest AS root",
        "moved OR root != smallest AS moved",
    )
    return relinked_df.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def _pointer_jump(paths_df: DataFrame) -> DataFrame:
    ancestors_df = paths_df.selectExpr(
        "node AS root", "struct(root, depth, ended) AS ahead"
    )
    extended_df = (
        paths_df.filter("NOT ended")
        .join(ancestors_df, "root", "left")
        .selectExpr(
            "node",
            "parent",
            "coalesce(ahead.root, root) AS root",
            "depth + coalesce(ahead.depth, 0) AS depth",
            "coalesce(ahead.ended, true) AS ended",
        )
    )
    return paths_df.filter("ended").unionByName(extended_df)
