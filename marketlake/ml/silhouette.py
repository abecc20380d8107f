"""Euclidean silhouette scores for measuring cluster separation (Rousseeuw, 1987).

Spark's evaluator uses squared distances, which gives a different score, and the exact definition
requires all pairwise distances. This module approximates it by summarizing each cluster as small
cells (micro-clusters), each with a size, centroid and variance. Every point contributes to a cell
and is scored against all cells, so the cost is linear and no sampling is needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, avg, broadcast, count, expr, inline, pandas_udf
from pyspark.sql.types import DoubleType

from marketlake.concurrency import run_concurrently
from marketlake.ml import DEFAULT_SEED
from marketlake.ml.clusters import (
    MAX_CLUSTERS,
    MIN_CLUSTERS,
    count_distinct_points,
    fit_k_means,
    mean_point,
)
from marketlake.ml.features import FEATURES, Points
from marketlake.sources.parquet import empty_table
from marketlake.sources.scratch import materialize

NUM_CELLS = 256

# The cell model need not converge, but initialization needs enough steps to pick centroids
# other than the most extreme outliers.
_CELL_KMEANS_PARAMS = {"maxIter": 3, "initSteps": MAX_CLUSTERS}


@dataclass(frozen=True)
class _Cells:
    """Per-cell statistics for one clustering, stored as parallel arrays."""

    cluster: np.ndarray
    size: np.ndarray
    centre: np.ndarray
    variance: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[Row]) -> "_Cells":
        return cls(
            *(np.array([row[field.name] for row in rows]) for field in fields(cls))
        )

    def silhouettes(self, points: np.ndarray, labels: np.ndarray) -> np.ndarray:
        num_dims = points.shape[1]
        sq_distances = sum(
            (points[:, [i]] - self.centre[:, i]) ** 2 for i in range(num_dims)
        )
        # Variance along the point-to-centroid axis averages out; only the orthogonal component
        # increases the mean distance.
        distances = np.sqrt(sq_distances + self.variance * (1 - 1 / num_dims))
        clusters = np.unique(self.cluster)
        weights = self.size[:, None] * (self.cluster[:, None] == clusters)
        distance_sums = distances @ weights
        cluster_sizes = weights.sum(axis=0)

        is_member = labels[:, None] == clusters
        num_peers = is_member @ cluster_sizes - 1
        intra_dist = distance_sums[is_member] / np.maximum(num_peers, 1)
        inter_dist = np.where(is_member, np.inf, distance_sums / cluster_sizes).min(
            axis=1
        )
        return np.where(
            num_peers > 0,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0.0,
        )


def mean_silhouettes(assignments_df: DataFrame) -> DataFrame:
    """Return the mean ``silhouette`` per ``k``, given ``k``, ``cluster``, ``cell`` and ``point``."""
    variance = expr(" + ".join(f"var_pop(point[{i}])" for i in range(len(FEATURES))))
    # Safe to collect: at most NUM_CELLS rows per cluster, regardless of the number of companies.
    cell_stats = (
        assignments_df.groupBy("k", "cluster", "cell")
        .agg(
            count("*").alias("size"),
            mean_point().alias("centre"),
            variance.alias("variance"),
        )
        .collect()
    )
    cells_by_k = {
        k: _Cells.of([c for c in cell_stats if c.k == k])
        for k in {cell.k for cell in cell_stats}
    }

    @pandas_udf(DoubleType())
    def silhouette_udf(k: pd.Series, cluster: pd.Series, point: pd.Series) -> pd.Series:
        scores, points = np.zeros(len(k)), np.stack(point)
        for k_value, indices in k.groupby(k).indices.items():
            scores[indices] = cells_by_k[k_value].silhouettes(
                points[indices], cluster.to_numpy()[indices]
            )
        return pd.Series(scores)

    return assignments_df.groupBy("k").agg(
        avg(silhouette_udf("k", "cluster", "point")).alias("silhouette")
    )


def sweep_clusters(points: Points, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return each ticker's ``cluster`` for every candidate ``k`` below the distinct point count,
    with the ``silhouette`` of that ``k`` (-1 to 1; higher means better-separated clusters).
    """
    spark = points.rows.sparkSession
    k_values = range(MIN_CLUSTERS, min(MAX_CLUSTERS + 1, count_distinct_points(points)))
    if not k_values:
        return empty_table(
            spark, "k int, ticker string, cluster int, silhouette double"
        )

    cell_kmeans = KMeans(k=NUM_CELLS, seed=seed, **_CELL_KMEANS_PARAMS)
    fit_tasks = (partial(fit_k_means, points, k, seed) for k in k_values)
    cell_model, *models = run_concurrently(
        spark, lambda: cell_kmeans.fit(points.vectors), *fit_tasks
    )
    predictions_df = cell_model.setPredictionCol("cell").transform(points.vectors)
    for k, model in zip(k_values, models):
        predictions_df = model.setPredictionCol(f"of_{k}").transform(predictions_df)
    labels = array(*(expr(f"struct({k} AS k, of_{k} AS cluster)") for k in k_values))
    assignments_df = materialize(
        predictions_df.select("ticker", "point", "cell", inline(labels)), "clusters"
    ).rows
    # Broadcast the scores, which have only one row per k.
    scored_df = assignments_df.join(broadcast(mean_silhouettes(assignments_df)), "k")
    return scored_df.select("k", "ticker", "cluster", "silhouette")
