"""Compute exact SHAP values for the predictions of a random forest regressor.

A feature outside the coalition is marginalized out by weighting each branch of a split by the
fraction of examples that took it (Lundberg, Erion and Lee, 2018). Each leaf then contributes its
value times one factor per feature: for a known feature, whether the example satisfies the leaf's
split conditions on it, and for an unknown feature, the fraction of examples that do. A leaf's
contribution to the SHAP values therefore depends only on which features satisfy their conditions,
giving 32 patterns for five features. These are precomputed, so explaining an example takes one
lookup per leaf.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pandas_udf, posexplode, struct
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlake.concurrency import run_concurrently
from marketlake.ml.features import EXAMPLE_KEY, FEATURES, SHORT_NAMES
from marketlake.ml.forests import IncomeForest
from marketlake.operators.bounded import top_n_rows
from marketlake.sources import paths
from marketlake.sources.scratch import make_scratch_folder

PHI_COLUMNS = tuple(f"phi_{name}" for name in SHORT_NAMES)

_FEATURE_BITS = 1 << np.arange(len(FEATURES), dtype=np.uint8)


@dataclass(frozen=True)
class _LeafPath:
    """A leaf covering the examples with ``low < x <= high`` for every feature. ``share`` holds, per
    feature, the product of the fractions of examples that followed this path at its splits.
    """

    value: float
    examples: int
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def compute_shap_values(forest: IncomeForest) -> DataFrame:
    """Return each example's label and prediction, along with the ``base_value`` and ``phi_``
    columns that sum to the prediction."""
    passthrough_columns = [*EXAMPLE_KEY, "net_income", "prediction"]
    if forest.model is None:
        zero_columns = (lit(0.0).alias(name) for name in ("base_value", *PHI_COLUMNS))
        return forest.predictions.select(*passthrough_columns, *zero_columns)
    leaves = _collect_forest_leaves(forest)
    base_value = float(sum(leaf.value * leaf.share.prod() for leaf in leaves))
    # The broadcast size depends only on the forest: about 4 MB for 100 trees of depth 5.
    shap_tables = forest.predictions.sparkSession.sparkContext.broadcast(
        _build_shap_tables(leaves)
    )

    @pandas_udf(StructType([StructField(name, DoubleType()) for name in PHI_COLUMNS]))
    def explain(features: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            _lookup_shap_values(features.to_numpy(), *shap_tables.value),
            columns=PHI_COLUMNS,
        )

    shap_df = forest.predictions.withColumn("phi", explain(struct(*FEATURES)))
    return shap_df.select(
        *passthrough_columns, lit(base_value).alias("base_value"), "phi.*"
    )


def rank_features(shap_df: DataFrame) -> DataFrame:
    """Rank the features by mean absolute SHAP value over all ``examples``."""
    means = (
        avg(F.abs(phi)).alias(feature) for feature, phi in zip(FEATURES, PHI_COLUMNS)
    )
    summary_df = shap_df.agg(count("*").alias("examples"), *means)
    importance_df = summary_df.unpivot(
        "examples", list(FEATURES), "feature", "mean_abs_phi"
    )
    ranked_df = top_n_rows(
        importance_df, len(FEATURES), "mean_abs_phi", ties=["feature"]
    )
    return ranked_df.select("feature", "mean_abs_phi", "place", "examples")


def read_trees(forest: IncomeForest) -> dict[int, dict[int, Row]]:
    """Return each tree's nodes by id (the root is 0). Spark exposes them only in a saved model."""
    spark = forest.predictions.sparkSession
    path = paths.join(make_scratch_folder(spark, "model"), "net_income")
    forest.model.save(path)
    trees = defaultdict(dict)
    for tree_id, node in spark.read.parquet(paths.join(path, "data")).collect():
        trees[tree_id][node.id] = node
    return trees


def _collect_forest_leaves(forest: IncomeForest) -> list[_LeafPath]:
    """Return the leaves of all trees, scaled so an example's leaf values sum to its prediction."""
    leaf_indices = vector_to_array(col("leaves"))
    assignments_df = forest.predictions.select(
        posexplode(leaf_indices).alias("tree", "leaf")
    )
    trees, leaf_counts = run_concurrently(
        assignments_df.sparkSession,
        lambda: read_trees(forest),
        lambda: sorted(assignments_df.groupBy("tree", "leaf").count().collect()),
    )
    leaves = []
    for tree_id, count_rows in itertools.groupby(leaf_counts, key=lambda row: row.tree):
        leaves += _collect_subtree_leaves(
            0, trees[tree_id], (row["count"] for row in count_rows), 1 / len(trees)
        )
    return leaves


def _collect_subtree_leaves(
    node_id: int,
    nodes: Mapping[int, Row],
    leaf_sizes: Iterator[int],
    tree_weight: float,
) -> list[_LeafPath]:
    """Return the leaves under a node from left to right. ``leaf_sizes`` must be in that order."""
    node, n_features = nodes[node_id], len(FEATURES)
    if node.leftChild < 0:
        bounds = np.full(n_features, -np.inf), np.full(n_features, np.inf)
        return [
            _LeafPath(
                node.prediction * tree_weight,
                next(leaf_sizes),
                *bounds,
                np.ones(n_features),
            )
        ]
    left = _collect_subtree_leaves(node.leftChild, nodes, leaf_sizes, tree_weight)
    right = _collect_subtree_leaves(node.rightChild, nodes, leaf_sizes, tree_weight)
    feature_idx = node.split.featureIndex
    threshold = node.split.leftCategoriesOrThreshold[0]
    left_fraction = sum(leaf.examples for leaf in left) / sum(
        leaf.examples for leaf in left + right
    )
    for leaf in left:
        leaf.high[feature_idx] = min(leaf.high[feature_idx], threshold)
        leaf.share[feature_idx] *= left_fraction
    for leaf in right:
        leaf.low[feature_idx] = max(leaf.low[feature_idx], threshold)
        leaf.share[feature_idx] *= 1 - left_fraction
    return left + right


def _build_shap_tables(
    leaves: list[_LeafPath],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the leaf bounds and the SHAP contributions indexed by leaf, pattern and feature."""
    leaf_values = np.array([leaf.value for leaf in leaves])
    fractions = np.array([leaf.share for leaf in leaves])
    coalitions = (np.arange(2 ** len(FEATURES))[:, None] & _FEATURE_BITS) > 0
    # Each leaf's value for each coalition, assuming all known features satisfy its conditions.
    coalition_values = leaf_values[:, None] * np.where(
        coalitions, 1.0, fractions[:, None, :]
    ).prod(axis=2)
    all_satisfied = (coalitions[:, None, :] >= coalitions).all(axis=2)
    weights = np.array([_coalition_weights(coalition) for coalition in coalitions])
    contributions = np.tensordot(
        coalition_values, all_satisfied[:, :, None] * weights, axes=(1, 1)
    )
    lows = np.array([leaf.low for leaf in leaves])
    highs = np.array([leaf.high for leaf in leaves])
    # Set features that are not on a leaf's path to exactly 0 to remove floating-point error.
    is_on_path = np.isfinite(lows) | np.isfinite(highs)
    return lows, highs, np.where(is_on_path[:, None, :], contributions, 0.0)


def _coalition_weights(coalition: np.ndarray) -> list[float]:
    """Return a coalition's Shapley weight per feature: positive for members, otherwise negative."""
    n_features = len(coalition)
    n_members = int(coalition.sum())
    return [
        (1 if is_member else -1)
        / (n_features * math.comb(n_features - 1, n_members - int(is_member)))
        for is_member in coalition
    ]


def _lookup_shap_values(
    examples: np.ndarray, lows: np.ndarray, highs: np.ndarray, contributions: np.ndarray
) -> np.ndarray:
    # Splits are chosen from a few dozen thresholds, so many leaves share an interval.
    @cache
    def get_pattern_bit(feature_idx: int, low: float, high: float) -> np.ndarray:
        return (
            (examples[:, feature_idx] > low) & (examples[:, feature_idx] <= high)
        ) * _FEATURE_BITS[feature_idx]

    shap_values = np.zeros(examples.shape)
    for low, high, leaf_contributions in zip(
        lows.tolist(), highs.tolist(), contributions
    ):
        pattern = sum(map(get_pattern_bit, range(len(FEATURES)), low, high))
        shap_values += leaf_contributions.take(pattern, axis=0)
    return shap_values
