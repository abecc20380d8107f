"""Random forests for net income regression and financial soundness classification."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit

from marketlake.functions.literals import literal_table
from marketlake.functions.numbers import as_percent
from marketlake.ml import DEFAULT_SEED
from marketlake.ml.estimators import ForestClassifier, ForestRegressor
from marketlake.ml.features import (
    EXAMPLE_KEY,
    FEATURES,
    training_vectors,
    with_feature_vector,
)
from marketlake.sources.parquet import empty_table
from marketlake.sources.scratch import materialize

NUM_TREES = 100
INCOME_MAX_DEPTH = 5
MIN_INCOME_EXAMPLES = 5

SOUND_DEBT_BELOW, SOUND_ROE_PERCENT_ABOVE = 2, 12
MIN_SOUNDNESS_EXAMPLES = 11

# Deep trees and fine bins let the classifier fit the hard thresholds that define the label.
_SOUNDNESS_DEPTH, _SOUNDNESS_BINS = 12, 128


@dataclass(frozen=True)
class IncomeForest:
    """The fitted model and its training examples with ``prediction`` and ``leaves`` columns.
    With too few examples, ``predictions`` is empty and ``model`` is None."""

    predictions: DataFrame
    model: RandomForestRegressionModel | None


def fit_income_forest(examples_df: DataFrame, seed: int = DEFAULT_SEED) -> IncomeForest:
    """Fit a random forest regressor for ``net_income`` on the five features, using all examples."""
    training = materialize(examples_df, "examples")
    if training.written < MIN_INCOME_EXAMPLES:
        return IncomeForest(
            training.rows.limit(0).withColumn("prediction", lit(0.0)), None
        )
    model = ForestRegressor(
        labelCol="net_income",
        leafCol="leaves",
        numTrees=NUM_TREES,
        maxDepth=INCOME_MAX_DEPTH,
        featureSubsetStrategy="all",
        seed=seed,
    ).fit(training_vectors(training, *EXAMPLE_KEY))
    return IncomeForest(model.transform(with_feature_vector(training.rows)), model)


def is_sound() -> Column:
    """Return whether a company has low debt-to-equity and a high return on equity."""
    has_low_debt = col("debt_to_equity") < SOUND_DEBT_BELOW
    return has_low_debt & (as_percent("roe") > SOUND_ROE_PERCENT_ABOVE)


def compute_soundness_importances(
    features_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each feature's Gini importance in the soundness classifier, along with the counts
    of ``examples`` and ``positives`` and the training ``accuracy``."""
    training = materialize(
        features_df.withColumn("label", is_sound().cast("double")), "examples"
    )
    if training.written < MIN_SOUNDNESS_EXAMPLES:
        return empty_table(
            features_df.sparkSession,
            "feature string, importance double, examples bigint, positives bigint, accuracy double",
        )
    model = fit_soundness_forest(training_vectors(training, "ticker"), seed)
    importances = literal_table(
        (
            {"feature": feature, "importance": importance}
            for feature, importance in zip(
                FEATURES, model.featureImportances.toArray().tolist()
            )
        ),
        "feature string, importance double",
    )
    metrics_df = model.transform(with_feature_vector(training.rows)).selectExpr(
        "count(*) AS examples",
        "count_if(label = 1) AS positives",
        "avg(int(prediction = label)) AS accuracy",
    )
    return metrics_df.select(inline(importances), "*")


def fit_soundness_forest(
    training_df: DataFrame, seed: int = DEFAULT_SEED
) -> RandomForestClassificationModel:
    """Fit a random forest classifier on the ``features`` and ``label`` columns."""
    return ForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=_SOUNDNESS_DEPTH,
        maxBins=_SOUNDNESS_BINS,
        featureSubsetStrategy=str(math.isqrt(len(FEATURES))),
        seed=seed,
    ).fit(training_df)
