"""Spark ML random forests that work around two issues in the Spark 4.1 Python wrappers.

A wrapped model fetches all of its trees from the JVM when listing its parameters. For 100 trees,
this takes longer than fitting a small forest. Making ``trees`` a plain property avoids the fetch.
"""

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor


class _RegressionModel(RandomForestRegressionModel):
    @property
    def trees(self) -> list:
        return super().trees


class _ClassificationModel(RandomForestClassificationModel):
    @property
    def trees(self) -> list:
        return super().trees


class ForestRegressor(RandomForestRegressor):
    """``RandomForestRegressor`` whose model loads its trees lazily."""

    def _create_model(self, java_model: JavaObject) -> RandomForestRegressionModel:
        return _RegressionModel(java_model)


class ForestClassifier(RandomForestClassifier):
    """``RandomForestClassifier`` whose model loads its trees lazily and has no training summary.
    The summary references the session, so once the session has observed metrics, it would prevent
    the model from being serialized to executors."""

    def _create_model(self, java_model: JavaObject) -> RandomForestClassificationModel:
        return _ClassificationModel(java_model.copy(self._empty_java_param_map()))
