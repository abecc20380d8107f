"""Named queries that run the ML models on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from marketlake.analytics.ratios import to_canonical_series
from marketlake.concurrency import run_concurrently
from marketlake.ml import (
    DEFAULT_SEED,
    attribution,
    forests,
    silhouette,
)
from marketlake.plans.inputs import read_lines_and_rules
from marketlake.sources.raw import read_raw
from marketlake.sources.scratch import materialize
