"""Materialize intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession

from marketlake.sources import paths
from marketlake.sources.parquet import WriteResult, append_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the system temp directory."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def make_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return paths.make_temporary_folder(
        spark, get_checkpoint_dir(spark), f"marketlake-{label}"
    )


def materialize(rows: DataFrame, label: str, **totals: Column) -> WriteResult:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a checkpoint, a Parquet table allows downstream column pruning, and gives the optimizer
    its actual size instead of an estimate that compounds with every loop iteration.
    """
    return append_table(rows, make_scratch_folder(rows.sparkSession, label), **totals)


def release_materialized(materialized: WriteResult) -> None:
    """Delete the files of a materialized table. It must not be read afterwards."""
    paths.remove_temporary_folder(materialized.rows.sparkSession, materialized.location)
