"""Audit table with one row per job run, whether it succeeded or failed."""

import uuid
from collections.abc import Mapping
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, current_timestamp, lit

from marketlake.sources.lake import Lake
from marketlake.sources.parquet import append_table

RUN_AUDIT = "run_audit"


class RunAudit:
    """Audit logger for a single job invocation, which may load several run dates."""

    def __init__(self, spark: SparkSession, lake: Lake, job: str) -> None:
        self.spark, self.lake, self.job = spark, lake, job
        self.start_id = uuid.uuid4().hex
        self.started_at = datetime.now(timezone.utc)

    def succeeded(self, runs_df: DataFrame, errors: Mapping[str, str]) -> DataFrame:
        """Record successful runs with their ``run_date``, ``records_in`` and ``records_out``, plus
        any non-fatal errors. Return the new audit rows."""
        return self._append(runs_df, "success", errors)

    def failed(self, errors: Mapping[str, str]) -> None:
        """Record a failed run that produced no output."""
        self._append(self.single_run(self.started_at.date(), None, 0), "failed", errors)

    def single_run(
        self, run_date: date, records_in: int | None, records_out: int
    ) -> DataFrame:
        """Build the one-row ``runs_df`` for a job that loads a single date."""
        return self.spark.sql(
            "SELECT ? AS run_date, bigint(?) AS records_in, bigint(?) AS records_out",
            args=[run_date, records_in, records_out],
        )

    def _append(
        self, runs_df: DataFrame, status: str, errors: Mapping[str, str]
    ) -> DataFrame:
        audit_df = runs_df.select(
            concat_ws("_", lit(self.start_id), "run_date").alias("run_id"),
            lit(self.job).alias("job"),
            "run_date",
            lit(self.started_at).alias("started_at"),
            current_timestamp().alias("finished_at"),
            lit(status).alias("status"),
            "records_in",
            "records_out",
            lit(len(errors)).alias("errors"),
            lit("; ".join(f"{name}: {error}" for name, error in errors.items())).alias(
                "notes"
            ),
        )
        write_result = append_table(audit_df, self.lake.control(RUN_AUDIT))
        return write_result.rows.filter(col("run_id").startswith(self.start_id))
