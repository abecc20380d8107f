"""Warehouse tables registered in the Spark catalog for SQL consumers."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from marketlake.functions.literals import quoted
from marketlake.operators.union import tagged_union
from marketlake.sources import paths
from marketlake.sources.parquet import WriteResult, counted, empty_table
from marketlake.sources.scratch import make_scratch_folder


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes the tables of one database, named ``database`` or ``catalog.database``."""

    spark: SparkSession
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, database: str, folder: str | None = None
    ) -> "Warehouse":
        """Open the database, creating it (in ``folder``, if given) if it does not exist."""
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
        params = {"name": database}
        if folder:
            statement += " LOCATION :folder"
            params["folder"] = paths.qualify_path(spark, folder)
        spark.sql(statement, args=params)
        return cls(spark, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty database on shared storage for a run with disposable output."""
        return cls.open(
            spark,
            f"marketlake_{uuid.uuid4().hex}",
            make_scratch_folder(spark, "warehouse"),
        )

    def names(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", args={"name": self.database}
        )
        return sorted(
            table.tableName for table in tables_df.collect() if not table.isTemporary
        )

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return self.spark.catalog.tableExists(self._full_name(table))

    def read(self, table: str, ticker: str | None = None) -> DataFrame:
        """Read a table, optionally filtered to one ticker."""
        df = self.spark.table(self._full_name(table))
        return df if ticker is None else df.filter(col("ticker") == ticker)

    def replace(self, table: str, df: DataFrame) -> WriteResult:
        """Create or overwrite a table with the data and schema of ``df``."""
        observed_df, observation = counted(df)
        observed_df.write.saveAsTable(self._full_name(table), mode="overwrite")
        return WriteResult(self._full_name(table), self.read(table), observation.get)

    def sizes(self, tables: Iterable[str] | None = None) -> DataFrame:
        """Return ``table_name``, ``row_count`` and ``column_count`` for ``tables`` (default: all)."""
        counts_by_table = {}
        for name in self.names() if tables is None else tables:
            df = self.read(name)
            column_count = lit(len(df.columns))
            counts_by_table[name] = df.agg(
                count("*").alias("row_count"), column_count.alias("column_count")
            )
        if not counts_by_table:
            return empty_table(
                self.spark, "table_name string, row_count bigint, column_count int"
            )
        return tagged_union(counts_by_table, "table_name")

    def _full_name(self, table: str) -> str:
        return f"{self.database}.{quoted(table)}"
