"""Directory layout and table paths of the data lake."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketlake.sources import paths
from marketlake.sources.scratch import make_scratch_folder


@dataclass(frozen=True)
class Lake:
    """A root directory with one subdirectory per layer. Jobs write only their own named tables."""

    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage for a run with disposable output."""
        return cls(make_scratch_folder(spark, "lake"))

    def bronze(self, *segments: str) -> str:
        """Return a path for raw provider responses and their provenance metadata."""
        return paths.join(self.root, "bronze", *segments)

    def silver(self, table: str) -> str:
        """Return the path of a unioned and deduplicated table."""
        return self._plain("silver", table)

    def gold(self, table: str) -> str:
        """Return the path of a dimension, fact or ratio table for analysts."""
        return self._plain("gold", table)

    def export(self, table: str) -> str:
        """Return the path of a table exported for external consumers."""
        return self._plain("exports", table)

    def keyed(self, layer: str, table: str) -> str:
        """Return a ``KeyedTable`` path, with no suffix because it is not readable as plain Parquet."""
        return paths.join(self.root, layer, table)

    def control(self, *segments: str) -> str:
        """Return a path for operational metadata: manifest, audit, quarantine, stream progress."""
        return paths.join(self.root, "control", *segments)

    def _plain(self, layer: str, table: str) -> str:
        return paths.join(self.root, layer, table + paths.PARQUET_SUFFIX)
