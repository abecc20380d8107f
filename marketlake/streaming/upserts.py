"""Streaming upserts into keyed tables with exactly-once semantics."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlake.session import session_defaults
from marketlake.sources.keyed import KeyedTableSpec, KeyedTable
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import empty_table

# Without a watermark, state is never evicted: keep it off-heap and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TableStream:
    """A running streaming query and its target table."""

    query: StreamingQuery
    table: KeyedTable
    schema: StructType

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then return the table, which is empty if no data arrived."""
        self.query.awaitTermination()
        if not self.table.exists():
            return empty_table(self.table.spark, self.schema)
        return self.table.read()


def start_upsert_stream(
    df: DataFrame,
    table_spec: KeyedTableSpec,
    lake: Lake,
    trigger_interval: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> TableStream:
    """Upsert each micro-batch into a table, after applying ``transform``. The query runs every
    ``trigger_interval`` if one is given; otherwise it processes all available data and stops.

    On restart, Spark replays the uncommitted micro-batch from its checkpoint in the lake.
    Upserts are idempotent, so no rows are lost or duplicated.
    """
    table = table_spec.open(df.sparkSession, lake)
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", lake.control("streams", table_spec.name))
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(lambda batch_df, _: table.upsert(transform(batch_df)))
    )
    schema = transform(empty_table(df.sparkSession, df.schema)).schema
    # A streaming query copies the session configuration when it starts.
    with _STREAM_START_LOCK, session_defaults(df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return TableStream(writer.start(), table, schema)
