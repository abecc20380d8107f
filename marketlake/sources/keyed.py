"""Merge-on-read upserts for plain Parquet, which Spark cannot update in place."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from marketlake.operators.latest import latest_per_key
from marketlake.sources import paths
from marketlake.sources.lake import Lake
from marketlake.sources.parquet import append_table

_VERSION, _PART = "upsert", "upsert_part"
_FEW_CHANGES, _TOO_MANY_CHANGES = 8, 64

# Commit markers, and how many of a partition's earlier folders stay live after each (None = all).
_CHANGES = "_CHANGES"
_MERGED_CHANGES = "_MERGED_CHANGES"
_SNAPSHOT = "_SNAPSHOT"
_FOLDER_RETENTION = {_CHANGES: None, _MERGED_CHANGES: 1, _SNAPSHOT: 0}


class KeyedTable:
    """A merge-on-read table with one row per key. Supports only one writer at a time.

    Each upsert writes its batch to a new version folder and commits it with a marker file.
    Existing files are immutable, so an interrupted write loses no data, and write cost scales with
    the batch size rather than the table size. Reads return the latest row per key by ``order``,
    then by version. Without ``order`` the last write wins; with it, a late-arriving older row does
    not replace a newer one.

    ``partition`` is a SQL expression over the keys, such as a year. Each partition has its own
    base snapshot and deltas, and is merged and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.order = order
        self.partition = partition
        self._size_of = cache(partial(paths.size_in_bytes, spark))
        self._parts_of = cache(self._list_parts)

    def exists(self) -> bool:
        """Return whether any upsert has been committed."""
        return bool(self._markers())

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later upserts."""
        if not (partitions := self._live_folders()):
            raise FileNotFoundError(f"no table at {self.path}")
        compacted_folders = [folders[0] for folders in partitions if len(folders) == 1]
        changed_partitions = [folders for folders in partitions if len(folders) > 1]
        if not changed_partitions:
            return self._scan(compacted_folders).drop(_VERSION)
        merged_df = self._merge(changed_partitions)
        return (
            self._scan(compacted_folders).drop(_VERSION).unionByName(merged_df)
            if compacted_folders
            else merged_df
        )

    def upsert(self, df: DataFrame) -> int:
        """Upsert rows by key, creating the table if needed, and return the batch's distinct key count.

        A partition is compacted once its deltas are as large as its base, which keeps compaction
        cost proportional to the ingested data. When many small deltas accumulate, they are merged
        with each other without rewriting the base.
        """
        is_initial_load = not self.exists()
        deduplicated_df = latest_per_key(df, self.keys, self.order).select(df.columns)
        rows_written = self._write(
            deduplicated_df, _SNAPSHOT if is_initial_load else _CHANGES
        )
        candidates = [
            folders for folders in self._live_folders() if len(folders) > _FEW_CHANGES
        ]
        if to_compact := [
            folders for folders in candidates if self._is_outweighed(*folders)
        ]:
            self._write(self._merge(to_compact), _SNAPSHOT)
        if fragmented := [
            f for f in candidates if f not in to_compact and len(f) > _TOO_MANY_CHANGES
        ]:
            self._write(self._latest(self._changes(fragmented)), _MERGED_CHANGES)
        return rows_written

    def compact(self) -> None:
        """Rewrite each partition that has deltas into a new base, so reads need no join."""
        if changed_partitions := [
            folders for folders in self._live_folders() if len(folders) > 1
        ]:
            self._write(self._merge(changed_partitions), _SNAPSHOT)

    def superseded_folders(self) -> list[str]:
        """Return the folders replaced by compaction, which a retention job may delete."""
        live_folders = {
            folder for folders in self._live_folders() for folder in folders
        }
        committed_folders = (
            folder
            for version in self._markers()
            for folder in self._parts_of(version).values()
        )
        return [folder for folder in committed_folders if folder not in live_folders]

    def _merge(self, partitions: Collection[list[str]]) -> DataFrame:
        """Merge deltas into their bases, deduplicating only the changed keys.

        As long as Spark can broadcast the changed keys, the bases are not shuffled.
        """
        base_df = self._scan(folders[0] for folders in partitions)
        delta_df = self._changes(partitions)
        changed_keys_df = delta_df.select(struct(*self.keys).alias("_changed"))
        join_condition = struct(*self.keys) == col("_changed")
        candidates_df = base_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).unionByName(delta_df, True)
        unchanged_df = base_df.join(changed_keys_df, join_condition, "left_anti").drop(
            _VERSION
        )
        return unchanged_df.unionByName(self._latest(candidates_df), True)

    def _latest(self, df: DataFrame) -> DataFrame:
        columns = [name for name in df.columns if name != _VERSION]
        return latest_per_key(df, self.keys, [*self.order, _VERSION]).select(columns)

    def _changes(self, partitions: Collection[list[str]]) -> DataFrame:
        return self._scan(folder for folders in partitions for folder in folders[1:])

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        return (
            self.spark.read.option("basePath", self.path).parquet(*folders).drop(_PART)
        )

    def _is_outweighed(self, base_folder: str, *delta_folders: str) -> bool:
        return sum(map(self._size_of, delta_folders)) >= self._size_of(base_folder)

    def _write(self, df: DataFrame, marker: str) -> int:
        version_folders = paths.matching(self.spark, self.path, f"{_VERSION}=*")
        folder = self._folder(max(map(_parse_version, version_folders), default=0) + 1)
        if self.partition is None:
            rows_written = append_table(df, folder).written
        else:
            partitioned_df = df.withColumn(_PART, expr(self.partition))
            rows_written = append_table(partitioned_df, folder, [_PART]).written
            if not rows_written and marker == _SNAPSHOT:
                # Write an empty file so that an empty table still has a schema.
                append_table(df.limit(0), paths.join(folder, f"{_PART}=0"))
        if rows_written or marker == _SNAPSHOT:
            paths.write_text(self.spark, paths.join(folder, marker), "")
        return rows_written

    def _live_folders(self) -> list[list[str]]:
        """Return each partition's base folder followed by its delta folders."""
        folders_by_partition = defaultdict(list)
        for version, marker in self._markers().items():
            for partition, folder in self._parts_of(version).items():
                folders_by_partition[partition] = [
                    *folders_by_partition[partition][: _FOLDER_RETENTION[marker]],
                    folder,
                ]
        return list(folders_by_partition.values())

    def _markers(self) -> dict[int, str]:
        pattern = f"{_VERSION}=*/{{{','.join(_FOLDER_RETENTION)}}}"
        commits = (
            name.split("/") for name in paths.matching(self.spark, self.path, pattern)
        )
        return dict(
            sorted((_parse_version(folder), marker) for folder, marker in commits)
        )

    def _list_parts(self, version: int) -> dict[str, str]:
        folder = self._folder(version)
        partition_names = paths.matching(self.spark, folder, f"{_PART}=*")
        if bool(partition_names) != bool(self.partition):
            raise ValueError(f"{folder} was written with another partitioning")
        return {name: paths.join(folder, name) for name in partition_names} or {
            "": folder
        }

    def _folder(self, version: int) -> str:
        return paths.join(self.path, f"{_VERSION}={version}")


@dataclass(frozen=True)
class KeyedTableSpec:
    """A keyed table's location, keys, ordering and partitioning, shared by writer and readers."""

    layer: str
    name: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    partition: str | None = None

    def open(self, spark: SparkSession, lake: Lake) -> KeyedTable:
        """Open the table in the given lake."""
        path = lake.keyed(self.layer, self.name)
        return KeyedTable(spark, path, self.keys, self.order, self.partition)


def _parse_version(folder_name: str) -> int:
    return int(folder_name.removeprefix(f"{_VERSION}="))
