"""A versioned Parquet table that supports upserts without rewriting existing data."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notegauge.operators.joins import null_safe_join
from notegauge.sources import files
from notegauge.sources.scratch import is_broadcastable

DEFAULT_BUCKETS = 16


class KeyedTable:
    """A merge-on-read table keyed by ``key``, where each version stores only the changed keys.

    Reads return each key's rows from the latest version containing that key. A version becomes
    visible once its write is committed, and rewriting it overwrites it, so batch replays are
    idempotent. ``compact`` merges the versions into a snapshot, after which the older directories
    are no longer read.

    Each version is hash-partitioned into ``buckets`` directories on the first key column, so key
    lookups read only the matching buckets. The bucket count is fixed by the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = 1
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.key = list(key)
        self._buckets = buckets
        self._layout_file = files.join_path(self.path, "layout.json")
        self._written: set[str] = set()

    def latest_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max([-1, *self._finished("*")])

    def upsert(
        self, version: int, df: DataFrame, clear: DataFrame | None = None
    ) -> DataFrame:
        """Replace the rows of every key in ``df`` and return the written rows.

        Keys that are in ``clear`` but not in ``df`` are deleted.
        """
        changes_df = df.withColumn("_live", F.lit(True))
        if clear is not None:
            tombstones_df = clear.select(*self.key, F.lit(False).alias("_live"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_version", F.lit(version).cast("bigint"))
        return (
            self._write("changes", version, changes_df)
            .where("_live")
            .select(*df.columns)
        )

    def read(
        self, keys: DataFrame | None = None, up_to: int | None = None
    ) -> DataFrame | None:
        """Read the table as of version ``up_to``, optionally filtered to ``keys``.

        Returns None if nothing had been written by that version.
        """
        paths = self._paths(up_to)
        if not paths:
            return None
        if keys is not None:
            current_df = self._newest(
                self._matching(self._near(self._load(*paths), keys), keys)
            )
        elif len(paths) == 1:
            current_df = self._load(*paths)
        elif is_broadcastable(changes_df := self._load(*paths[1:])):
            # Drop the few changed keys with a broadcast anti join to avoid shuffling the base data.
            unchanged_df = self._matching(self._load(paths[0]), changes_df, "left_anti")
            current_df = unchanged_df.union(self._newest(changes_df))
        else:
            current_df = self._newest(self._load(*paths))
        return current_df.where("_live").drop("_live", "_version", "_bucket")

    def scan(self, keys: DataFrame, up_to: int) -> DataFrame:
        """Return all rows for ``keys`` without shuffling the table.

        The result includes superseded rows and may include rows for other keys.
        """
        pruned_df = self._near(self._load(*self._paths(up_to)), keys)
        filtered_df = (
            self._matching(pruned_df, keys) if is_broadcastable(keys) else pruned_df
        )
        return filtered_df.where("_live").drop("_live", "_version", "_bucket")

    def compact(self, up_to: int | None = None) -> None:
        """Write a snapshot and delete the ``superseded`` directories written by this instance."""
        version = self.latest_version() if up_to is None else up_to
        if version >= 0 and version not in self._finished("snapshot"):
            metadata = {"_live": F.lit(True), "_version": F.lit(version).cast("bigint")}
            self._write(
                "snapshot", version, self.read(up_to=version).withColumns(metadata)
            )
        for path in self._written.intersection(self.superseded()):
            file_system, hadoop_path = files.get_filesystem_and_path(self.spark, path)
            file_system.delete(hadoop_path, True)
            self._written.remove(path)

    def superseded(self) -> list[str]:
        """Return the directories that are no longer needed, even to replay the last batch."""
        snapshots = self._finished("snapshot")
        base = max(sorted(snapshots)[:-1], default=-1)
        changes = [
            path
            for version, path in self._finished("changes").items()
            if version <= base
        ]
        return changes + [path for version, path in snapshots.items() if version < base]

    def _paths(self, up_to: int | None) -> list[str]:
        """Return the last snapshot and subsequent change paths as of ``up_to`` (default: latest)."""
        up_to = self.latest_version() if up_to is None else up_to
        snapshots = {
            v: path for v, path in self._finished("snapshot").items() if v <= up_to
        }
        base = max(snapshots, default=-1)
        changes = [
            path for v, path in self._finished("changes").items() if base < v <= up_to
        ]
        return [snapshots[base], *changes] if snapshots else changes

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_version"))
        )
        return df.withColumn("_age", version_rank).where("_age = 1").drop("_age")

    def _near(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        """Prune to the keys' buckets and add a key range filter for Parquet predicate pushdown."""
        key_col = F.col(self.key[0]).cast(df.schema[self.key[0]].dataType)
        stats_df = keys.agg(
            F.min(key_col), F.max(key_col), F.collect_set(self._bucket(key_col))
        )
        min_key, max_key, bucket_ids = stats_df.first()
        in_range = key_col.isNull() | key_col.between(min_key, max_key)
        return df.where(F.col("_bucket").isin(bucket_ids) & in_range)

    def _matching(
        self, df: DataFrame, keys: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        keys_df = keys.select(*self.key)
        keys_df = (
            F.broadcast(keys_df) if is_broadcastable(keys_df) else keys_df.distinct()
        )
        return null_safe_join(df, keys_df, self.key, how)

    def _layout(self) -> dict:
        return json.loads(files.read_text(self.spark, self._layout_file))

    def _bucket(self, key_col: Column) -> Column:
        return F.pmod(F.xxhash64(key_col), F.lit(self._layout()["buckets"])).cast("int")

    def _load(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self._layout()['columns']}, _bucket int")
        # Treat the bucket directories of different versions as partitions of a single table.
        return reader.option("ignoreInvalidPartitionPaths", True).parquet(*paths)

    def _write(self, kind: str, version: int, df: DataFrame) -> DataFrame:
        if self.latest_version() < 0:
            layout = {"buckets": self._buckets, "columns": df.schema.toDDL()}
            files.write_text(self.spark, self._layout_file, json.dumps(layout))
        path = files.qualify_path(
            self.spark, files.join_path(self.path, f"{kind}-{version:010d}")
        )
        df = df.withColumn("_bucket", self._bucket(F.col(self.key[0])))
        if self._layout()["buckets"] > 1:
            df = df.hint("rebalance", "_bucket")
        sorted_df = df.sortWithinPartitions("_bucket", *self.key)
        sorted_df.write.parquet(path, mode="overwrite", partitionBy="_bucket")
        files.mark_finished(self.spark, path)
        self._written.add(path)
        return self._load(path)

    def _finished(self, kind: str) -> dict[int, str]:
        folders = files.list_finished_folders(
            self.spark, files.join_path(self.path, f"{kind}-*")
        )
        return {_parse_version(folder): folder for folder in folders}


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("-")[2])
