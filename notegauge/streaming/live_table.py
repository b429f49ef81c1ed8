"""Base class for live tables: landing directory ingestion, checkpointing and storage."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from notegauge.sources import files, schemas
from notegauge.sources.keyed_table import DEFAULT_BUCKETS, KeyedTable
from notegauge.sources.scratch import intermediates_discarded, materialize
from notegauge.sources.tables import TableFolder

# Number of micro-batches between compactions into a snapshot, which keep reads fast.
DEFAULT_COMPACT_EVERY = 100

# State is never evicted, so use RocksDB to keep it on executor disk instead of the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents streams that start concurrently from mistaking each other's overrides for session config.
_START_LOCK = Lock()


class LiveTable(ABC):
    """A table updated incrementally from Parquet files landing in ``<data_dir>/<table>.parquet/``.

    Static tables are read from ``static_dir`` (default: ``data_dir``). The table data and the
    streaming checkpoint are both stored under ``store_dir``. Writes are idempotent: each
    micro-batch is stored under its batch ID, so a batch replayed after a restart overwrites its
    earlier output and no row is lost or double-counted.

    A micro-batch reads at most ``files_per_batch`` files per table. ``partitions`` overrides the
    session's shuffle partition count. ``buckets`` is the number of buckets in the history table;
    a micro-batch reads only those containing its keys. The partition and bucket counts are fixed
    by the first run for the lifetime of the store.
    """

    key: tuple[str, ...]
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str,
        static_dir: str | None = None,
        *,
        files_per_batch: int | None = None,
        partitions: int | None = None,
        compact_every: int = DEFAULT_COMPACT_EVERY,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.store_dir = store_dir
        self.files_per_batch = files_per_batch
        self.partitions = partitions
        self.compact_every = compact_every
        self.static = TableFolder(spark, static_dir or data_dir)
        self.table = KeyedTable(spark, files.join_path(store_dir, "table"), self.key)
        self.history = KeyedTable(
            spark, files.join_path(store_dir, "history"), self.key, buckets
        )

    @abstractmethod
    def changes(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is the trigger interval, e.g. '1 minute'. If omitted, the query processes the
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", files.join_path(self.store_dir, "checkpoint"))
            .foreachBatch(self._store_and_compact)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        with _START_LOCK, _temporary_conf(self.spark, settings):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process the files that have landed since the last run, and return the table."""
        self.start().awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last completed micro-batch."""
        df = self.table.read()
        if df is None:
            raise FileNotFoundError(
                f"No micro-batch has been stored in {self.store_dir} yet."
            )
        return df

    def landing(self, table: str) -> DataFrame:
        """Read a table's landing files as a stream, using its declared schema."""
        reader = self.spark.readStream.schema(schemas.get_ddl(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob pattern so that the path also works for single-file tables.
        return reader.parquet(files.join_path(self.data_dir, f"{{{table}.parquet}}"))

    def with_history(self, summary_df: DataFrame, batch_id: int) -> DataFrame:
        """Union a batch's summary rows with the rows earlier batches stored for the same keys."""
        summary_df = materialize(summary_df)
        history_df = self.history.read(keys=summary_df, up_to=batch_id - 1)
        return summary_df if history_df is None else summary_df.unionByName(history_df)

    def _store_and_compact(self, batch_df: DataFrame, batch_id: int) -> None:
        with intermediates_discarded(self.spark):
            self.store(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.table.compact()
            self.history.compact()


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings so that a streaming query can copy them at startup."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
