"""Base classes and shared configuration for streaming jobs."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.sources.tables import KeyedTable, Table

# Streaming aggregates never expire a key, so keep their state on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """Writes a stream to ``table``, storing both the table and its checkpoint under ``root``.

    Spark replays the unfinished batch after a restart, so ``store`` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, root: str, table: Table):
        self.root = root
        self.table = table

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``.

        Without an interval, process the available data and stop.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(self.store)
            .trigger(**trigger)
        )
        with _state_store_defaults(stream_df.sparkSession):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process new data since the last run. Create empty tables if no data has ever arrived."""
        self.start(stream_df).awaitTermination()
        if not self.table.exists():
            self.store(
                stream_df.sparkSession.createDataFrame(
                    [], self.prepare(stream_df).schema
                ),
                None,
            )


class AggregateJob(StreamJob):
    """Maintains a streaming aggregation in ``table``.

    Spark keeps the running totals in state and emits the full new value of each changed group,
    so upserting a batch is idempotent.
    """

    output_mode = "update"
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root, KeyedTable(spark, f"{root}/table", self.keys))

    def store(self, batch_df: DataFrame, batch_id: int | None) -> None:
        self.table.upsert(batch_df)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    with _START_LOCK:
        unset_keys = [
            key for key in ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
