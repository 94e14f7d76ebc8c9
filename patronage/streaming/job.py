"""Base class for streaming jobs, providing checkpointing, versioned output tables and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from patronage.settings import session_settings
from patronage.sources.parquet import COMPRESSION
from patronage.sources.scratch import new_scratch_path
from patronage.sources.versioned import KeyedTable, VersionedTable

# Without this lock, jobs starting concurrently would restore each other's session settings.
_START_LOCK = Lock()
# No output waits for a watermark, so no-data micro-batches are unnecessary. RocksDB keeps state on executor disks
# instead of the heap, and changelog checkpointing writes only each batch's changes.
_STREAM_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in ``output_dir``, so a new instance can resume it.

    Each micro-batch writes to each table with its batch ID as the version and reads prior state only from earlier
    versions. A replay after a failure sees the same inputs and skips committed writes. Batches look up incoming
    keys instead of scanning growing tables, so their cost does not depend on the size of the history or the shop.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, using Spark-managed state."""
        return stream

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of :meth:`transform` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every`` (e.g. ``"5 minutes"``), or ``availableNow`` if unset.

        ``state_partitions`` cannot change after the first start. It defaults to the session's shuffle partitions,
        but every partition commits files in every batch, so about one per core is usually best.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        # A query captures the session settings at startup.
        settings = dict(_STREAM_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = state_partitions
        with _START_LOCK, session_settings(self.spark, settings):
            return writer.start()

    def catch_up(
        self, *streams: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all available input, then stop."""
        self.start(*streams, state_partitions=state_partitions).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging the batch runs the stateful plan exactly once and lets downstream steps use adaptive query
        # execution, which Spark disables inside a streaming query.
        self.write_batch(self._stage(batch_df, "input"), batch_id)

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize a DataFrame for reuse within this batch. The next batch overwrites it."""
        path = f"{self.output_dir}/current_batch/{name}"
        df.write.parquet(path, mode="overwrite", compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def _indexed(self, df: DataFrame, key: str) -> VersionedTable:
        """Copy a static DataFrame to a scratch table bucketed by ``key`` for per-batch lookups."""
        table = VersionedTable(
            self.spark, new_scratch_path(self.spark, "index"), df.schema, [key]
        )
        table.replace(df)
        return table

    def _table(
        self, name: str, schema: StructType | str, key: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.output_dir}/{name}", schema, key)

    def _keyed_table(
        self, name: str, schema: StructType | str, key: Sequence[str]
    ) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.output_dir}/{name}", schema, key)
