"""Shared support for streaming queries: output directories, checkpoints and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.plans.scratch import Scratch, temporary_results
from tastegrid.plans.session import session_defaults
from tastegrid.plans.units import cores
from tastegrid.sources import files

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_watermark(stream: DataFrame, time_col: str, delay: str) -> DataFrame:
    """Add a watermark that allows new rows to arrive up to ``delay`` late, such as "3 days".

    Without a watermark, a job keeps state for every event indefinitely and never drops late data.
    With one on the feed's ``received_at`` and the requests' ``requested_at``, old state expires.
    Redeliveries are still deduplicated at any time, but a new row behind the watermark is dropped.
    """
    event_time = F.col(time_col).cast("timestamp")
    return stream.withColumn(time_col, event_time).withWatermark(time_col, delay)


def has_watermark(stream: DataFrame) -> bool:
    """Return whether the stream has a watermark, such as one set by :func:`with_watermark`."""
    return any("spark.watermarkDelayMs" in field.metadata for field in stream.schema)


class StreamJob(ABC):
    """Base class for a streaming query and the tables it maintains under ``folder``.

    Restarting with the same directory resumes from the checkpoint. Spark may then replay the
    last micro-batch, so batch writes must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream to the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the result of all batches processed so far."""

    def start(
        self,
        *streams: DataFrame,
        interval: str | None = None,
        small_state: bool = False,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, or by default process all available data and stop.

        State is stored on disk in RocksDB. Set ``small_state`` if it fits on the heap to store it
        there with one partition per core, which is several times faster. Explicit session settings
        take precedence.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        heap_state_conf = {"spark.sql.shuffle.partitions": str(cores(self.spark))}
        # A query copies the session's settings when it starts.
        with session_defaults(
            self.spark, heap_state_conf if small_state else ROCKSDB_STATE_STORE_CONF
        ):
            return writer.start()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize once: state is committed only for consumed data and reloaded on every action.
        with temporary_results(self.spark), Scratch(self.spark) as scratch:
            self.write_batch(scratch.table(batch), batch_id)


class BatchPartitionedTable:
    """An append-only Parquet table partitioned by batch. A replay overwrites its own partition."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, batch_id bigint"
        files.make_dirs(spark, path)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        df.write.parquet(f"{self._path}/batch_id={batch_id}", mode="overwrite")

    def read(self, min_batch_id: int = 0, max_batch_id: int | None = None) -> DataFrame:
        """Read all batches, or those from ``min_batch_id`` to ``max_batch_id`` inclusive."""
        df = self._spark.read.schema(self._schema).parquet(self._path)
        batch_id = F.col("batch_id")
        df = df if max_batch_id is None else df.filter(batch_id <= max_batch_id)
        return df.filter(batch_id >= min_batch_id).drop("batch_id")
