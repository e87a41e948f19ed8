"""Shared streaming job logic: the file source, deduplication, and checkpoint recovery."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Deduplication state never expires, which the default in-memory state store cannot handle at
# scale. These defaults apply only to settings that the session has not configured.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that update tables under `state_path` from a Parquet file stream.

    The checkpoint is stored in the same directory as the tables. On restart, Spark replays the
    uncommitted micro-batch with the same files, and each table skips batches it has already
    applied. This gives exactly-once results regardless of when the job was interrupted.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, state_path: str) -> None:
        self.spark = spark
        self.state_path = state_path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        """Write a transformed micro-batch to the tables and return whether it was consumed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        max_batch_bytes: int | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint if one exists.

        Args:
            interval: processing-time trigger interval, such as "1 minute". If omitted, the
                query processes the currently available files and then stops.
            max_batch_bytes: approximate size limit per micro-batch, used to split a backlog.
            partitions: number of shuffle and state partitions; defaults to the session setting.
                Spark fixes this value in the checkpoint on the first run.
        """
        reader = self.spark.readStream.schema(self.input_schema)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_STORE_CONF.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        with _temporary_conf(self.spark, settings):
            return (
                self.transform(reader.parquet(input_path))
                .writeStream.outputMode("update")
                .foreachBatch(self._on_batch)
                .option("checkpointLocation", f"{self.state_path}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, input_path: str, **options) -> DataFrame:
        """Call `start` with `options`, wait for the query to terminate, and return `result`."""
        self.start(input_path, **options).awaitTermination()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.store(f"batch-{batch_id}", batch_df):
            # Stateful operators must still process a replayed batch to keep their state in sync.
            batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on the integer column `key`, without a watermark.

    Streaming deduplication shuffles all rows with the same key to one task. Each Arrow batch is
    deduplicated locally first, so that a hot key cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(keys, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


@contextmanager
def _temporary_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A streaming query copies them when it starts."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
