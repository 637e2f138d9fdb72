"""Base class for streaming jobs: checkpointing, triggers and exactly-once batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortrisk.runtime import SHUFFLE_PARTITIONS_KEY, is_single_process, settings
from cohortrisk.sources.batch_tables import BatchTable

# Late data is never dropped, so there are no watermarks and state grows with the number of keys.
# RocksDB keeps state off-heap and checkpoints only each batch's changes. Disabling row counts saves
# a lookup per write, and disabling disk preallocation saves tens of megabytes per partition.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under one directory.

    On restart, Spark replays the unfinished batch with the same batch number. Table writes are
    idempotent per number, so a new job on the same directory neither loses nor duplicates rows.
    """

    inputs: tuple[str, ...]
    output_mode = "append"

    # The table that ``store`` writes last. Writing it must compute the whole batch.
    last_written: BatchTable

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one stream per table in ``inputs``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of the prepared stream to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query.

        ``every`` is the trigger interval, such as ``"1 minute"``. If it is omitted, the query
        processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._take)
        )
        conf = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_STORE_DEFAULTS.items()
        }
        if is_single_process(self.spark) and not self.spark.conf.get(
            SHUFFLE_PARTITIONS_KEY, None
        ):
            # The default shuffle partition count would open hundreds of state stores in one JVM.
            conf[SHUFFLE_PARTITIONS_KEY] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with settings(self.spark, conf):
            return writer.start()

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the job's output."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, batch_no: int) -> None:
        if batch_no in self.last_written:
            # The batch is already committed, but must still be computed to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_no)
