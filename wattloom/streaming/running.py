"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattloom.home import Home

RETENTION_SETTING = "spark.wattloom.tables.retention.hours"

# Late rows must not be dropped, so state never expires. RocksDB keeps it off-heap, and changelog
# checkpointing persists only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """Base class for `foreachBatch` jobs, checkpointed under `name` in the home directory.

    While running, a job deletes the table directories it wrote once they have been superseded for
    the number of hours configured by `RETENTION_SETTING`.
    """

    name: str

    def __init__(self, home: Home):
        self._home = home
        self.checkpoint = f"{home.path}/progress/{self.name}"

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Write a micro-batch's new and updated rows. A replayed batch has the same `load_id`."""

    def _start(self, stream: DataFrame, interval: str | None) -> StreamingQuery:
        """Trigger every `interval` (e.g. "1 minute"); if None, process available data and stop."""
        conf = stream.sparkSession.conf
        for key, default in _STATE_DEFAULTS.items():
            conf.set(key, conf.get(key, default))
        retention_seconds = 3600 * float(conf.get(RETENTION_SETTING, "24"))

        def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs to 0, but its new query ID keeps load IDs unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.apply(batch_df, f"{query_id}-{batch_id}")
            self._home.expire_own_writes(retention_seconds)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(apply_batch)
            .trigger(**trigger)
            .start()
        )
