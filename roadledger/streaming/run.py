"""Trigger, checkpoint and state store configuration for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadledger.sources.sizing import bounded_plans

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# State is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog. Disabling row count
# tracking saves a read per write, and join state format v3 needs one store per partition instead of four.
_LARGE_STATE_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration that identifies a streaming job across restarts.

    `progress_dir` must be on shared storage and unique to this job. With a trigger `interval`, such as
    `1 minute`, the job keeps running; without one, it processes all available data and stops.

    `state_partitions` overrides the session's shuffle partition count for this job. Every partition, however
    small, costs one commit per micro-batch, and the count cannot change after the first start.
    """

    progress_dir: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, using the RocksDB state store unless the session already configures a provider."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.progress_dir}/checkpoint"
        ).trigger(**trigger)
        settings = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_LARGE_STATE_SETTINGS)
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session's settings on start, so they can be restored immediately afterwards.
        with _temporary_settings(spark, settings):
            return writer.start()

    def for_each_batch(
        self, rows: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` with each micro-batch's new or updated rows and its batch ID."""
        spark = rows.sparkSession

        def process_with_limits(batch: DataFrame, batch_id: int) -> None:
            with bounded_plans(spark):
                process_batch(batch, batch_id)

        return self.start(
            spark,
            rows.writeStream.outputMode("update").foreachBatch(process_with_limits),
        )


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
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
