"""Helpers for starting streaming queries and writing their micro-batches to tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flightlens.scratch import temporary_copy
from flightlens.session import (
    CODEGEN_SETTINGS,
    changed_settings,
    default_settings,
    listing_parallelism_settings,
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state partition settings for a streaming job.

    A job restarted with the same ``checkpoint`` directory resumes where it stopped. With a trigger
    ``interval`` such as ``"1 minute"`` it keeps running; without one, it processes the available
    data and then stops.

    ``state_partitions`` cannot change after the first start, so size it for the job's eventual
    state. It defaults to the session's shuffle partition count or, in local mode when that is not
    set, to the number of cores.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query, using the RocksDB state store unless the session configures another.

        These jobs never drop late data, so state never expires and must not be limited by the heap.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {
            **CODEGEN_SETTINGS,
            **listing_parallelism_settings(spark),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        }
        if spark.sparkContext.master.startswith("local"):
            defaults[_SHUFFLE_PARTITIONS_KEY] = str(
                spark.sparkContext.defaultParallelism
            )
        overrides = (
            {_SHUFFLE_PARTITIONS_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session configuration when it starts.
        with changed_settings(spark, overrides), default_settings(spark, defaults):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def for_each_batch(
        self,
        stream_df: DataFrame,
        store: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``store`` on each micro-batch. The last batch may be replayed after a restart.

        Each batch is materialized once and passed in the caller's session, so ``store`` can read it
        repeatedly and use adaptive query execution, which the streaming session disables.
        """
        spark = stream_df.sparkSession

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            with temporary_copy(spark, batch_df) as materialized_df:
                store(materialized_df)

        return self.start(
            spark,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )
