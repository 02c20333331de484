"""Shared trigger and ``foreachBatch`` helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airlake.scratch import scratch_root
from airlake.session import default_settings
from airlake.sources import filesystem

# Receives a micro-batch and a load ID that stays the same if the batch is replayed on restart.
BatchHandler = Callable[[DataFrame, str], None]

# State may exceed the executor heap, so use RocksDB unless the session configures otherwise.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``"1 minute"``.

    With ``interval=None``, the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def for_each_batch(
    df: DataFrame, handler: BatchHandler, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query that passes new or updated rows to ``handler``, which must be idempotent."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}/{batch_id:08d}")

    return start(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def for_each_update(
    aggregated_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Run `for_each_batch` on a streaming aggregation, passing updated groups to ``handler``.

    Each batch is first materialized to scratch storage. This updates state exactly once, however
    often ``handler`` reads it, and allows adaptive query execution, which stateful queries disable.
    """
    spark = aggregated_df.sparkSession

    def materialize_and_process(batch_df: DataFrame, load_id: str) -> None:
        with filesystem.temporary_folder(spark, scratch_root(spark)) as scratch_dir:
            batch_df.write.mode("append").parquet(scratch_dir)
            handler(spark.read.parquet(scratch_dir), load_id)

    # A query copies the session config at startup, so the config can be restored right after.
    with default_settings(spark, _STATE_STORE_CONF):
        return for_each_batch(
            aggregated_df, materialize_and_process, checkpoint, interval
        )
