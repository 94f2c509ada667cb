"""Runner for streaming jobs that write to a lake.

No job sets a watermark, because late data must never be dropped. Each job's batch handler is
idempotent, which together with Spark's checkpointing gives exactly-once semantics.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from registry_lake.lake import Lake
from registry_lake.session import default_settings

# Use RocksDB as state may outgrow the heap; changelog checkpointing uploads only a batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``process_batch(batch_df, run_id)`` for each micro-batch.

    The query resumes from ``checkpoints/<job_name>`` in the lake, and a retried batch receives the
    same rows and run id. With a trigger ``interval`` such as ``"10 minutes"`` the query runs
    indefinitely; without one it processes all available data and stops.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}#{batch_id}")

    writer = (
        stream_df.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/checkpoints/{job_name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
        return writer.start()
