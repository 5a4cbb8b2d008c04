"""Helpers for running streaming jobs over existing data, as a scheduled catch-up or a backfill."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartilha.operators.slices import split_by_range
from cartilha.scratch import new_scratch_path, scratch_scope
from cartilha.session import clone_session
from cartilha.sources.parquet import stream_table
from cartilha.sources.tables import EVENTS
from cartilha.storage import join_path

BATCH = "batch"

# Default number of micro-batches in a backfill.
BACKFILL_BATCHES = 3

# The state store count is fixed for the lifetime of a stream, which may start before the cluster has scaled up.
MIN_STATE_STORES = 8


def checkpoint_path(table_path: str) -> str:
    """Return the checkpoint location for a table's stream, nested in the table so both are deleted together."""
    return join_path(table_path, "_checkpoint")


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], table_path: str
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn(batch_df, batch_id)`` and cleans up scratch data after each batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path(table_path)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query last ran, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def build_small_state_session(spark: SparkSession) -> SparkSession:
    """Build a session for streams with small state, using one state store per core instead of per shuffle partition.

    Each store writes a file in every micro-batch, and adaptive query execution cannot coalesce them.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_state_stores = min(
        shuffle_partitions, max(spark.sparkContext.defaultParallelism, MIN_STATE_STORES)
    )
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(num_state_stores)})


def read_event_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream events from the Parquet files in ``landing_dir``, oldest files first."""
    return stream_table(spark, landing_dir, EVENTS.schema, files_per_batch)


def backfill(
    events: DataFrame,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_batches: int = BACKFILL_BATCHES,
    landing_dir: str | None = None,
) -> None:
    """Replay archived events through a streaming job in arrival order, regardless of storage layout.

    Pass the job's real ``landing_dir`` if it should continue with live events after the backfill.
    """
    spark = events.sparkSession
    with scratch_scope(spark):
        landing_dir = landing_dir or new_scratch_path(spark, "inbox")
        for batch_df in split_by_range(events, "id_entrega", num_batches):
            batch_df.write.mode("append").parquet(landing_dir)
            run_available_now(build_writer(read_event_stream(spark, landing_dir)))
