"""Stream a stored gold table into a document collection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from cartilha.functions.formats import PLAIN_TIMESTAMP_FORMAT, format_run_timestamp
from cartilha.operators.layout import replace_nan_with_null
from cartilha.scratch import new_scratch_path
from cartilha.sinks.documents import (
    DOCUMENT_ID,
    JSON_OPTIONS,
    DocumentStore,
    put_documents,
    read_documents,
    stable_row_id,
)
from cartilha.sources.parquet import stream_table
from cartilha.sources.tables import GOLD_EDITIONS
from cartilha.streaming.replay import checkpoint_path, run_available_now

INGESTION_METADATA_SCHEMA = "timestamp_ingestao string, tipo_ingestao string"


def with_ingestion_metadata(df: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Add the ingestion timestamp (the micro-batch time by default) and the ``STREAMING`` ingestion type."""
    return df.withColumns(
        {
            "timestamp_ingestao": format_run_timestamp(PLAIN_TIMESTAMP_FORMAT, as_of),
            "tipo_ingestao": lit("STREAMING"),
        }
    )


def gold_to_documents(
    spark: SparkSession,
    gold_path: str,
    collection: str | DocumentStore,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Append one document per gold row, with ingestion metadata, to a collection directory or a document store.

    A store requires a ``checkpoint`` location. Its document IDs are deterministic, so retrying a batch is idempotent.
    """
    gold_df = stream_table(spark, gold_path, files_per_batch=files_per_batch)
    if isinstance(collection, str):
        writer = (
            with_ingestion_metadata(replace_nan_with_null(gold_df))
            .writeStream.format("json")
            .options(**JSON_OPTIONS)
        )
        return writer.options(
            path=collection,
            checkpointLocation=checkpoint or checkpoint_path(collection),
        )
    if checkpoint is None:
        raise ValueError("Streaming to a document store needs a checkpoint location.")
    documents_df = with_ingestion_metadata(
        replace_nan_with_null(gold_df.withColumn(DOCUMENT_ID, stable_row_id()))
    )
    writer = documents_df.writeStream.foreachBatch(
        lambda batch_df, _: put_documents(batch_df, collection)
    )
    return writer.option("checkpointLocation", checkpoint)


def stream_gold_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the historical gold table into a new collection and return its documents with ingestion metadata."""
    collection_path = new_scratch_path(spark, "collection")
    run_available_now(
        gold_to_documents(spark, GOLD_EDITIONS.path(data_dir), collection_path)
    )
    return read_documents(
        spark, collection_path, f"{GOLD_EDITIONS.schema}, {INGESTION_METADATA_SCHEMA}"
    )
