"""Write rows as flat JSON documents to a directory or a caller-provided document store."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, md5, struct, to_json
from pyspark.sql.types import StructType

from cartilha.operators.layout import replace_nan_with_null
from cartilha.scratch import new_scratch_path, scratch_scope
from cartilha.shipping import ship_library
from cartilha.sinks.parquet import ensure_replaceable, overwrite_table

DOCUMENT_ID = "_id"
DOCUMENTS_PER_BATCH = 1000

# Write missing values as explicit nulls so that every document has every field.
JSON_OPTIONS = {"ignoreNullFields": "false"}


class DocumentStore(Protocol):
    """A collection in a document database. Instances are serialized to executors, so they must connect lazily."""

    def clear(self) -> None:
        """Delete all documents."""

    def put(self, batches: Iterable[Mapping[str, dict]]) -> None:
        """Upsert one partition's documents by ID. Called again if the task is retried."""


def replace_documents(df: DataFrame, collection: str | DocumentStore) -> int:
    """Overwrite the collection with one document per row and return the number of documents written.

    The input is fully staged first, so a read failure leaves the collection unchanged.
    """
    spark = df.sparkSession
    with scratch_scope(spark):
        staged = overwrite_table(
            replace_nan_with_null(df), new_scratch_path(spark, "documents")
        )
        if isinstance(collection, str):
            ensure_replaceable(spark, collection)
            staged.rows.write.mode("overwrite").options(**JSON_OPTIONS).json(collection)
        else:
            collection.clear()
            put_documents(
                staged.rows.withColumn(DOCUMENT_ID, stable_row_id()), collection
            )
    return staged.row_count


def stable_row_id() -> Column:
    """Return an ID for a row read from Parquet that is stable across retries and unique even for duplicate rows."""
    return concat_ws(
        "-", md5(col("_metadata.file_path")), col("_metadata.row_index").cast("string")
    )


def put_documents(df: DataFrame, store: DocumentStore) -> None:
    """Write partitions to the store in parallel, keyed by the ``DOCUMENT_ID`` column."""

    def write_partition(rows: Iterator[Row]) -> None:
        store.put(
            iter(
                lambda: {
                    key: json.loads(text)
                    for key, text in islice(rows, DOCUMENTS_PER_BATCH)
                },
                {},
            )
        )

    ship_library(df.sparkSession)
    fields = [name for name in df.columns if name != DOCUMENT_ID]
    df.select(DOCUMENT_ID, to_json(struct(*fields), JSON_OPTIONS)).foreachPartition(
        write_partition
    )


def read_documents(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a directory of JSON documents, failing on any malformed document."""
    return spark.read.json(path, schema, mode="FAILFAST")
