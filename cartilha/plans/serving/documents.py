"""Export gold to a JSON document collection, by full refresh or incremental upsert of editions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.functions import all_not_null
from cartilha.operators.dedup import first_per_key, nulls_last
from cartilha.operators.layout import union_tables, replace_nan_with_null
from cartilha.scratch import new_scratch_path
from cartilha.sinks.documents import DocumentStore, read_documents, replace_documents
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import GOLD_EDITIONS
from cartilha.storage import Location

log = logging.getLogger(__name__)


def export_gold(
    spark: SparkSession, gold_path: str, collection: str | DocumentStore
) -> int:
    """Overwrite the collection (a folder or a store) with one document per gold row and return the number written.

    If the gold table cannot be read, the collection is left unchanged.
    """
    document_count = replace_documents(read_table(spark, gold_path), collection)
    log.info("Exported %d documents from %s", document_count, gold_path)
    return document_count


def upsert_editions(editions: DataFrame, collection: str) -> None:
    """Upsert editions into a folder of JSON documents, keeping the latest year's document for each municipality.

    All editions are merged in one aggregation, and the folder holds only the current documents. Ties within a year
    are broken by taking the row that sorts first, so the upsert is idempotent and independent of edition order.
    """
    spark = editions.sparkSession
    records = replace_nan_with_null(
        editions.filter(all_not_null("id_municipio", "ano"))
    )
    if Location(spark, collection).exists():
        records = union_tables(
            [records, read_documents(spark, collection, records.schema)]
        )
    sort_keys = [
        -col("ano").cast("long"),
        *nulls_last(*records.drop("id_municipio", "ano").columns),
    ]
    replace_documents(first_per_key(records, ["id_municipio"], sort_keys), collection)


def document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export archived gold as serving documents, then read them back and return them."""
    collection = new_scratch_path(spark, "collection")
    export_gold(spark, GOLD_EDITIONS.path(data_dir), collection)
    return read_documents(spark, collection, GOLD_EDITIONS.schema)


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived editions into a collection and return each municipality's current document."""
    collection = new_scratch_path(spark, "collection")
    upsert_editions(GOLD_EDITIONS.read(spark, data_dir), collection)
    return read_documents(spark, collection, GOLD_EDITIONS.schema)
