"""Shared helpers for the corpus operators: table paths, word splitting and document keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from cartilha.sources.parquet import read_table
from cartilha.storage import join_path

# Words are separated by ASCII whitespace only, matching ``bytes.split``.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_DOC_ID = 2**63 - 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return read_table(spark, join_path(data_dir, f"{name}.parquet"))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, cast to long, and a non-null ``text``."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def words(text: Column) -> Column:
    """Split a text into an array of words. Null gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null ``(id, tag)`` key that identifies a document and sorts by id, null ids last.

    The tag is a hash that distinguishes different texts with the same id. Rows with the same id and text share a key.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        coalesce(doc_id, lit(_MAX_DOC_ID)).alias("id"),
        xxhash64(doc_id, "text").alias("tag"),
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, with its columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key().alias("key"), struct("*").alias("row"))


def from_keyed_rows(
    keyed_rows: DataFrame, updates: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo ``to_keyed_rows``. Each entry in ``updates`` replaces the column of that name, or is appended if it is new."""
    row = col("row")
    for name, value in (updates or {}).items():
        row = row.withField(name, value)
    return keyed_rows.select(row.alias("row")).select("row.*")
