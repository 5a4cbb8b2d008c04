"""Batch and streaming readers for Parquet tables at any Hadoop-compatible URI."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from cartilha.errors import MissingTableError
from cartilha.sinks.versioned import VersionedTable
from cartilha.storage import Location, join_path


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file, a Parquet directory, or the current version of a versioned table."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingTableError(path)
    if version := location.file_version():
        return spark.read.schema(
            schema or _read_file_schema(spark, path, version)
        ).parquet(path)
    versioned_table = VersionedTable(spark, path)
    if versioned_table.exists():
        return versioned_table.read()
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream each row of a Parquet file or directory once, including rows from files added later.

    For a versioned table, only a snapshot of the current version is streamed.
    """
    location = Location(spark, path)
    versioned_table = VersionedTable(spark, path)
    if not location.exists():
        raise MissingTableError(path)
    reader = stream_reader(spark, files_per_batch).schema(
        schema or read_table(spark, path).schema
    )
    if versioned_table.exists():
        path = versioned_table.folder_path(_to_glob_pattern(versioned_table.folders))
    elif location.is_file():
        folder, name = location.qualified().rsplit("/", 1)
        path = join_path(folder, _to_glob_pattern([name]))
    return reader.parquet(path)


def stream_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Return a file stream reader limited to ``files_per_batch`` files per micro-batch, or unlimited if unset."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


@lru_cache(maxsize=64)
def _read_file_schema(spark: SparkSession, path: str, version: str) -> StructType:
    """Read a Parquet file's schema. Cached per file version because reading the footer triggers a Spark job."""
    return spark.read.parquet(path).schema


def _to_glob_pattern(names: list[str]) -> str:
    """Build a glob matching ``names``, since a file stream accepts only a single directory or glob pattern."""
    return "{" + ",".join(names) + "}"
