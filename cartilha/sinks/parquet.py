"""Write plain Parquet tables to any Hadoop-compatible URI."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartilha.errors import NotATableError
from cartilha.functions import named
from cartilha.scratch import materialize, scratch_scope
from cartilha.storage import Location, join_path

log = logging.getLogger(__name__)

# Entries expected in a Spark output directory: data files, metadata files and partition directories.
_TABLE_ENTRY_PATTERNS = ("part-*", "_*", ".*", "*=*")


@dataclass(frozen=True)
class StoredTable:
    """The result of a table write: its path, its row count and a DataFrame that reads it back."""

    path: str
    row_count: int
    rows: DataFrame


def ensure_replaceable(spark: SparkSession, path: str) -> None:
    """Raise ``NotATableError`` unless ``path`` is unused or holds earlier output, so a typo cannot wipe a data lake."""
    location = Location(spark, path)
    if not location.exists() or (location.is_file() and path.endswith(".parquet")):
        return
    if not location.holds_only("{" + ",".join(_TABLE_ENTRY_PATTERNS) + "}"):
        unexpected = (
            name
            for name in location.names()
            if not any(fnmatchcase(name, glob) for glob in _TABLE_ENTRY_PATTERNS)
        )
        raise NotATableError(path, next(unexpected, "something"))


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> StoredTable:
    """Overwrite the table at ``path``, counting rows during the write.

    If the table already exists, the new rows are first materialized to scratch storage, so a failure to compute them
    leaves it unchanged. Rows are not repartitioned by the partition columns, so a skewed partition (such as a year
    with most of the rows) is still written by many tasks.
    """
    spark = df.sparkSession
    observation = Observation()
    ensure_replaceable(spark, path)
    with scratch_scope(spark):
        output_df = (
            materialize(df, "replacement") if Location(spark, path).exists() else df
        )
        writer = output_df.observe(
            observation, count("*").alias("rows")
        ).write.partitionBy(*partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return StoredTable(
        path,
        row_count,
        spark.read.schema(df.schema).parquet(path).select(*map(named, df.columns)),
    )


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, overwriting only the partitions for which it has rows."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        column
    ).parquet(path)


def replace_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Overwrite a single partition with ``df``, even if ``df`` is empty. The write is idempotent."""
    df.drop(column).write.mode("overwrite").parquet(
        join_path(path, f"{column}={value}")
    )
