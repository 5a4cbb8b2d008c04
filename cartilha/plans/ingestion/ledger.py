"""Ingestion ledger: tracks the status of each of a source's raw files and the bronze load it belongs to."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from cartilha.functions.formats import ISO_TIMESTAMP_FORMAT, format_run_timestamp
from cartilha.plans.students import LOAD, LOAD_TIMESTAMP
from cartilha.sources.raw import RawSource
from cartilha.storage import Location, join_path

LOADED = "loaded"
FAILED = "failed"
SKIPPED = "skipped"

# Columns that identify a specific version of a file.
FILE_VERSION_KEY = ["caminho", "size_bytes", "modified_ns"]

_SCHEMA = (
    f"caminho string, size_bytes long, modified_ns long, problem string, row_count long, {LOAD_TIMESTAMP} string, "
    f"{LOAD} int"
)


class FileLedger:
    """One row per file and load, partitioned by load. A load is committed once its ledger partition is complete."""

    def __init__(self, spark: SparkSession, bronze: str, source: RawSource):
        self._spark, self._source = spark, source
        self.path = join_path(bronze, "raw_files", source.name.lower())

    def last_load(self) -> int:
        """Return the latest committed load number, or 0 if there is none."""
        ledger = Location(self._spark, self.path)
        last = max(
            (
                int(name.partition("=")[2])
                for name in ledger.names()
                if name.startswith(f"{LOAD}=")
            ),
            default=0,
        )
        partition_files = set(ledger.child(f"{LOAD}={last}").names())
        return (
            last - 1
            if last and ("_temporary" in partition_files or not partition_files)
            else last
        )

    def entries(self) -> DataFrame:
        """Return the file entries of all committed loads."""
        last_load = self.last_load()
        if not last_load:
            return self._spark.createDataFrame([], _SCHEMA).limit(0)
        return (
            self._spark.read.schema(_SCHEMA)
            .parquet(self.path)
            .filter(col(LOAD) <= last_load)
        )

    def report(self) -> DataFrame:
        """Return ``entries`` with each file's source and status."""
        status = when(isnull("problem"), LOADED).otherwise(FAILED).alias("status")
        detail_columns = "row_count", "size_bytes", "problem", LOAD, LOAD_TIMESTAMP
        return self.entries().select(
            lit(self._source.name).alias("fonte"), "caminho", status, *detail_columns
        )


def load_metadata_columns(number: int) -> dict[str, Column]:
    """Return timestamp and load number columns for a new load, with the same values in every table they're added to."""
    return {
        LOAD_TIMESTAMP: format_run_timestamp(
            ISO_TIMESTAMP_FORMAT, datetime.now(timezone.utc)
        ),
        LOAD: lit(number),
    }
