"""Ingest raw CSV files into bronze as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    substr,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartilha.operators.slices import split_by_range
from cartilha.plans.students import is_present
from cartilha.scratch import materialize, new_scratch_path
from cartilha.session import clone_session
from cartilha.sinks.parquet import replace_partition
from cartilha.sources.delimited import read_delimited
from cartilha.sources.files import original_file_name
from cartilha.sources.inventory import list_files
from cartilha.sources.landing import unpack_files
from cartilha.sources.parquet import read_table, stream_reader
from cartilha.sources.raw import EMPTY, STUDENT_FILES, RawFiles, RawSource
from cartilha.sources.tables import RAW_ARCHIVE
from cartilha.storage import Location
from cartilha.streaming.replay import (
    BACKFILL_BATCHES,
    BATCH,
    run_available_now,
    for_each_batch,
)

HIDDEN_NAME = "hidden name"

# Sentinel batch ID in the rejected-files table for files that the stream ignores.
NO_BATCH = -1

# Spark ignores files and directories whose names start with ".", or with "_" unless they contain "=".
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def files_to_bronze(
    spark: SparkSession,
    landing_dir: str,
    bronze_path: str,
    source: RawSource = STUDENT_FILES,
    refused: str | None = None,
    files_per_batch: int | None = None,
) -> DataStreamWriter:
    """Watch ``landing_dir`` and append the records of each new valid file to ``bronze_path``, exactly once.

    The stream carries only file metadata; the files are then validated and read as in batch mode. An invalid file adds
    no records and never fails the stream; it is recorded with its rejection reason in the ``refused`` table, if given.
    Like any Spark stream, it skips empty and hidden files, which ``report_ignored_files`` lists.
    """
    root = Location(spark, landing_dir).qualified().rstrip("/")

    def ingest_batch(new_files_df: DataFrame, batch_id: int) -> None:
        relative_path = substr("path", lit(len(root) + 2))
        listing_df = new_files_df.select(
            relative_path.alias("path"),
            original_file_name(spark, root, relative_path).alias("caminho"),
            col("length").alias("size_bytes"),
            (unix_micros("modificationTime") * 1000).alias("modified_ns"),
        )
        read_result = read_delimited(
            RawFiles.measured(root, materialize(listing_df, "listing", spark)), source
        )
        replace_partition(read_result.records, bronze_path, BATCH, batch_id)
        if refused:
            invalid_files_df = read_result.files.filter(isnotnull("problem")).select(
                "caminho", "size_bytes", "problem"
            )
            replace_partition(invalid_files_df, refused, BATCH, batch_id)

    # Cap listing parallelism; by default, a stream launches one task per new file just to look up its size.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    reader = stream_reader(clone_session(spark, listing_conf), files_per_batch).format(
        "binaryFile"
    )
    file_metadata_df = (
        reader.schema(_BINARY_FILE_SCHEMA)
        .load(landing_dir, recursiveFileLookup=True)
        .drop("content")
    )
    return for_each_batch(file_metadata_df, ingest_batch, bronze_path)


def report_ignored_files(
    spark: SparkSession, landing_dir: str, refused: str | None = None
) -> DataFrame:
    """Return the files in ``landing_dir`` that a stream skips, with their ``problem``; write to ``refused`` if given.

    A hidden name often marks an upload in progress, and the stream ingests the file once it is renamed, so each report
    overwrites the previous one. ``plans.ingestion.bronze.load_new_files`` loads such files under their current names.
    """
    problem = when(col("path").rlike(_HIDDEN_PATH_PATTERN), HIDDEN_NAME).when(
        col("size_bytes") == 0, EMPTY
    )
    ignored_df = list_files(spark, landing_dir).filter(problem.isNotNull())
    ignored_df = ignored_df.select("caminho", "size_bytes", problem.alias("problem"))
    if refused:
        replace_partition(ignored_df, refused, BATCH, NO_BATCH)
    return ignored_df


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived student files into bronze in arrival order; return row counts per file and municipality."""
    archive_df = RAW_ARCHIVE.read(spark, data_dir).filter(
        col("fonte") == STUDENT_FILES.name
    )
    landing_dir = new_scratch_path(spark, "raw")
    bronze_path = new_scratch_path(spark, "bronze")
    for batch_files_df in split_by_range(archive_df, "ts_chegada", BACKFILL_BATCHES):
        unpack_files(batch_files_df, landing_dir)
        run_available_now(files_to_bronze(spark, landing_dir, bronze_path))
    return (
        read_table(
            spark,
            bronze_path,
            "caminho string, co_municipio bigint, in_presenca_lp int",
        )
        .groupBy("caminho", "co_municipio")
        .agg(count("*").alias("row_count"), count_if(is_present()).alias("present"))
    )
