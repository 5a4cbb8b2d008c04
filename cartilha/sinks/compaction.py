"""Small-file compaction for a Parquet table partitioned by a single column, such as the ingestion date.

Partitions are first copied to a hidden staging folder inside the table, then overwritten from that copy. If a run is
interrupted in between, the next run finds the staged copy and retries the overwrite, so no rows are lost or duplicated.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    pmod,
    substring_index,
    xxhash64,
)

from cartilha.session import clone_session
from cartilha.sinks.parquet import replace_partitions
from cartilha.sources.inventory import list_files
from cartilha.storage import Location, OwnedFolder, join_path

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

_COPIES = "_compaction"
_RESULT_NOTE = "_compacted"
_FILE_NUMBER = "_file_number"

# Preserve partition values as strings, and have each task write one file per partition.
_SETTINGS = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    "spark.sql.files.maxRecordsPerFile": "0",
    "spark.sql.parquet.mergeSchema": "true",
}


@dataclass(frozen=True)
class _Partition:
    folder: str
    files: int
    size_bytes: int

    @property
    def state(self) -> str:
        return f"{self.files} files, {self.size_bytes} bytes"


def get_partition_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Return each partition's ``folder``, data file count (``files``) and total ``size_bytes``."""
    data_files = list_files(spark, table).filter(
        col("path").rlike(r"\A[^/]+=[^/]*/[^_./][^/]*\z")
    )
    folder = substring_index("path", "/", 1).alias("folder")
    return data_files.groupBy(folder).agg(
        count("*").alias("files"), F.sum("size_bytes").alias("size_bytes")
    )


def compact_table(
    spark: SparkSession, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact every partition except the latest to at most ``ceil(size_bytes / file_bytes)`` files. Idempotent.

    Returns each ``folder``, whether it is ``closed``, and its file count and size before and after compaction.
    """
    session = clone_session(spark, _SETTINGS)
    _recover_interrupted_runs(session, table)
    sizes_before = get_partition_sizes(spark, table)
    partitions = sorted(
        (_Partition(*row) for row in sizes_before.collect()), key=_partition_sort_key
    )
    target_file_counts = {
        partition.folder: num_files
        for partition in partitions[:-1]
        if partition.files > (num_files := math.ceil(partition.size_bytes / file_bytes))
        and _read_compaction_marker(spark, table, partition)
        != f"{partition.state} for {file_bytes}"
    }
    if target_file_counts:
        staging_folder = OwnedFolder(session, join_path(table, _COPIES), "copy")
        _stage_partitions(session, table, target_file_counts, staging_folder.path)
        _commit_staged_partitions(session, table, staging_folder.name)
        staging_folder.remove()
    sizes_after = get_partition_sizes(spark, table)
    # Compaction reduces a partition's total size, so write a marker to stop the next run from compacting it again.
    for partition in (
        _Partition(*row) for row in sizes_after.filter(col("files") > 1).collect()
    ):
        if partition.folder in target_file_counts:
            marker = Location(spark, join_path(table, partition.folder, _RESULT_NOTE))
            marker.create_text(f"{partition.state} for {file_bytes}")
    is_closed = col("folder") != (partitions[-1].folder if partitions else "")
    summary = sizes_before.toDF("folder", "files_before", "bytes_before").join(
        sizes_after.toDF("folder", "files_after", "bytes_after"), "folder"
    )
    return summary.select(
        "folder",
        is_closed.alias("closed"),
        "files_before",
        "files_after",
        "bytes_before",
        "bytes_after",
    )


def _partition_sort_key(partition: _Partition) -> tuple:
    """Sort by length, then lexicographically, which orders both dates and integers. The null partition sorts first."""
    return (
        "__HIVE_DEFAULT_PARTITION__" not in partition.folder,
        len(partition.folder),
        partition.folder,
    )


def _read_compaction_marker(
    spark: SparkSession, table: str, partition: _Partition
) -> str | None:
    marker = Location(spark, join_path(table, partition.folder, _RESULT_NOTE))
    return marker.read_text() if marker.exists() else None


def _stage_partitions(
    spark: SparkSession, table: str, wanted: dict[str, int], copy: str
) -> None:
    """Copy the partitions to the staging path ``copy``, assigning each row an output file number in its partition."""
    partition_column = next(iter(wanted)).partition("=")[0]
    df = spark.read.option("basePath", table).parquet(
        *[join_path(table, folder) for folder in wanted]
    )
    file_path = col("_metadata.file_path")
    row_index = col("_metadata.row_index")
    partition_values = [unquote(folder.partition("=")[2]) for folder in wanted]
    num_files = coalesce(
        map_from_arrays(lit(partition_values), lit(list(wanted.values())))[
            col(partition_column)
        ],
        lit(1),
    )
    df.withColumn(
        _FILE_NUMBER, pmod(xxhash64(file_path, row_index), num_files)
    ).write.partitionBy(partition_column).parquet(copy)


def _commit_staged_partitions(spark: SparkSession, table: str, copy: str) -> None:
    staged = spark.read.parquet(join_path(table, _COPIES, copy))
    partition_column = staged.columns[-1]
    replace_partitions(
        staged.repartition(partition_column, _FILE_NUMBER).drop(_FILE_NUMBER),
        table,
        partition_column,
    )
    Location(spark, join_path(table, _COPIES, f"{copy}.done")).create_text("")


def _recover_interrupted_runs(spark: SparkSession, table: str) -> None:
    staging_root = Location(spark, join_path(table, _COPIES))
    names = set(staging_root.names())
    for name in names:
        if (
            f"{name}.done" not in names
            and not name.endswith(".done")
            and staging_root.child(f"{name}/_SUCCESS").exists()
        ):
            _commit_staged_partitions(spark, table, name)
            log.warning(
                "Finished a stopped compaction; its copy %s is no longer needed",
                staging_root.child(name).path,
            )
