"""List the files in a data lake as a DataFrame.

Spark's file sources skip empty and hidden files and collect the whole listing on the driver, so directories are
traversed on the executors instead. Each task descends into a limited number of subdirectories; the rest are
redistributed across all tasks until none remain.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnull, lit

from cartilha.functions.numbers import sum_or_zero
from cartilha.operators.layout import union_tables
from cartilha.scratch import materialize
from cartilha.sources.files import (
    ESCAPED_NAMES_MARKER,
    original_file_name,
    get_task_filesystem,
)
from cartilha.storage import Location

# Maximum number of directories a task lists in addition to those in its input batch.
MAX_EXTRA_FOLDERS = 64

# Metadata and temporary files that Hadoop, Spark and this library write alongside the data.
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_(common_)?metadata|_(started|committed)_.*|\..*\.crc|\.spark-staging-.*"
    rf"|.*\._COPYING_|_checkpoint|_versions|_compaction|_compacted|\.draft-.*|{ESCAPED_NAMES_MARKER}",
    re.DOTALL,
)

# An entry with a null size is a directory that has not been listed yet.
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_ENTRY_SCHEMA = "path string, size_bytes bigint, modified_ns bigint"


def list_files(
    spark: SparkSession, root: str, only: Collection[str] | None = None
) -> DataFrame:
    """Recursively list files under ``root``, including empty and hidden ones but excluding ``METADATA_FILE_PATTERN``.

    The listing is materialized eagerly. Its columns are ``path`` (relative to ``root``), ``caminho`` (the original
    file name), ``size_bytes`` and ``modified_ns``. ``only`` restricts it to the given top-level entries of ``root``.
    """
    if not Location(spark, root).exists():
        raise FileNotFoundError(root)
    filesystem, base_path = get_task_filesystem(spark, root)
    max_extra_folders = MAX_EXTRA_FOLDERS

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folders = deque(batch["path"].to_pylist())
            remaining_quota = len(folders) + max_extra_folders
            while folders and remaining_quota:
                folder, files, remaining_quota = (
                    folders.popleft(),
                    [],
                    remaining_quota - 1,
                )
                for entry in filesystem.get_file_info(
                    FileSelector(f"{base_path}/{folder}", allow_not_found=True)
                ):
                    name = entry.base_name
                    if METADATA_FILE_PATTERN.fullmatch(name) or not (
                        folder or only is None or name in only
                    ):
                        continue
                    if entry.type == FileType.Directory:
                        folders.append(f"{folder}{name}/")
                    elif entry.is_file:
                        files.append(
                            {
                                "path": folder + name,
                                "size_bytes": entry.size,
                                "modified_ns": entry.mtime_ns,
                            }
                        )
                yield pa.RecordBatch.from_pylist(files, _ENTRY_ARROW_SCHEMA)
            yield pa.RecordBatch.from_pylist(
                [{"path": folder} for folder in folders], _ENTRY_ARROW_SCHEMA
            )

    pending_df = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    listings = []
    while True:
        observation = Observation()
        is_folder = isnull("size_bytes")
        entries = pending_df.mapInArrow(list_folders, _ENTRY_SCHEMA).observe(
            observation, count_if(is_folder).alias("folders")
        )
        listings.append(materialize(entries, "listing"))
        if not observation.get["folders"]:
            files = union_tables(listings).filter(~is_folder)
            return files.select(
                original_file_name(spark, root, col("path")).alias("caminho"), "*"
            )
        pending_df = (
            listings[-1]
            .filter(is_folder)
            .select("path")
            .repartition(spark.sparkContext.defaultParallelism, "path")
        )


def table_size_bytes(spark: SparkSession, table_path: str) -> Column:
    """Return the total size of a table's data files as a scalar subquery, without opening the files."""
    data_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    return data_files.select(sum_or_zero("length")).scalar()
