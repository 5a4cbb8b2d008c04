"""File inventory and storage usage of a data lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index

from cartilha.operators.joins import lookup
from cartilha.scratch import new_scratch_path
from cartilha.sources.inventory import list_files
from cartilha.sources.landing import unpack_files
from cartilha.sources.tables import RAW_ARCHIVE


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """List every file under ``root`` with its size and the total size of its ``<layer>/<table>`` folder."""
    files = list_files(spark, root).withColumn(
        "folder", substring_index("caminho", "/", 2)
    )
    folder_sizes = files.groupBy("folder").agg(
        F.sum("size_bytes").alias("folder_bytes")
    )
    size_kb = (col("size_bytes") / 1024).alias("size_kb")
    return lookup(files, folder_sizes, "folder").select(
        "caminho", "folder", "size_bytes", size_kb, "folder_bytes"
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the archived raw files into a new lake root and list them, including empty and unreadable files."""
    root = new_scratch_path(spark, "lake")
    unpack_files(RAW_ARCHIVE.read(spark, data_dir), root)
    return inventory(spark, root)
