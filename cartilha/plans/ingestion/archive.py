"""Extraction of raw files from a data directory's archive table into a directory that file readers can open."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from cartilha.scratch import new_scratch_path
from cartilha.sources.landing import unpack_by_source
from cartilha.sources.raw import RawSource
from cartilha.sources.tables import RAW_ARCHIVE
from cartilha.storage import Location


def unpack_raw_folder(
    spark: SparkSession, data_dir: str, sources: Sequence[RawSource]
) -> str:
    """Unpack the archived files of ``sources`` into a scratch directory, one subdirectory each, and return its path."""
    raw_dir = Location(spark, new_scratch_path(spark, "raw"))
    source_names = [source.name for source in sources]
    for name in source_names:
        raw_dir.child(name).make_folder()
    unpack_by_source(
        RAW_ARCHIVE.read(spark, data_dir).filter(col("fonte").isin(source_names)),
        raw_dir.path,
    )
    return raw_dir.path
