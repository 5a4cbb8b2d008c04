"""Query raw files directly, before bronze ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, upper

from cartilha.concurrency import run_concurrently
from cartilha.operators.layout import union_tables
from cartilha.plans.ingestion.archive import unpack_raw_folder
from cartilha.sources.delimited import read_delimited
from cartilha.sources.inference import TYPE_COUNT_COLUMNS, infer_column_types
from cartilha.sources.raw import (
    CSV_SOURCES,
    MUNICIPAL_TARGET_FILES,
    STUDENT_FILES,
    RawFiles,
    RawSource,
    find_files,
)
from cartilha.sources.workbooks import read_workbooks


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid student CSV files with the declared schema, including each record's source file."""
    (files,) = _unpack_and_list_files(spark, data_dir, [STUDENT_FILES]).values()
    return read_delimited(files, STUDENT_FILES).records.drop("linha")


def excel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read municipal targets from all valid workbooks, preserving text such as ``> 80`` in numeric columns."""
    (files,) = _unpack_and_list_files(
        spark, data_dir, [MUNICIPAL_TARGET_FILES]
    ).values()
    records = read_workbooks(files, MUNICIPAL_TARGET_FILES).records
    return records.withColumn("linha", col("linha").cast("int")).withColumnRenamed(
        "linha", "sheet_row"
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each raw CSV column, showing which have mixed types and must stay strings in bronze."""
    files_by_source = _unpack_and_list_files(spark, data_dir, CSV_SOURCES)

    def infer_source_types(source: RawSource) -> DataFrame:
        type_counts = infer_column_types(
            read_delimited(files_by_source[source.name], source, lossless=True).kinds
        )
        header = upper("column_name").alias("column_name")
        return type_counts.select(
            lit(source.name).alias("fonte"),
            header,
            *TYPE_COUNT_COLUMNS,
            "inferred_type",
        )

    return union_tables(run_concurrently(spark, infer_source_types, CSV_SOURCES))


def _unpack_and_list_files(
    spark: SparkSession, data_dir: str, sources: Sequence[RawSource]
) -> dict[str, RawFiles]:
    return find_files(spark, unpack_raw_folder(spark, data_dir, sources), sources)
