"""Maintenance of a bronze table of event deliveries partitioned by arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, substring_index

from cartilha.sinks.compaction import TARGET_FILE_BYTES, compact_table
from cartilha.sources.parquet import read_table

ARRIVAL_DAY = "arrival_day"


def compact_arrivals(
    spark: SparkSession, table_path: str, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact small files in every partition except the latest, and return daily delivery and file statistics."""
    partition_date = substring_index("folder", "=", -1).cast("date")
    file_stats = (
        compact_table(spark, table_path, target_file_bytes)
        .withColumn(ARRIVAL_DAY, partition_date)
        .drop("folder")
    )
    deliveries = read_table(
        spark, table_path, f"id_entrega bigint, id_evento bigint, {ARRIVAL_DAY} date"
    )
    delivery_stats = deliveries.groupBy(ARRIVAL_DAY).agg(
        count("*").alias("row_count"),
        count_distinct("id_evento").alias("events"),
        F.min("id_entrega").alias("first_delivery"),
        F.max("id_entrega").alias("last_delivery"),
    )
    summary = delivery_stats.join(file_stats, ARRIVAL_DAY)
    return summary.select(
        ARRIVAL_DAY, "closed", *summary.drop(ARRIVAL_DAY, "closed").columns
    )
