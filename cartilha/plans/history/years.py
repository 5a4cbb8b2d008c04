"""Year-partitioned storage and unions of archived and newly computed years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from cartilha.functions.numbers import is_finite
from cartilha.operators.layout import union_tables
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    SCORE,
    gold_result_columns,
    is_present,
    municipality_id,
    present,
    score_summary,
)
from cartilha.scratch import new_scratch_path
from cartilha.sinks.parquet import replace_partition, overwrite_table
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import GOLD_EDITIONS, STUDENTS


def overwrite_year_partition(df: DataFrame, table_path: str, year: int) -> None:
    """Overwrite one ``ano`` partition with that year's rows from ``df``, leaving other partitions untouched."""
    replace_partition(df.filter(col("ano") == year), table_path, "ano", year)


def summarize_years(students: DataFrame) -> DataFrame:
    """Compute the row count, present student count and mean of all finite scores per year, including null years."""
    return students.groupBy("ano").agg(
        count("*").alias("row_count"),
        count_if(is_present()).alias("present"),
        avg(when(is_finite(SCORE), col(SCORE))).alias("mean_score"),
    )


def extend_time_series(editions: DataFrame, students: DataFrame) -> DataFrame:
    """Union the archived editions with yearly results from ``students``, which have no municipality name or state."""
    yearly_results = score_summary(students, MUNICIPALITY_YEAR).select(
        municipality_id(),
        "ano",
        "qtd_alunos_avaliados",
        *gold_result_columns("proficiencia_media_alunos"),
    )
    return union_tables([editions, yearly_results])


def partitioned_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write students partitioned by year, keep only those present in the latest year, and summarize the table."""
    students = STUDENTS.read(spark, data_dir)
    table_path = new_scratch_path(spark, "students")
    overwrite_table(students, table_path, partition_by=["ano"])
    (latest_year,) = students.select(F.max("ano")).first()
    if latest_year is not None:
        overwrite_year_partition(present(students), table_path, latest_year)
    return summarize_years(read_table(spark, table_path, STUDENTS.schema))


def union_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived gold editions and newly computed years into one time series."""
    return extend_time_series(
        GOLD_EDITIONS.read(spark, data_dir), STUDENTS.read(spark, data_dir)
    )
