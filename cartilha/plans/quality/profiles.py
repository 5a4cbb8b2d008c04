"""Data profiling for each layer: value ranges, missing values and cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when
from pyspark.sql.types import IntegralType

from cartilha.functions.numbers import sum_or_zero
from cartilha.operators.checks import ValueRange, check_value_ranges
from cartilha.operators.layout import union_tables, replace_nan_with_null
from cartilha.plans.students import LOAD, LOAD_TIMESTAMP, SCORE
from cartilha.rules import HIGHEST_SCORE, LOWEST_SCORE
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import (
    GOLD_EDITIONS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    STUDENTS,
    TABLES,
)
from cartilha.storage import Location

LIMITS = {
    STUDENTS: (
        ValueRange(SCORE, LOWEST_SCORE, HIGHEST_SCORE),
        ValueRange("in_presenca_lp", 0, 1, allow_missing=False),
    ),
    MUNICIPALITIES: (
        ValueRange("vl_media_lp", LOWEST_SCORE, HIGHEST_SCORE),
        ValueRange("pc_aluno_alfabetizado", 0, 100),
    ),
    MUNICIPAL_TARGETS: (ValueRange("meta", 0, 100),),
    GOLD_EDITIONS: (
        ValueRange("proficiencia_media", LOWEST_SCORE, HIGHEST_SCORE),
        ValueRange("qtd_alunos_avaliados", low=0, allow_missing=False),
    ),
}


def profile_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count, missing count, exact distinct count, min and max per ``by`` group and numeric column.

    Value counts are partially aggregated before the shuffle, which then partitions them by value.
    """
    # Unpivot integral columns separately, because distinct large integers can collide when cast to double.
    integral_columns = [
        name for name in columns if isinstance(df.schema[name].dataType, IntegralType)
    ]
    fractional_columns = [name for name in columns if name not in integral_columns]
    value_counts = union_tables(
        replace_nan_with_null(df)
        .unpivot(list(by), names, "column_name", "value")
        .groupBy(*by, "column_name", "value")
        .count()
        .withColumn("value", col("value").cast("double"))
        for names in (integral_columns, fractional_columns)
        if names
    )
    return value_counts.groupBy(*by, "column_name").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(when(isnull("value"), col("count"))).alias("missing"),
        count("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every table in ``data_dir`` and flag missing expected tables, as a post-load sanity check."""
    folder = Location(spark, data_dir)
    parquet_names = [name for name in folder.names() if name.endswith(".parquet")]
    paths = {
        name.removesuffix(".parquet"): folder.child(name).path for name in parquet_names
    }
    paths |= {table.name: table.locate(spark, data_dir) for table in TABLES}

    def count_rows(name: str) -> DataFrame:
        if not Location(spark, paths[name]).exists():
            return spark.range(0, 1, 1, 1).select(lit(name), lit(None).cast("long"))
        # Row counts come from the Parquet footers, so a placeholder schema is enough.
        return read_table(spark, paths[name], "unread int").select(
            lit(name), count("*")
        )

    counts = union_tables(
        count_rows(name).toDF("table_name", "row_count") for name in paths
    )
    return counts.withColumns(
        {"is_empty": col("row_count") == 0, "is_missing": isnull("row_count")}
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the scores, percentages, flags and counts in each layer are within their valid ranges."""
    return union_tables(
        check_value_ranges(table.read(spark, data_dir), ranges).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, ranges in LIMITS.items()
    )


def student_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every student column per load, to help detect anomalous loads."""
    students = STUDENTS.read(spark, data_dir)
    return profile_columns(
        students, students.drop(LOAD, LOAD_TIMESTAMP).columns, by=[LOAD]
    )
