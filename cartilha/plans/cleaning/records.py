"""Row-level cleaning of typed student records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, count, lit, when

from cartilha.functions import all_not_null
from cartilha.functions.numbers import nan_to_null
from cartilha.operators.dedup import last_per_key
from cartilha.operators.layout import replace_nan_with_null
from cartilha.plans.students import LOAD, LOAD_TIMESTAMP, SCORE, STUDENT_KEY
from cartilha.sources.tables import STUDENTS

CRITICAL_COLUMNS = ("id_aluno", "ano", "co_municipio", SCORE)


def nullify_absent_scores(students_df: DataFrame) -> DataFrame:
    """Set NaN scores and absent students' scores to null. Any other attendance flag, including null, keeps the score."""
    return students_df.withColumn(
        SCORE, when(~col("in_presenca_lp").eqNullSafe(0), nan_to_null(SCORE))
    )


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns``."""
    return df.filter(all_not_null(*columns)).dropna(subset=list(columns))


def latest_per_student(
    students_df: DataFrame, *extra_aggs: Column, per_load: bool = False
) -> DataFrame:
    """Return the record from the latest load for each non-null student key.

    NaN is replaced with null and the load timestamp is dropped. Ties within a load are broken by the smallest
    numeric values, column by column, so the result does not depend on row order.
    With ``per_load``, return one record per student and load instead.
    """
    valid_df = replace_nan_with_null(
        students_df.drop(LOAD_TIMESTAMP).filter(all_not_null(*STUDENT_KEY))
    )
    # Inverting the numeric columns turns "min, nulls last" into a plain max, which halves the comparison struct.
    inverted_cols = {
        name: -col(name) if dtype == "double" else bitwise_not(name)
        for name, dtype in valid_df.drop(*STUDENT_KEY, LOAD).dtypes
        if dtype in ("int", "bigint", "double")
    }
    keys, order_by = (
        ([*STUDENT_KEY, LOAD], [*inverted_cols])
        if per_load
        else (STUDENT_KEY, [LOAD, *inverted_cols])
    )
    return last_per_key(
        valid_df.withColumns(inverted_cols), keys, order_by, *extra_aggs
    ).withColumns(inverted_cols)


def deduplicate(students_df: DataFrame) -> DataFrame:
    """Deduplicate with ``latest_per_student`` and add a ``versions`` count. Rows with a null key are all kept."""
    null_key_df = replace_nan_with_null(
        students_df.drop(LOAD_TIMESTAMP).filter(~all_not_null(*STUDENT_KEY))
    )
    return latest_per_student(students_df, count("*").alias("versions")).unionByName(
        null_key_df.withColumn("versions", lit(1))
    )


def mask_absent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all student rows, with absent students' scores set to null."""
    return nullify_absent_scores(STUDENTS.read(spark, data_dir).drop(LOAD_TIMESTAMP))


def drop_critical_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop student rows missing a field the indicators require: student ID, year, municipality or score."""
    return drop_incomplete_rows(STUDENTS.read(spark, data_dir).drop(LOAD_TIMESTAMP))


def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per student and year, with the number of source rows it replaces."""
    return deduplicate(STUDENTS.read(spark, data_dir))
