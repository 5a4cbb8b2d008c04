"""Literacy and attendance rates computed from student-level records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from cartilha.functions import all_not_null
from cartilha.functions.numbers import nan_to_null, percentage
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    SCORE,
    is_present,
    literacy_counts,
    literacy_rate,
    municipality_id,
    present,
)
from cartilha.rules import CUTOFF, STUDENT_STATUS, StatusRule
from cartilha.sources.tables import STUDENTS


def label_students(students: DataFrame, rule: StatusRule = STUDENT_STATUS) -> DataFrame:
    """Return each present student's row with a ``status`` derived from the unrounded score."""
    return present(students).select(
        "id_aluno",
        "ano",
        "co_municipio",
        nan_to_null(SCORE).alias(SCORE),
        rule.classify(SCORE).alias("status"),
    )


def literacy_by_municipality(students: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Compute the percentage of present, scored students who meet the cut-off, per municipality and year."""
    return (
        present(students, MUNICIPALITY_YEAR)
        .groupBy(municipality_id(), "ano")
        .agg(*literacy_counts(cutoff))
        .withColumn("taxa_alfabetizacao", literacy_rate())
    )


def attendance_by_municipality(students: DataFrame) -> DataFrame:
    """Count enrolled rows by attendance flag, and present rows without a score, per municipality and year."""
    enrolled = count("*")
    attended = count_if(is_present())
    absent = count_if(col("in_presenca_lp") == 0)
    return (
        students.filter(all_not_null(*MUNICIPALITY_YEAR))
        .groupBy(municipality_id(), "ano")
        .agg(
            enrolled.alias("enrolled"),
            attended.alias("present"),
            absent.alias("absent"),
            (enrolled - attended - absent).alias("unknown_flag"),
            count_if(is_present() & nan_to_null(SCORE).isNull()).alias(
                "present_unscored"
            ),
            percentage(attended, enrolled).alias("attendance_rate"),
        )
    )


def classify_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each present student as literate or not."""
    return label_students(STUDENTS.read(spark, data_dir))


def student_literacy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of literate students per municipality and year from individual scores."""
    return literacy_by_municipality(STUDENTS.read(spark, data_dir))


def attendance_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test participation per municipality and year, showing how many students each result excludes."""
    return attendance_by_municipality(STUDENTS.read(spark, data_dir))
