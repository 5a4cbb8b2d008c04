"""Exact percentiles and ranks, computed without sorting a large municipality or a whole year in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartilha.functions.numbers import percentage
from cartilha.operators.joins import lookup
from cartilha.operators.layout import union_tables
from cartilha.operators.ordering import with_rank
from cartilha.operators.percentiles import (
    compute_percentiles_from_ranks,
    rank_distinct_values,
)
from cartilha.plans.students import MUNICIPALITY_YEAR, SCORE, municipality_id, scored
from cartilha.sources.tables import STUDENTS

PERCENTS = (10, 25, 50, 75, 90)


def compute_exact_percentiles(
    students: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute interpolated score percentiles by year, per municipality and nationally (null ``id_municipio``)."""
    scores = scored(students, MUNICIPALITY_YEAR).select(*MUNICIPALITY_YEAR, SCORE)
    municipal = compute_percentiles_from_ranks(
        with_rank(scores, MUNICIPALITY_YEAR, SCORE), MUNICIPALITY_YEAR, SCORE, percents
    )
    national = compute_percentiles_from_ranks(
        rank_distinct_values(scores, ["ano"], SCORE), ["ano"], SCORE, percents
    )
    return union_tables([municipal, national]).select(
        "ano",
        municipality_id(),
        col("group_rows").alias("scored"),
        *[f"p{percent}" for percent in percents],
    )


def rank_students(students: DataFrame) -> DataFrame:
    """Return each scored row with its municipal rank (1 is best) and national percentile within its year."""
    scores = scored(students, MUNICIPALITY_YEAR).select(
        "id_aluno", "ano", "co_municipio", SCORE
    )
    national_percentiles = rank_distinct_values(scores, ["ano"], SCORE).select(
        SCORE,
        "ano",
        percentage("rows_before", "group_rows").alias("national_percentile"),
    )
    municipal_ranks = with_rank(scores, MUNICIPALITY_YEAR, -col(SCORE))
    return lookup(municipal_ranks, national_percentiles, [SCORE, "ano"]).select(
        *scores.columns,
        (col("rows_before") + 1).alias("municipal_rank"),
        "national_percentile",
    )


def score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact score percentiles by year, per municipality and nationally."""
    return compute_exact_percentiles(STUDENTS.read(spark, data_dir))


def student_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's municipal rank and national percentile."""
    return rank_students(STUDENTS.read(spark, data_dir))
