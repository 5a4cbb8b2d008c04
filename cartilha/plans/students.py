"""Student filters and base aggregates shared by all indicators.

Jobs apply these aggregates *before* any join, so the largest table is scanned once and only per-group partial
sums are shuffled, regardless of skew across municipalities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from cartilha.functions import all_not_null
from cartilha.functions.numbers import (
    is_finite,
    nan_to_null,
    percentage,
    round_half_even,
)
from cartilha.rules import (
    COMPUTED_STATUS,
    CUTOFF,
    HIGHEST_SCORE,
    LOWEST_SCORE,
    StatusRule,
)

SCORE = "vl_proficiencia_lp"
LOAD = "nu_carga"
LOAD_TIMESTAMP = "bronze_ts"
MUNICIPALITY_YEAR = ("co_municipio", "ano")

# Student IDs are only unique within a year. The ID comes first because Spark sorts fastest on a selective first key.
STUDENT_KEY = ("id_aluno", "ano")


def is_present() -> Column:
    """Whether the student took the test. Absent, unknown and null attendance flags do not match."""
    return col("in_presenca_lp") == 1


def is_scored() -> Column:
    """Whether the student took the test and has a finite score."""
    return is_present() & is_finite(SCORE)


def is_literate(cutoff: float = CUTOFF) -> Column:
    """Whether the score is at or above the cut-off; null if the score is missing."""
    return nan_to_null(SCORE) >= cutoff


def is_on_scale(score_column: str = SCORE) -> Column:
    """Whether the score is within the test's valid range."""
    return col(score_column).between(LOWEST_SCORE, HIGHEST_SCORE)


def present(students: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Filter to students who took the test and have no nulls in ``required_columns``."""
    return students.filter(is_present() & all_not_null(*required_columns))


def scored(students: DataFrame, required_columns: Sequence[str] = ()) -> DataFrame:
    """Filter to present students with a finite score and no nulls in ``required_columns``."""
    return students.filter(is_scored() & all_not_null(*required_columns))


def latest_year(df: DataFrame) -> Column:
    """Return the maximum ``ano`` as a scalar subquery that Spark pushes down into later scans."""
    return df.select(F.max("ano")).scalar()


def filter_latest_year(df: DataFrame) -> DataFrame:
    """Filter to rows with the maximum ``ano``."""
    return df.filter(col("ano") == latest_year(df))


def municipality_id() -> Column:
    """Return the municipality code aliased to the column name used in gold tables and reports."""
    return col("co_municipio").alias("id_municipio")


def score_summary(students: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean score and count of present students per non-null key. Supports batch and streaming input.

    ``proficiencia_media_alunos`` ignores missing scores. ``qtd_alunos_avaliados`` counts rows with a non-null
    student ID, whether or not they have a score.
    """
    return (
        present(students, keys)
        .groupBy(*keys)
        .agg(
            avg(nan_to_null(SCORE)).alias("proficiencia_media_alunos"),
            count("id_aluno").alias("qtd_alunos_avaliados"),
        )
    )


def score_totals(students: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``score_summary``, but return additive aggregates: the student count, ``score_sum`` and ``scores``."""
    return (
        present(students, keys)
        .groupBy(*keys)
        .agg(
            count("id_aluno").alias("qtd_alunos_avaliados"),
            F.sum(nan_to_null(SCORE)).alias("score_sum"),
            count(nan_to_null(SCORE)).alias("scores"),
        )
    )


def gold_result_columns(
    mean: Column | str, rule: StatusRule = COMPUTED_STATUS
) -> list[Column]:
    """Return the gold result columns: the mean rounded to two decimals, and the status of the *unrounded* mean."""
    rounded_mean = round_half_even(nan_to_null(mean), 2)
    return [
        rounded_mean.alias("proficiencia_media"),
        rule.classify(mean).alias("status_alfabetizacao"),
    ]


def literacy_counts(cutoff: float = CUTOFF) -> list[Column]:
    """Return the aggregates ``scored`` (rows with a score) and ``literate`` (rows at or above the cut-off)."""
    return [
        count(nan_to_null(SCORE)).alias("scored"),
        count_if(is_literate(cutoff)).alias("literate"),
    ]


def literacy_rate() -> Column:
    """Return the percentage of literate students, computed from the ``literacy_counts`` columns."""
    return percentage("literate", "scored")
