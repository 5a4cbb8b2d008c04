"""Literacy rates compared with the agreed municipal and state targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, regr_slope, when

from cartilha.functions.numbers import nan_to_null
from cartilha.plans.register import with_non_null_state
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    literacy_counts,
    literacy_rate,
    municipality_id,
    scored,
)
from cartilha.sources.tables import (
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    STATE_TARGETS,
    STUDENTS,
)


def get_highest_targets(targets: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate targets by ``key_col`` and year, keeping the highest ``meta``."""
    return targets.groupBy(key_col, "ano").agg(F.max(nan_to_null("meta")).alias("meta"))


def compute_municipal_progress(students: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the literacy rate, target, ``gap`` and ``target_met`` flag for each municipality and year with scores."""
    counts = (
        scored(students, MUNICIPALITY_YEAR)
        .groupBy(municipality_id(), "ano")
        .agg(*literacy_counts())
    )
    return _compare_to_targets(counts, targets, "id_municipio")


def compute_state_progress(
    students: DataFrame, municipalities: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return the ``compute_municipal_progress`` metrics per state, weighting municipalities by student count."""
    municipal_counts = (
        scored(students, MUNICIPALITY_YEAR)
        .groupBy(*MUNICIPALITY_YEAR)
        .agg(*literacy_counts())
    )
    state_counts = (
        with_non_null_state(municipal_counts, municipalities)
        .groupBy("sigla_uf", "ano")
        .agg(F.sum("scored").alias("scored"), F.sum("literate").alias("literate"))
    )
    return _compare_to_targets(state_counts, targets, "sigla_uf")


def final_target_outlook(students: DataFrame, targets: DataFrame) -> DataFrame:
    """Compare each municipality's historical yearly gain with the gain required to reach its final target.

    ``yearly_gain`` is the least-squares slope of its literacy rates, in points per year; null with a single year.
    ``needed_gain`` is the gap from the latest rate divided by the remaining years; null without a later target.
    """
    rates = (
        scored(students, MUNICIPALITY_YEAR)
        .groupBy(municipality_id(), "ano")
        .agg(*literacy_counts())
        .groupBy("id_municipio")
        .agg(
            F.max("ano").alias("latest_year"),
            max_by(literacy_rate(), "ano").alias("literacy_rate"),
            regr_slope(literacy_rate(), "ano").alias("yearly_gain"),
        )
    )
    final_targets = (
        get_highest_targets(targets, "id_municipio")
        .dropna()
        .groupBy("id_municipio")
        .agg(F.max("ano").alias("target_year"), max_by("meta", "ano").alias("meta"))
    )
    years_left = col("target_year") - col("latest_year")
    return (
        rates.join(final_targets, "id_municipio", "left")
        .withColumn(
            "needed_gain",
            when(years_left > 0, (col("meta") - col("literacy_rate")) / years_left),
        )
        .withColumn(
            "on_track", F.round(col("yearly_gain") - col("needed_gain"), 9) >= 0
        )
    )


def join_targets_municipal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each municipality's yearly literacy rate with its target."""
    return compute_municipal_progress(
        STUDENTS.read(spark, data_dir), MUNICIPAL_TARGETS.read(spark, data_dir)
    )


def join_targets_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's yearly literacy rate with its target."""
    return compute_state_progress(
        *[
            table.read(spark, data_dir)
            for table in (STUDENTS, MUNICIPALITIES, STATE_TARGETS)
        ]
    )


def target_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project which municipalities will reach their final target if their current trend continues."""
    return final_target_outlook(
        STUDENTS.read(spark, data_dir), MUNICIPAL_TARGETS.read(spark, data_dir)
    )


def _compare_to_targets(
    counts: DataFrame, targets: DataFrame, key_col: str
) -> DataFrame:
    return (
        counts.withColumn("literacy_rate", literacy_rate())
        .join(get_highest_targets(targets, key_col), [key_col, "ano"], "left")
        .withColumn("gap", col("literacy_rate") - col("meta"))
        .withColumn("target_met", col("gap") >= 0)
    )
