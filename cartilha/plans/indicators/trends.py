"""Year-over-year trends. Window functions run over yearly aggregates, never over student rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, rint, row_number, when

from cartilha.functions import all_not_null
from cartilha.functions.numbers import is_finite, nan_to_null
from cartilha.plans.medallion.gold import yearly_gold
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    SCORE,
    latest_year,
    municipality_id,
    score_summary,
    scored,
)
from cartilha.rules import CUTOFF
from cartilha.sources.tables import GOLD_EDITIONS, MUNICIPALITIES, STUDENTS


def compute_national_trend(gold: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the municipal means in yearly gold, per year and rounded to two decimals.

    The means are summed as whole hundredths, so the sum is exact and summation order cannot affect rounding ties.
    """
    hundredths = rint(nan_to_null("proficiencia_media") * 100)
    return (
        gold.filter(all_not_null("ano"))
        .groupBy("ano")
        .agg(
            count("*").alias("gold_rows"),
            (rint(avg(hundredths)) / 100).alias("proficiencia_media"),
        )
    )


def compute_yearly_changes(students: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Compare each municipality's mean with the previous calendar year and label its cut-off ``movement``."""
    window = Window.partitionBy("id_municipio").orderBy("ano")
    is_consecutive = lag("ano").over(window) + 1 == col("ano")
    mean = col("mean_score")
    previous_mean = col("previous_mean")
    movement = (
        when(previous_mean.isNull(), "no_previous")
        .when(
            mean >= cutoff,
            when(previous_mean >= cutoff, "stayed_met").otherwise("reached"),
        )
        .otherwise(when(previous_mean >= cutoff, "fell").otherwise("stayed_below"))
    )
    return (
        scored(students, MUNICIPALITY_YEAR)
        .groupBy(municipality_id(), "ano")
        .agg(avg(SCORE).alias("mean_score"))
        .withColumn("previous_mean", when(is_consecutive, lag(mean).over(window)))
        .withColumns({"score_change": mean - previous_mean, "movement": movement})
    )


def find_streaks_below_cutoff(gold: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Find every streak of consecutive years in which a municipality's highest mean was below the cut-off.

    A year without a mean ends a streak. ``ongoing`` flags streaks that include the table's latest year.
    """
    years_below = (
        gold.filter(
            all_not_null("id_municipio", "ano") & is_finite("proficiencia_media")
        )
        .groupBy("id_municipio", "ano")
        .agg(F.max("proficiencia_media").alias("mean"))
        .filter(col("mean") < cutoff)
    )
    # Gaps and islands: year minus row number is constant across consecutive years, so it identifies the streak.
    streak_id = col("ano").cast("long") - row_number().over(
        Window.partitionBy("id_municipio").orderBy("ano")
    )
    return (
        years_below.withColumn("run", streak_id)
        .groupBy("id_municipio", "run")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            count("*").cast("int").alias("years"),
            F.min("mean").alias("lowest_mean"),
        )
        .withColumn("ongoing", col("last_year") == latest_year(gold))
        .drop("run")
    )


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the national trend, weighting all municipalities equally regardless of size."""
    summary = score_summary(STUDENTS.read(spark, data_dir), MUNICIPALITY_YEAR)
    return compute_national_trend(
        yearly_gold(summary, MUNICIPALITIES.read(spark, data_dir))
    )


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each municipality's year-over-year change in mean score and whether it crossed the cut-off."""
    return compute_yearly_changes(STUDENTS.read(spark, data_dir))


def below_cutoff_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks below the cut-off in archived gold, to identify municipalities that need sustained support."""
    return find_streaks_below_cutoff(GOLD_EDITIONS.read(spark, data_dir))
