"""Score distribution around the cut-off, and sensitivity of the results to the cut-off value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

from cartilha.functions.numbers import percentage
from cartilha.operators.layout import union_tables
from cartilha.plans.register import with_state
from cartilha.plans.students import MUNICIPALITY_YEAR, SCORE, municipality_id, scored
from cartilha.rules import CUTOFF
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS

BAND_WIDTH = 25
LOWEST_BAND, HIGHEST_BAND = -8, 7
LOWEST_CUTOFF, HIGHEST_CUTOFF = 693, 793

# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z = 1.96


def compute_score_bands(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the count and share of students in each score band, per year and state.

    Band 0 starts at the cut-off. Out-of-range scores are clamped to the lowest or highest band.
    """
    band = _clamp_and_floor(
        (col(SCORE) - CUTOFF) / BAND_WIDTH, LOWEST_BAND, HIGHEST_BAND
    )
    municipal_counts = (
        scored(students, ["ano"])
        .groupBy(*MUNICIPALITY_YEAR, band.alias("band"))
        .count()
    )
    window = Window.partitionBy("ano", "sigla_uf")
    state_total = F.sum("students").over(window)
    running_total = F.sum("students").over(window.orderBy("band"))
    return (
        with_state(municipal_counts, municipalities)
        .groupBy("ano", "sigla_uf", "band")
        .agg(F.sum("count").alias("students"))
        .withColumn("share_pct", percentage("students", state_total))
        .withColumn("cumulative_pct", percentage(running_total, state_total))
    )


def results_by_cutoff(
    students: DataFrame,
    min_cutoff: int = LOWEST_CUTOFF,
    max_cutoff: int = HIGHEST_CUTOFF,
) -> DataFrame:
    """Count the students and municipalities that meet each integer cut-off in the range, per year.

    Each score and municipal mean is binned by the highest cut-off it meets, and the bin counts are then
    accumulated in descending order. This avoids replicating student rows for each cut-off.
    """

    def cutoff_bin(score_col: str) -> Column:
        return _clamp_and_floor(col(score_col), min_cutoff - 1, max_cutoff).alias(
            "cutoff"
        )

    scored_df = scored(students, MUNICIPALITY_YEAR)
    student_counts = scored_df.groupBy("ano", cutoff_bin(SCORE)).agg(
        count("*").alias("children")
    )
    means = scored_df.groupBy(*MUNICIPALITY_YEAR).agg(avg(SCORE).alias("mean"))
    municipality_counts = means.groupBy("ano", cutoff_bin("mean")).agg(
        count("*").alias("municipalities")
    )
    # There are at most two bins per cut-off, so the array collected for each year stays small.
    bins = collect_list(struct("cutoff", "children", "municipalities")).alias("bins")

    def count_at_or_above(field: str, cutoff: Column) -> Column:
        matching_bins = F.filter("bins", lambda x: x["cutoff"] >= cutoff)
        return aggregate(
            matching_bins,
            lit(0).cast("long"),
            lambda acc, x: acc + zeroifnull(x[field]),
        )

    literate_count = count_at_or_above("children", col("cutoff"))
    return (
        union_tables([student_counts, municipality_counts])
        .groupBy("ano")
        .agg(bins)
        .withColumn("cutoff", explode(sequence(lit(min_cutoff), lit(max_cutoff))))
        .select(
            "ano",
            "cutoff",
            literate_count.alias("literate"),
            percentage(
                literate_count, count_at_or_above("children", lit(min_cutoff - 1))
            ).alias("literacy_rate"),
            count_at_or_above("municipalities", col("cutoff")).alias(
                "municipalities_met"
            ),
        )
    )


def compute_confidence_intervals(
    students: DataFrame, cutoff: float = CUTOFF
) -> DataFrame:
    """Compute a 95% confidence interval for each municipality's yearly mean and compare it with the cut-off."""
    mean = avg(SCORE)
    margin = CONFIDENCE_Z * stddev_samp(SCORE) / sqrt(count("*"))
    verdict = (
        when(col("ci_low") >= cutoff, "above")
        .when(col("ci_high") < cutoff, "below")
        .otherwise("unclear")
    )
    return (
        scored(students, MUNICIPALITY_YEAR)
        .groupBy(municipality_id(), "ano")
        .agg(
            count("*").alias("scored"),
            mean.alias("mean_score"),
            (mean - margin).alias("ci_low"),
            (mean + margin).alias("ci_high"),
        )
        .withColumn("verdict", verdict)
    )


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of student scores in 25-point bands around the cut-off, per state and year."""
    return compute_score_bands(
        STUDENTS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def cutoff_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the literacy rate and passing municipality count for cut-offs within 50 points of the official one."""
    return results_by_cutoff(STUDENTS.read(spark, data_dir))


def status_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify municipalities as significantly above or below the cut-off, or unclear given the sample size."""
    return compute_confidence_intervals(STUDENTS.read(spark, data_dir))


def _clamp_and_floor(value: Column, lower_bound: int, upper_bound: int) -> Column:
    return floor(least(greatest(value, lit(lower_bound)), lit(upper_bound))).cast("int")
