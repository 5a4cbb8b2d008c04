"""Detect score distribution drift between loads, which range checks cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from cartilha.functions.numbers import sum_or_zero
from cartilha.operators.joins import lookup
from cartilha.operators.ordering import with_prefix_sums
from cartilha.plans.register import CODE, with_state
from cartilha.plans.students import LOAD, SCORE, scored
from cartilha.scratch import materialize
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS

# A load has drifted if its KS distance exceeds the critical value (alpha = 0.05) by more than the tolerance.
TOLERANCE = 0.1
KS_CRITICAL_COEFFICIENT = 1.36


def compute_score_drift(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between each load's scores and all earlier loads, per state.

    Students are pre-aggregated to counts per score, and prefix sums are computed in blocks to handle large states.
    Rows with a null state form one group. A state's first load has no baseline, so its results are null.
    """
    scores = with_state(scored(students).select(LOAD, CODE, SCORE), municipalities)
    # Wrap the state in a struct to make the join key null-safe.
    score_counts = materialize(
        scores.groupBy(struct("sigla_uf").alias("state"), LOAD, SCORE).count(), "scores"
    )
    baseline_size = F.sum("scored").over(
        Window.partitionBy("state").orderBy(LOAD)
    ) - col("scored")
    sample_sizes = (
        score_counts.groupBy("state", LOAD)
        .agg(F.sum("count").alias("scored"))
        .withColumn("earlier", baseline_size)
    )
    comparison = struct(LOAD, "state.sigla_uf", "scored", "earlier")
    comparisons = sample_sizes.groupBy("state").agg(
        collect_list(comparison).alias("comparisons")
    )

    applicable_comparisons = F.filter(
        "comparisons", lambda candidate: candidate[LOAD] >= col(LOAD)
    )
    is_current_load = col(f"comparison.{LOAD}") == col(LOAD)
    histograms = (
        lookup(score_counts, comparisons, "state")
        .withColumn("comparison", explode(applicable_comparisons))
        .groupBy("comparison", SCORE)
        .agg(
            sum_or_zero(when(is_current_load, col("count"))).alias("own"),
            sum_or_zero(when(~is_current_load, col("count"))).alias("other"),
        )
    )
    # Exclusive prefix sums suffice: they give the CDFs at the previous score, and both CDFs are 1 at the last score.
    prefix_sums = {"own_below": "own", "other_below": "other"}
    cumulative = with_prefix_sums(
        materialize(histograms, "steps"), ["comparison"], SCORE, prefix_sums
    ).select("comparison.*", *prefix_sums)
    cdf_diff = F.abs(
        col("own_below") / col("scored") - try_divide("other_below", "earlier")
    )
    threshold = TOLERANCE + KS_CRITICAL_COEFFICIENT * sqrt(
        1 / col("scored") + try_divide(lit(1), "earlier")
    )
    distances = cumulative.groupBy(LOAD, "sigla_uf", "scored", "earlier").agg(
        F.max(cdf_diff).alias("distance")
    )
    return distances.withColumn("drifted", col("distance") > threshold)


def load_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads whose score distribution in a state has drifted from earlier bronze loads."""
    return compute_score_drift(
        STUDENTS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )
