"""Approximate state and national aggregates using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from cartilha.plans.register import with_non_null_state
from cartilha.plans.students import SCORE, present, scored
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS

PERCENTS = (10, 50, 90)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 400

# HyperLogLog sketches use 2 ** REGISTER_BITS registers, for a standard error of 0.8%.
REGISTER_BITS = 14

_GROUPING_SETS = [["ano", "sigla_uf"], ["ano"]]


def estimate_quantiles(
    students: DataFrame, municipalities: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate score quantiles by year, per state and across all states (null ``sigla_uf``)."""
    quantiles = percentile_approx(
        SCORE, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        with_non_null_state(scored(students, ["ano"]), municipalities)
        .groupingSets(_GROUPING_SETS, "ano", "sigla_uf")
        .agg(
            count("*").alias("scored"),
            *[quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percents)],
        )
    )


def estimate_distinct_counts(
    students: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Estimate distinct counts of present students and their schools by year, per state and across all states."""
    id_columns = {"students": "id_aluno", "schools": "id_escola"}
    sketches = [
        hll_sketch_agg(column, REGISTER_BITS).alias(name)
        for name, column in id_columns.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_columns
    ]
    return (
        with_non_null_state(present(students, ["ano"]), municipalities)
        .groupBy("sigla_uf", "ano")
        .agg(count("*").alias("row_count"), *sketches)
        .groupingSets(_GROUPING_SETS, "ano", "sigla_uf")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles by year, per state and nationally."""
    return estimate_quantiles(
        STUDENTS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct students and schools assessed per state and year, without double-counting resent rows."""
    return estimate_distinct_counts(
        STUDENTS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )
