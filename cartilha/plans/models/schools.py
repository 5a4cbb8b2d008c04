"""School-level estimates that use shrinkage to reduce small-sample noise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    struct,
)

from cartilha.functions.numbers import sum_or_zero
from cartilha.operators.joins import lookup
from cartilha.plans.register import CODE
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    SCORE,
    is_literate,
    is_on_scale,
    latest_year,
    municipality_id,
    present,
    scored,
)
from cartilha.scratch import materialize
from cartilha.sources.tables import STUDENTS

EFFECT_PENALTY = 10.0

SCHOOL_TYPE_COLUMNS = ("tp_dependencia", "tp_localizacao")
RISK_FEATURES = (CODE, "id_escola", *SCHOOL_TYPE_COLUMNS)

# Grouping levels in fitting order, each with the prior variance of its effects on the log-odds scale.
RISK_LEVELS = (
    (SCHOOL_TYPE_COLUMNS, 0.25),
    ((CODE,), 0.25),
    ((CODE, "id_escola"), 0.15),
)

_MAX_LOG_ODDS = 12.0


def compute_adjusted_means(
    students: DataFrame, penalty: float = EFFECT_PENALTY
) -> DataFrame:
    """Compute each school's yearly mean, shrunk towards the municipal and national means. Small schools shrink more.

    Scores are modelled as the yearly mean plus a municipality effect plus a school effect, with a ridge
    ``penalty`` on all effects. Schools are nested in municipalities, so there is a closed-form solution: a school
    with ``n`` rows has weight ``n / (n + penalty)`` on its deviation from the municipality estimate. That
    estimate is the average of the school means under those weights, including the yearly mean with weight 1.
    """
    school_keys = [*MUNICIPALITY_YEAR, "id_escola"]
    size = col("scored")
    mean = col("raw_mean")
    weight = col("scored") / (col("scored") + penalty)
    school_stats = materialize(
        present(students, school_keys)
        .filter(is_on_scale())
        .groupBy(*school_keys)
        .agg(count("*").alias("scored"), avg(SCORE).alias("raw_mean")),
        "schools",
    )
    year_means = school_stats.groupBy("ano").agg(
        (F.sum(size * mean) / F.sum(size)).alias("year_mean")
    )
    municipal_sums = school_stats.groupBy(*MUNICIPALITY_YEAR).agg(
        F.sum(weight).alias("trust"), F.sum(weight * mean).alias("trusted")
    )
    municipal_mean = (col("year_mean") + col("trusted")) / (1 + col("trust"))
    return lookup(
        lookup(school_stats, municipal_sums, list(MUNICIPALITY_YEAR)), year_means, "ano"
    ).select(
        "ano",
        municipality_id(),
        "id_escola",
        size,
        mean,
        (municipal_mean + weight * (mean - municipal_mean)).alias("adjusted_mean"),
    )


def predict_risk(students: DataFrame) -> DataFrame:
    """Predict the probability that a student is not literate, per school in the latest year.

    Fits a stagewise logistic model on earlier years. Starting from the overall log-odds, each of the ``RISK_LEVELS``
    adds a per-group effect: one Newton step on the residuals, regularized by the level's prior variance.
    Groups with no training rows get a zero effect, so a new school falls back to its school type and municipality.
    """
    is_latest = col("is_latest")
    not_literate = ~is_literate()
    feature_counts = materialize(
        scored(students, ["ano"])
        .withColumn("is_latest", col("ano") == latest_year(students))
        .groupBy(*RISK_FEATURES)
        .agg(
            count_if(is_latest).alias("scored"),
            count_if(is_latest & not_literate).alias("not_literate"),
            count_if(~is_latest).alias("seen"),
            count_if(~is_latest & not_literate).alias("seen_not_literate"),
        ),
        "cells",
    )
    positives = sum_or_zero("seen_not_literate")
    model = feature_counts.withColumn(
        "log_odds",
        feature_counts.select(
            log((positives + 1) / (sum_or_zero("seen") - positives + 1))
        ).scalar(),
    )
    for features, variance in RISK_LEVELS:
        model = _add_effects(model, features, variance)
    return model.filter(col("scored") > 0).select(
        *RISK_FEATURES, "scored", "not_literate", _risk_probability().alias("risk")
    )


def school_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw and shrinkage-adjusted mean score per school and year."""
    return compute_adjusted_means(STUDENTS.read(spark, data_dir))


def literacy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the predicted risk of not being literate and the observed counts, per school in the latest year."""
    return predict_risk(STUDENTS.read(spark, data_dir))


def _risk_probability() -> Column:
    log_odds = least(greatest("log_odds", lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))
    return 1 / (1 + exp(-log_odds))


def _add_effects(
    model: DataFrame, features: Sequence[str], variance: float
) -> DataFrame:
    # Cast the features to a string join key so that null is treated as a regular category.
    keyed = model.withColumn("group", struct(*features).cast("string"))
    residual = _deterministic_sum(
        col("seen_not_literate") - col("seen") * _risk_probability()
    )
    fisher_information = _deterministic_sum(
        col("seen") * _risk_probability() * (1 - _risk_probability())
    )
    effects = keyed.groupBy("group").agg(
        (residual / (fisher_information + 1 / variance)).alias("effect")
    )
    updated = lookup(keyed, effects, "group").withColumn(
        "log_odds", col("log_odds") + col("effect")
    )
    return updated.select(*model.columns)


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point (three decimals), so the result is independent of row order and exactly reproducible."""
    return F.sum(rint(value * 1000).cast("long")) / 1000
