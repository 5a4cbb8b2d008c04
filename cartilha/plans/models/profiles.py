"""Cluster municipalities with similar results so that support can be tailored to each cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, floor, lit, struct, when

from cartilha.functions import all_not_null
from cartilha.functions.numbers import percentage
from cartilha.operators.kmeans import (
    fit_clusters,
    compute_centroids,
    standardize_features,
)
from cartilha.operators.ordering import with_rank
from cartilha.plans.students import (
    SCORE,
    filter_latest_year,
    is_literate,
    is_present,
    is_scored,
    municipality_id,
)
from cartilha.scratch import materialize
from cartilha.sources.tables import STUDENTS

PROFILE_COUNT = 5
FEATURES = ("mean_score", "literacy_rate", "attendance_rate")


def build_municipal_features(students: DataFrame) -> DataFrame:
    """Compute the mean score, literacy rate and attendance rate of each municipality with scored students."""
    return (
        students.filter(all_not_null("co_municipio"))
        .groupBy(municipality_id())
        .agg(
            avg(when(is_scored(), col(SCORE))).alias("mean_score"),
            percentage(
                count_if(is_scored() & is_literate()), count_if(is_scored())
            ).alias("literacy_rate"),
            percentage(count_if(is_present()), count("*")).alias("attendance_rate"),
        )
        .filter(all_not_null("mean_score"))
    )


def assign_clusters(features: DataFrame, k: int = PROFILE_COUNT) -> DataFrame:
    """Run k-means on the standardized features and add ``cluster_id``, from 1 (lowest mean scores) to ``k``.

    Centroids are initialized from equal-size buckets of mean score, so the clusters are at least as compact as
    those buckets.
    """
    materialized = materialize(features, "features")
    scaled_features = standardize_features(materialized, FEATURES)
    points = materialized.withColumns(scaled_features)
    feature_columns = list(scaled_features)
    ranked = with_rank(points, [], struct("mean_score", "id_municipio"))
    initial_centroids = compute_centroids(ranked, feature_columns, _ntile_bucket(k))
    cluster_id = (
        fit_clusters(points, feature_columns, initial_centroids, k)
        if initial_centroids
        else lit(1)
    )
    return points.select(*features.columns, cluster_id.alias("cluster_id"))


def municipality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the latest year's municipalities into five clusters by score, literacy and attendance."""
    return assign_clusters(
        build_municipal_features(filter_latest_year(STUDENTS.read(spark, data_dir)))
    )


def _ntile_bucket(num_buckets: int) -> Column:
    """Return a ranked row's zero-based NTILE bucket. Remainder rows go to the first buckets."""
    index = col("rows_before")
    size = floor(col("group_rows") / num_buckets)
    extra = col("group_rows") % num_buckets
    return floor(
        when(index < extra * (size + 1), index / (size + 1)).otherwise(
            (index - extra) / size
        )
    )
