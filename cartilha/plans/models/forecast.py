"""One-year-ahead forecasts from each municipality's long-term linear trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, regr_slope

from cartilha.functions import all_not_null
from cartilha.plans.students import is_on_scale, latest_year
from cartilha.sources.tables import GOLD_EDITIONS


def forecast_means(gold: DataFrame) -> DataFrame:
    """Fit a least-squares line to each municipality's yearly means and predict the table's latest year and the next.

    Out-of-range means are ignored, and a municipality with a single year of data gets null predictions.
    """

    def predict(year: Column) -> Column:
        return col("mean_value") + col("slope") * (year - col("mean_year"))

    next_year = col("forecast_year")
    return (
        gold.filter(
            all_not_null("id_municipio", "ano") & is_on_scale("proficiencia_media")
        )
        .groupBy("id_municipio", "ano")
        .agg(avg("proficiencia_media").alias("value"))
        .groupBy("id_municipio")
        .agg(
            count("*").cast("int").alias("years"),
            avg("ano").alias("mean_year"),
            avg("value").alias("mean_value"),
            regr_slope("value", "ano").alias("slope"),
        )
        .withColumn("forecast_year", latest_year(gold) + 1)
        .select(
            "id_municipio",
            "years",
            next_year,
            predict(next_year - 1).alias("fitted_latest"),
            predict(next_year).alias("forecast"),
        )
    )


def score_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each municipality's next mean score from its historical trend, as an early warning."""
    return forecast_means(GOLD_EDITIONS.read(spark, data_dir))
