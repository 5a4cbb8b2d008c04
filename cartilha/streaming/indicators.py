"""Streaming aggregations over all deliveries: per municipality and year, and per state and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, when, window
from pyspark.sql.streaming import DataStreamWriter

from cartilha.functions import all_not_null
from cartilha.plans.medallion.gold import yearly_gold
from cartilha.plans.register import CODE, with_state
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    SCORE,
    is_present,
    is_scored,
    score_summary,
)
from cartilha.scratch import new_scratch_path
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.tables import EVENTS, MUNICIPALITIES
from cartilha.streaming.replay import (
    BATCH,
    backfill,
    for_each_batch,
    build_small_state_session,
)

LATENESS_THRESHOLD = "INTERVAL 1 HOUR"

_HOUR_KEY = ("hour_start", "sigla_uf")
_HOURLY_SUM_COLUMNS = ("deliveries", "present", "late", "score_sum", "scores")


def events_to_yearly_gold(
    events: DataFrame, municipalities: DataFrame, gold: VersionedTable
) -> DataStreamWriter:
    """Keep ``gold`` equal to the yearly gold table that a batch run would produce from all deliveries so far.

    The streaming state is one sum and two counts per municipality and year, so a late row simply updates its group.
    Read ``events`` with a session from ``build_small_state_session``.
    """

    def publish_batch(summary_df: DataFrame, batch_id: int) -> None:
        gold.replace(yearly_gold(summary_df, municipalities), batch=batch_id)

    return for_each_batch(
        score_summary(events, MUNICIPALITY_YEAR), publish_batch, gold.path
    ).outputMode("complete")


def events_to_hourly_progress(
    events: DataFrame, municipalities: DataFrame, hours: VersionedTable
) -> DataStreamWriter:
    """Maintain delivery, attendance and late-arrival counts and the mean score per state and event-time hour.

    Each micro-batch is pre-aggregated by municipality before the state lookup, then merged into the stored totals.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if hours.has_applied(BATCH, batch_id):
            return
        partial_sums_df = with_state(
            _aggregate_hourly(batch_df), municipalities
        ).select(*_HOUR_KEY, *_HOURLY_SUM_COLUMNS)
        if hours.exists():
            partial_sums_df = partial_sums_df.unionByName(
                hours.read().select(*partial_sums_df.columns)
            )
        totals_df = partial_sums_df.groupBy(*_HOUR_KEY).agg(
            *[F.sum(name).alias(name) for name in _HOURLY_SUM_COLUMNS]
        )
        hours.replace(
            totals_df.withColumn("mean_score", try_divide("score_sum", "scores")),
            batch=batch_id,
        )

    return for_each_batch(events, merge_batch, hours.path)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into the yearly gold table per municipality and return the final table."""
    municipalities_df = MUNICIPALITIES.read(spark, data_dir)
    gold_table = VersionedTable(spark, new_scratch_path(spark, "gold"))
    deliveries_df = EVENTS.read(build_small_state_session(spark), data_dir)
    backfill(
        deliveries_df,
        lambda events_df: events_to_yearly_gold(
            events_df, municipalities_df, gold_table
        ),
    )
    return gold_table.read()


def stream_hourly_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assessment progress per state and event-time hour, including how many results were over an hour late."""
    municipalities_df = MUNICIPALITIES.read(spark, data_dir)
    hourly_table = VersionedTable(spark, new_scratch_path(spark, "hours"))
    backfill(
        EVENTS.read(spark, data_dir),
        lambda events_df: events_to_hourly_progress(
            events_df, municipalities_df, hourly_table
        ),
    )
    return hourly_table.read().select(
        *_HOUR_KEY, "deliveries", "present", "mean_score", "late"
    )


def _aggregate_hourly(deliveries_df: DataFrame) -> DataFrame:
    return (
        deliveries_df.filter(all_not_null("ts_evento"))
        .groupBy(CODE, window("ts_evento", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("deliveries"),
            count_if(is_present()).alias("present"),
            count_if(
                col("ts_chegada") > col("ts_evento") + expr(LATENESS_THRESHOLD)
            ).alias("late"),
            F.sum(when(is_scored(), col(SCORE))).alias("score_sum"),
            count_if(is_scored()).alias("scores"),
        )
    )
