"""Emit an alert for every delivery that moves a municipality's running mean across the cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from cartilha.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    to_exact_decimal,
    decimal_overflow_value,
)
from cartilha.operators.ordering import with_prefix_sums
from cartilha.plans.students import MUNICIPALITY_YEAR, SCORE, municipality_id, scored
from cartilha.rules import CUTOFF
from cartilha.scratch import new_scratch_path
from cartilha.sinks.parquet import replace_partition
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import EVENTS
from cartilha.storage import join_path
from cartilha.streaming.replay import BATCH, backfill, for_each_batch

_SUM_COLUMNS = ("scores", "exact_sum", "outsized_sum")

# A group's totals from earlier micro-batches enter the running sums as one row that sorts before every delivery.
_CARRYOVER_DELIVERY_ID = -(2**63)


def events_to_alerts(
    events_df: DataFrame, alerts_path: str, cutoff: float = CUTOFF
) -> DataStreamWriter:
    """Append each cutoff crossing to the table at ``alerts_path``, with ``direction`` set to ``reached`` or ``fell``.

    Deliveries must arrive in ``id_entrega`` order across micro-batches. Per-key stateful processing would handle
    all deliveries of a skewed municipality in a single task, so the running means use distributed prefix sums
    instead. The sums are exact, so alerts do not depend on micro-batch boundaries.
    """
    totals_table = VersionedTable(
        events_df.sparkSession, join_path(alerts_path, "_totals")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if totals_table.has_applied(BATCH, batch_id):
            return
        increments_df = _terms(batch_df)
        if totals_table.exists():
            increments_df = increments_df.unionByName(
                totals_table.read().withColumn(
                    "id_entrega", lit(_CARRYOVER_DELIVERY_ID)
                )
            )
        replace_partition(
            _detect_cutoff_crossings(increments_df, cutoff),
            alerts_path,
            BATCH,
            batch_id,
        )
        sum_exprs = [
            F.sum(name).cast(increments_df.schema[name].dataType).alias(name)
            for name in _SUM_COLUMNS
        ]
        totals_table.replace(
            increments_df.groupBy(*MUNICIPALITY_YEAR).agg(*sum_exprs), batch=batch_id
        )

    return for_each_batch(events_df, process_batch, alerts_path)


def stream_status_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return an alert for each time a municipality's running mean crossed the cutoff."""
    alerts_path = new_scratch_path(spark, "alerts")
    backfill(
        EVENTS.read(spark, data_dir),
        lambda events_df: events_to_alerts(events_df, alerts_path),
    )
    return read_table(spark, alerts_path).drop(BATCH)


def _terms(deliveries_df: DataFrame) -> DataFrame:
    return scored(deliveries_df, MUNICIPALITY_YEAR).select(
        *MUNICIPALITY_YEAR,
        "id_entrega",
        lit(1).cast("long").alias("scores"),
        zeroifnull(to_exact_decimal(SCORE)).cast(EXACT_DECIMAL_TYPE).alias("exact_sum"),
        zeroifnull(decimal_overflow_value(SCORE)).alias("outsized_sum"),
    )


def _detect_cutoff_crossings(increments_df: DataFrame, cutoff: float) -> DataFrame:
    def compute_mean(
        score_count: Column, exact_sum: Column, overflow_sum: Column
    ) -> Column:
        return try_divide(exact_sum.cast("double") + overflow_sum, score_count)

    sums_before = [col(f"{name}_before") for name in _SUM_COLUMNS]
    sums_after = [
        prefix_sum + col(name) for prefix_sum, name in zip(sums_before, _SUM_COLUMNS)
    ]
    meets_cutoff = col("running_mean") >= cutoff
    return (
        with_prefix_sums(
            increments_df,
            MUNICIPALITY_YEAR,
            "id_entrega",
            {f"{name}_before": name for name in _SUM_COLUMNS},
        )
        .withColumn("running_mean", compute_mean(*sums_after))
        .filter(meets_cutoff != (compute_mean(*sums_before) >= cutoff))
        .select(
            "id_entrega",
            municipality_id(),
            "ano",
            sums_after[0].alias("scored"),
            "running_mean",
            when(meets_cutoff, "reached").otherwise("fell").alias("direction"),
        )
    )
