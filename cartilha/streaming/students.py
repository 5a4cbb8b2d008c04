"""Streaming jobs that maintain each student's current result and the gold table derived from those results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cartilha.plans.history.live_gold import LiveGold
from cartilha.plans.history.student_table import (
    RESULT_COLUMNS,
    open_student_table,
    build_batch_from_events,
)
from cartilha.scratch import new_scratch_path
from cartilha.sinks.upsert import UpsertTable
from cartilha.sources.tables import EVENTS, STUDENTS
from cartilha.streaming.replay import BATCH, backfill, for_each_batch


def events_to_students(events: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Upsert each micro-batch into the student table. A late event that was already superseded has no effect."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.versions.has_applied(BATCH, batch_id):
            table.merge(build_batch_from_events(batch_df), batch=batch_id)

    return for_each_batch(events, merge_batch, table.versions.path)


def events_to_live_gold(events: DataFrame, live_gold: LiveGold) -> DataStreamWriter:
    """Upsert each micro-batch into the student table and update the gold table, retracting superseded results."""

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        live_gold.apply(build_batch_from_events(batch_df), BATCH, batch_id)

    return for_each_batch(events, apply_batch, live_gold.students.versions.path)


def stream_student_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the events into a student table and return each student's current result."""
    table = open_student_table(spark, new_scratch_path(spark, "students"))
    backfill(
        EVENTS.read(spark, data_dir), lambda events: events_to_students(events, table)
    )
    return table.read().select(
        "ano", "id_aluno", "id_evento", "ts_evento", *RESULT_COLUMNS
    )


def hybrid_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one gold table from batch history and the live stream. Streamed revisions override batch results."""
    live_gold = LiveGold(
        spark, new_scratch_path(spark, "students"), new_scratch_path(spark, "gold")
    )
    live_gold.apply_history(STUDENTS.read(spark, data_dir))
    backfill(
        EVENTS.read(spark, data_dir),
        lambda events: events_to_live_gold(events, live_gold),
    )
    return live_gold.read()
