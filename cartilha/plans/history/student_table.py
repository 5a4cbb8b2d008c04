"""Table of each student's current result, upserted from batch loads and streaming events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartilha.functions import all_not_null
from cartilha.operators.dedup import last_per_key
from cartilha.operators.layout import add_missing_columns, replace_nan_with_null
from cartilha.plans.cleaning.records import latest_per_student
from cartilha.plans.students import SCORE, STUDENT_KEY
from cartilha.scratch import new_scratch_path
from cartilha.sinks.upsert import UpsertTable
from cartilha.sources.tables import EVENTS, STUDENTS

RESULT_COLUMNS = ("co_municipio", "id_escola", "in_presenca_lp", SCORE)

# Sort order that determines a student's current row. Nulls rank lowest and load rows have no event ID, so any
# event overrides any load. Among events, the latest event time takes precedence regardless of arrival order.
PRECEDENCE_COLUMNS = ("ts_evento", "id_evento", "id_entrega", "nu_carga")


def open_student_table(spark: SparkSession, path: str) -> UpsertTable:
    """Open the student table at ``path``, which need not exist yet."""
    return UpsertTable(spark, path, STUDENT_KEY, PRECEDENCE_COLUMNS)


def build_batch_from_loads(students: DataFrame, per_load: bool = False) -> DataFrame:
    """Build an upsert batch from bronze rows, deduplicated by non-null student key, overall or ``per_load``."""
    return _conform_to_table_schema(latest_per_student(students, per_load=per_load))


def build_batch_from_events(events: DataFrame) -> DataFrame:
    """Build an upsert batch from event deliveries, deduplicated by non-null student key."""
    conformed_df = _conform_to_table_schema(
        replace_nan_with_null(events.filter(all_not_null(*STUDENT_KEY)))
    )
    return last_per_key(conformed_df, STUDENT_KEY, PRECEDENCE_COLUMNS)


def merge_corrections(table: UpsertTable, events: DataFrame) -> DataFrame:
    """Merge a batch of events and return all students, each with the ``merge_action`` applied by the batch."""
    table.merge(build_batch_from_events(events))
    return table.read_with_action().select(
        "ano", "id_aluno", *RESULT_COLUMNS, "merge_action"
    )


def student_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the student table, then upsert new and revised results from the event table as one batch."""
    table = open_student_table(spark, new_scratch_path(spark, "students"))
    table.merge(build_batch_from_loads(STUDENTS.read(spark, data_dir)))
    return merge_corrections(table, EVENTS.read(spark, data_dir))


def _conform_to_table_schema(df: DataFrame) -> DataFrame:
    column_types = {**STUDENTS.types, **EVENTS.types}
    filled_df = add_missing_columns(
        df, {name: lit(None).cast(column_types[name]) for name in PRECEDENCE_COLUMNS}
    )
    return filled_df.select(*STUDENT_KEY, *RESULT_COLUMNS, *PRECEDENCE_COLUMNS)
