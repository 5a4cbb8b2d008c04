"""Bronze load history, from which results can be recomputed as of any earlier load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    posexplode,
    sort_array,
    try_divide,
)

from cartilha.functions import all_not_null
from cartilha.operators.layout import union_tables
from cartilha.plans.students import (
    LOAD,
    MUNICIPALITY_YEAR,
    STUDENT_KEY,
    municipality_id,
    score_totals,
)
from cartilha.rules import COMPUTED_STATUS, StatusRule
from cartilha.sinks.parquet import replace_partitions
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import STUDENTS


def write_loads(students: DataFrame, history_path: str) -> None:
    """Write the incoming loads unchanged to the table at ``history_path``, one partition per load.

    A redelivered load overwrites its own partition. Other existing partitions are left untouched.
    """
    replace_partitions(students, history_path, LOAD)


def read_loads(spark: SparkSession, history_path: str) -> DataFrame:
    """Read all stored loads."""
    return read_table(spark, history_path, STUDENTS.schema).select(*STUDENTS.types)


def summarize_loads(students: DataFrame) -> DataFrame:
    """Compute the row count, cumulative row count, and new and resent student counts for each load."""
    student_loads = (
        students.filter(all_not_null(*STUDENT_KEY))
        .groupBy(*STUDENT_KEY)
        .agg(collect_set(LOAD).alias("loads"))
    )
    occurrences = student_loads.select(
        posexplode(sort_array("loads")).alias("times_before", LOAD)
    )
    student_counts = occurrences.groupBy(LOAD).agg(
        count("*").alias("sent"), count_if(col("times_before") == 0).alias("new")
    )
    row_counts = students.groupBy(LOAD).agg(count("*").alias("rows"))
    load_stats = (
        union_tables([row_counts, student_counts])
        .fillna(0)
        .groupBy(LOAD)
        .sum("rows", "sent", "new")
    )
    return load_stats.toDF(LOAD, "row_count", "students", "new_students").select(
        LOAD,
        "row_count",
        F.sum("row_count").over(Window.orderBy(LOAD)).alias("rows_to_date"),
        "new_students",
        (col("students") - col("new_students")).alias("resent_students"),
    )


def cumulative_results_by_load(
    students: DataFrame, rule: StatusRule = COMPUTED_STATUS
) -> DataFrame:
    """Compute each municipality's yearly result as of every load that contributed to it, flagging status changes.

    Students are pre-aggregated per load, so the window runs over load totals rather than student rows.
    """
    window = Window.partitionBy(*MUNICIPALITY_YEAR).orderBy(LOAD)

    def running_sum(column: str) -> Column:
        return F.sum(column).over(window)

    status = col("status_alfabetizacao")
    return (
        score_totals(students, [*MUNICIPALITY_YEAR, LOAD])
        .withColumns(
            {
                "qtd_alunos_avaliados": running_sum("qtd_alunos_avaliados"),
                "mean_score": try_divide(
                    running_sum("score_sum"), running_sum("scores")
                ),
            }
        )
        .withColumn("status_alfabetizacao", rule.classify("mean_score"))
        .select(
            municipality_id(),
            "ano",
            LOAD,
            "qtd_alunos_avaliados",
            "mean_score",
            status,
            coalesce(status != lag(status).over(window), lit(False)).alias(
                "status_changed"
            ),
        )
    )


def gold_as_of_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's yearly result as of each load, flagging the loads that changed its status."""
    return cumulative_results_by_load(STUDENTS.read(spark, data_dir))
