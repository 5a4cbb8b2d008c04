"""Silver layer: the municipality table joined with aggregated student scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartilha.functions import named
from cartilha.functions.formats import run_timestamp
from cartilha.operators.joins import lookup
from cartilha.plans.register import CODE
from cartilha.plans.students import LOAD, LOAD_TIMESTAMP, score_summary
from cartilha.scratch import new_scratch_path
from cartilha.sinks.parquet import StoredTable, overwrite_table
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS

BRONZE_TIMESTAMP = "_bronze_ts"
SILVER_TIMESTAMP = "_data_ingestao_silver"


def read_bronze(spark: SparkSession, bronze: str) -> tuple[DataFrame, DataFrame]:
    """Read the bronze student and municipality tables, raising ``MissingTableError`` if either is missing.

    Schools report scores with either a decimal point or a decimal comma; both are accepted.
    """
    return STUDENTS.read_as_stored(spark, bronze), MUNICIPALITIES.read_as_stored(
        spark, bronze
    )


def join_municipality_scores(
    students: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Join each municipality row with the mean score and count of its present students across all years.

    Both are null for a municipality with no present students. Students with an unmatched code are dropped.
    """
    municipality_dim = municipalities.drop(BRONZE_TIMESTAMP, LOAD, LOAD_TIMESTAMP)
    joined = lookup(municipality_dim, score_summary(students, [CODE]), CODE)
    return joined.select(
        *map(named, municipality_dim.columns),
        "proficiencia_media_alunos",
        "qtd_alunos_avaliados",
    )


def build_silver(
    spark: SparkSession, bronze: str, silver: str, as_of: datetime | None = None
) -> StoredTable:
    """Overwrite the table at ``silver``, adding the run timestamp (or ``as_of``, if given) to every row."""
    return overwrite_table(
        join_municipality_scores(*read_bronze(spark, bronze)).withColumn(
            SILVER_TIMESTAMP, run_timestamp(as_of)
        ),
        silver,
    )


def silver_integrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the silver table: each municipality row with the mean score and count of its present students."""
    return build_silver(spark, data_dir, new_scratch_path(spark, "silver")).rows
