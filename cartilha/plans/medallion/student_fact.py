"""Denormalized silver fact table: one validated row per student, enriched with municipality, region and target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, get, sort_array, struct

from cartilha.operators.joins import lookup
from cartilha.plans.cleaning.records import latest_per_student
from cartilha.plans.indicators.targets import get_highest_targets
from cartilha.plans.register import CODE, deduplicate_by_code, with_region
from cartilha.plans.students import (
    SCORE,
    is_literate,
    is_on_scale,
    literacy_counts,
    literacy_rate,
    municipality_id,
    present,
)
from cartilha.scratch import new_scratch_path
from cartilha.sinks.parquet import StoredTable, overwrite_table
from cartilha.sources.tables import MUNICIPAL_TARGETS, MUNICIPALITIES, STATES, STUDENTS


def student_fact(
    students: DataFrame,
    municipalities: DataFrame,
    states: DataFrame,
    targets: DataFrame,
) -> DataFrame:
    """Return each student's latest record, if it is marked present with an in-range score and a known municipality.

    Validation runs after deduplication, so an older valid record never replaces a rejected newer one.
    """
    valid_students = present(latest_per_student(students)).filter(is_on_scale())
    names = deduplicate_by_code(municipalities, "no_municipio", "sg_uf").toDF(
        CODE, "nome_municipio", "sigla_uf"
    )
    enriched = with_region(lookup(valid_students, names, CODE, "inner"), states)
    yearly_targets = get_highest_targets(
        targets.withColumnRenamed("id_municipio", CODE), CODE
    )
    return lookup(enriched, yearly_targets, [CODE, "ano"]).select(
        "ano",
        "id_aluno",
        municipality_id(),
        "nome_municipio",
        "sigla_uf",
        "no_regiao",
        "id_escola",
        SCORE,
        is_literate().alias("literate"),
        "meta",
    )


def literacy_with_next_target(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate literacy by municipality and year, and add the earliest target in or after that year."""
    group_keys = ["id_municipio", "ano", "nome_municipio", "sigla_uf", "no_regiao"]
    metrics = fact.groupBy(*group_keys).agg(
        *literacy_counts(), avg(SCORE).alias("mean_score")
    )
    sorted_targets = sort_array(
        collect_list(struct(col("ano").alias("target_year"), "meta"))
    ).alias("targets")
    target_lists = (
        get_highest_targets(targets, "id_municipio")
        .dropna()
        .groupBy("id_municipio")
        .agg(sorted_targets)
    )
    next_target = get(
        F.filter("targets", lambda target: target["target_year"] >= col("ano")), 0
    )
    return (
        metrics.join(target_lists, "id_municipio", "left")
        .withColumn("upcoming", next_target)
        .select(
            *group_keys,
            "scored",
            "literate",
            literacy_rate().alias("literacy_rate"),
            "mean_score",
            "upcoming.*",
        )
    )


def build_student_fact(spark: SparkSession, bronze: str, silver: str) -> StoredTable:
    """Overwrite the student fact table at ``silver``, partitioned by year."""
    inputs = [
        table.read(spark, bronze)
        for table in (STUDENTS, MUNICIPALITIES, STATES, MUNICIPAL_TARGETS)
    ]
    return overwrite_table(student_fact(*inputs), silver, partition_by=["ano"])


def silver_student_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the student fact table: deduplicated, validated, with municipality, region and target."""
    return build_student_fact(spark, data_dir, new_scratch_path(spark, "silver")).rows
