"""Gold layer: each municipality's literacy status, in four variants for downstream consumers.

==================  =========================  ============================  =====================
Variant             Status based on            Grain                         Missing score status
==================  =========================  ============================  =====================
computed            mean student score         municipality row              no data
yearly              mean student score         municipality row and year     no data
official            published mean score       municipality code             below the cut-off
official-nullaware  published mean score       municipality code             no data
==================  =========================  ============================  =====================
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from cartilha.concurrency import run_concurrently
from cartilha.functions.numbers import nan_to_null
from cartilha.plans.medallion.silver import (
    build_silver,
    join_municipality_scores,
    read_bronze,
)
from cartilha.plans.register import CODE, deduplicate_by_code
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    gold_result_columns,
    municipality_id,
    score_summary,
)
from cartilha.rules import (
    COMPUTED_STATUS,
    PUBLISHED_STATUS,
    PUBLISHED_STATUS_NULL_AWARE,
    StatusRule,
)
from cartilha.scratch import new_scratch_path
from cartilha.sinks.parquet import StoredTable, overwrite_table
from cartilha.sources.parquet import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldBuildResult(StoredTable):
    """A stored gold table, with the row counts of its bronze inputs."""

    students_read: int
    municipalities_read: int


def computed_gold(
    silver: DataFrame, rule: StatusRule = COMPUTED_STATUS, also: Sequence[str] = ()
) -> DataFrame:
    """Classify each silver row by its mean student score. ``also`` lists extra columns to pass through."""
    return silver.select(
        municipality_id(),
        col("no_municipio").alias("nome_municipio"),
        col("sg_uf").alias("sigla_uf"),
        zeroifnull("qtd_alunos_avaliados").alias("qtd_alunos_avaliados"),
        *gold_result_columns("proficiencia_media_alunos", rule),
        *also,
    )


def yearly_gold(
    summary: DataFrame, municipalities: DataFrame, rule: StatusRule = COMPUTED_STATUS
) -> DataFrame:
    """Join municipality names to a ``score_summary`` by municipality and year, and classify each row.

    The summary is the left side of the join: unmatched codes are kept with a null name and state, and a
    municipality with no present students has no row.
    """
    return computed_gold(summary.join(municipalities, CODE, "left"), rule, also=["ano"])


def official_gold(silver: DataFrame, rule: StatusRule = PUBLISHED_STATUS) -> DataFrame:
    """Classify each municipality code by the published mean score in its first row. Students only supply a count."""
    columns = (
        "no_municipio",
        "sg_uf",
        "vl_media_lp",
        "pc_aluno_alfabetizado",
        "qtd_alunos_avaliados",
    )
    return deduplicate_by_code(silver, *columns).select(
        col("no_municipio").alias("nome_municipio"),
        municipality_id(),
        col("sg_uf").alias("sigla_uf"),
        nan_to_null("pc_aluno_alfabetizado").alias("taxa_alfabetizacao"),
        zeroifnull("qtd_alunos_avaliados").alias("qtd_alunos_avaliados"),
        rule.classify("vl_media_lp").alias("status_alfabetizacao"),
        lit("Não Informado").alias("vulnerabilidade_social"),
    )


def official_nullaware_gold(silver: DataFrame) -> DataFrame:
    """Return ``official_gold`` with a separate status for missing scores.

    ``id_municipio`` is the first column, and the ``vulnerabilidade_social`` placeholder differs.
    """
    gold = official_gold(silver, PUBLISHED_STATUS_NULL_AWARE)
    other_cols = gold.drop("id_municipio").columns
    return gold.select("id_municipio", *other_cols).withColumn(
        "vulnerabilidade_social", lit("Não Informada")
    )


def build_computed_gold(spark: SparkSession, bronze: str, gold: str) -> StoredTable:
    """Build the computed variant from a bronze folder and overwrite the table at ``gold``."""
    return overwrite_table(
        computed_gold(join_municipality_scores(*read_bronze(spark, bronze))), gold
    )


def build_yearly_gold(spark: SparkSession, bronze: str, gold: str) -> StoredTable:
    """Build all years of the yearly variant from a bronze folder in one pass and overwrite the table at ``gold``."""
    students, municipalities = read_bronze(spark, bronze)
    return overwrite_table(
        yearly_gold(score_summary(students, MUNICIPALITY_YEAR), municipalities), gold
    )


def build_official_gold(spark: SparkSession, silver: str, gold: str) -> StoredTable:
    """Build the official variant from the stored silver table only and overwrite the table at ``gold``."""
    return overwrite_table(official_gold(read_table(spark, silver)), gold)


def build_official_nullaware_gold(
    spark: SparkSession, bronze: str, gold: str
) -> GoldBuildResult:
    """Build the null-aware official variant from a bronze folder and overwrite the table at ``gold``."""
    inputs = read_bronze(spark, bronze)
    input_counts = run_concurrently(spark, lambda df: df.count(), inputs)
    log.info("Read %d student rows and %d municipality rows", *input_counts)
    gold_table = overwrite_table(
        official_nullaware_gold(join_municipality_scores(*inputs)), gold
    )
    return GoldBuildResult(
        gold_table.path, gold_table.row_count, gold_table.rows, *input_counts
    )


@dataclass(frozen=True)
class GoldVariant:
    """A gold variant's build function, status rule and key columns."""

    build: Callable[[SparkSession, str, str], StoredTable]
    rule: StatusRule
    key: tuple[str, ...] = ("id_municipio",)


GOLD_VARIANTS = {
    "computed": GoldVariant(build_computed_gold, COMPUTED_STATUS),
    "yearly": GoldVariant(build_yearly_gold, COMPUTED_STATUS, ("id_municipio", "ano")),
    "official": GoldVariant(build_official_gold, PUBLISHED_STATUS),
    "official-nullaware": GoldVariant(
        build_official_nullaware_gold, PUBLISHED_STATUS_NULL_AWARE
    ),
}


def gold_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which municipalities reach the cut-off by their students' own scores, and on how many students."""
    return build_computed_gold(spark, data_dir, new_scratch_path(spark, "gold")).rows


def gold_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold time series: students assessed, mean score and status per municipality and year."""
    return build_yearly_gold(spark, data_dir, new_scratch_path(spark, "gold")).rows


def gold_official(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver table, then use it to classify each municipality by its published mean score."""
    silver = build_silver(spark, data_dir, new_scratch_path(spark, "silver"))
    return build_official_gold(spark, silver.path, new_scratch_path(spark, "gold")).rows


def gold_official_nullaware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each municipality by its published mean score, with a separate status for missing scores."""
    return build_official_nullaware_gold(
        spark, data_dir, new_scratch_path(spark, "gold")
    ).rows
