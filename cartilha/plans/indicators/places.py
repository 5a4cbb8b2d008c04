"""Literacy results aggregated by state, region, school network and school."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    grouping,
    grouping_id,
    try_divide,
    when,
)

from cartilha.functions import all_not_null
from cartilha.functions.formats import format_count, format_percent
from cartilha.functions.numbers import percentage, sum_or_zero
from cartilha.operators.ordering import top_n_rows
from cartilha.plans.medallion.silver import read_bronze
from cartilha.plans.register import CODE, with_non_null_state, with_region, with_state
from cartilha.plans.students import (
    MUNICIPALITY_YEAR,
    SCORE,
    gold_result_columns,
    is_literate,
    literacy_counts,
    literacy_rate,
    municipality_id,
    score_totals,
    scored,
)
from cartilha.rules import COMPUTED_STATUS, CUTOFF
from cartilha.scratch import new_scratch_path
from cartilha.sinks.parquet import StoredTable, overwrite_table
from cartilha.sources.tables import GOLD_EDITIONS, MUNICIPALITIES, STATES, STUDENTS

SCHOOLS_PER_STATE = 20


def results_by_level(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Roll up yearly gold to municipality, state and country level. Means are student-weighted at every level."""
    grouping_sets = [["ano", "sigla_uf", CODE], ["ano", "sigla_uf"], ["ano"]]
    state_rolled_up = grouping("sigla_uf") == 1
    municipality_rolled_up = grouping(CODE) == 1
    level = (
        when(state_rolled_up, "country")
        .when(municipality_rolled_up, "state")
        .otherwise("municipality")
    )
    return (
        with_state(score_totals(students, MUNICIPALITY_YEAR), municipalities)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            F.sum("qtd_alunos_avaliados").alias("qtd_alunos_avaliados"),
            try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean"),
        )
        .select(
            "ano",
            "level",
            "sigla_uf",
            municipality_id(),
            "qtd_alunos_avaliados",
            *gold_result_columns("mean"),
        )
    )


def build_gold_by_level(
    spark: SparkSession, bronze_dir: str, gold_path: str
) -> StoredTable:
    """Compute ``results_by_level`` from ``bronze_dir`` and overwrite the table at ``gold_path``."""
    return overwrite_table(results_by_level(*read_bronze(spark, bronze_dir)), gold_path)


def build_literacy_cube(
    students: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Build a cube of yearly literacy by region, school network and location, including all subtotals.

    ``totals_mask`` is the grouping ID: bits 4, 2 and 1 are set when the respective dimension is rolled up. It
    distinguishes a subtotal from a group whose dimension value is null.
    """
    school_dimensions = ["tp_dependencia", "tp_localizacao"]
    dimensions = ["no_regiao", *school_dimensions]
    grouping_sets = [
        ["ano", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    sums = [F.sum(name).alias(name) for name in ("scored", "literate", "score_sum")]
    pre_aggregated = (
        scored(students, ["ano"])
        .groupBy(*MUNICIPALITY_YEAR, *school_dimensions)
        .agg(*literacy_counts(), F.sum(SCORE).alias("score_sum"))
    )
    return (
        with_region(with_state(pre_aggregated, municipalities), states)
        .groupingSets(grouping_sets, "ano", *dimensions)
        .agg(grouping_id().cast("int").alias("totals_mask"), *sums)
        .select(
            "ano",
            "totals_mask",
            *dimensions,
            "scored",
            "literate",
            literacy_rate().alias("literacy_rate"),
            (col("score_sum") / col("scored")).alias("mean_score"),
        )
    )


def top_priority_schools(
    students: DataFrame, municipalities: DataFrame, limit: int = SCHOOLS_PER_STATE
) -> DataFrame:
    """Return the ``limit`` schools below the cut-off with the most students not yet literate, per year and state."""
    school_key = [CODE, "id_escola"]
    below_cutoff = (
        scored(students, [*school_key, "ano"])
        .groupBy(*school_key, "ano")
        .agg(
            count("*").alias("scored"),
            count_if(~is_literate()).alias("not_literate"),
            avg(SCORE).alias("mean_score"),
        )
        .filter(col("mean_score") < CUTOFF)
    )
    priority_order = [desc("not_literate"), "mean_score", *school_key]
    return top_n_rows(
        with_non_null_state(below_cutoff, municipalities),
        priority_order,
        limit,
        by=["sigla_uf", "ano"],
    ).select(
        "ano",
        "sigla_uf",
        "position",
        municipality_id(),
        "id_escola",
        "scored",
        "not_literate",
        "mean_score",
    )


def build_state_report(gold: DataFrame) -> DataFrame:
    """Format the assessed student count and the share of yearly gold rows that meet the goal, per year and state."""
    met_share = percentage(
        count_if(col("status_alfabetizacao") == COMPUTED_STATUS.met), count("*")
    )
    return (
        gold.filter(all_not_null("ano", "sigla_uf"))
        .groupBy("ano", "sigla_uf")
        .agg(
            format_count(sum_or_zero("qtd_alunos_avaliados")).alias("assessed_text"),
            format_percent(met_share).alias("met_text"),
            format_percent(met_share, decimals=0).alias("met_whole_text"),
        )
    )


def gold_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write yearly gold at municipality, state and country level."""
    return build_gold_by_level(spark, data_dir, new_scratch_path(spark, "gold")).rows


def literacy_breakdown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly literacy for every combination of region, school network and urban or rural location."""
    return build_literacy_cube(
        *[table.read(spark, data_dir) for table in (STUDENTS, MUNICIPALITIES, STATES)]
    )


def schools_for_intervention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 schools per state and year where an intervention would reach the most students."""
    return top_priority_schools(
        STUDENTS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def formatted_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a formatted yearly report per state from archived gold."""
    return build_state_report(GOLD_EDITIONS.read(spark, data_dir))
