"""Cross-table consistency checks: referential integrity, row counts and metric reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from cartilha.functions.numbers import nan_to_null, sum_or_zero
from cartilha.operators.layout import union_tables, replace_nan_with_null
from cartilha.plans.register import (
    CODE,
    deduplicate_by_code,
    with_non_null_state,
    with_is_known,
)
from cartilha.plans.students import (
    SCORE,
    filter_latest_year,
    is_present,
    literacy_counts,
    literacy_rate,
    municipality_id,
    scored,
)
from cartilha.rules import CUTOFF
from cartilha.sources.tables import (
    EVENTS,
    GOLD_EDITIONS,
    MUNICIPAL_TARGETS,
    MUNICIPALITIES,
    STATES,
    STUDENTS,
)


def find_unknown_codes(
    tables: Mapping[str, DataFrame], municipalities: DataFrame
) -> DataFrame:
    """Find each table's codes (including null) missing from the municipality table, with row count and year range."""
    referenced_codes = union_tables(
        table.withColumnRenamed(CODE, "id_municipio")
        .groupBy("id_municipio")
        .agg(
            count("*").alias("row_count"),
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
        )
        .select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    known_codes = municipalities.select(municipality_id()).distinct()
    return referenced_codes.join(known_codes, "id_municipio", "left_anti").select(
        *referenced_codes.columns
    )


def find_duplicate_codes(municipalities: DataFrame) -> DataFrame:
    """Find duplicate codes, with the number of distinct ``variants`` and whether their statuses conflict."""
    attributes = struct("no_municipio", "sg_uf", "vl_media_lp", "pc_aluno_alfabetizado")
    cutoff_met_count = count_if(col("vl_media_lp") >= CUTOFF)
    return (
        replace_nan_with_null(municipalities)
        .groupBy(municipality_id())
        .agg(
            count("*").alias("row_count"),
            F.min("src_order").alias("kept_src_order"),
            count_distinct(attributes).alias("variants"),
            cutoff_met_count.between(1, count("*") - 1).alias("status_differs"),
        )
        .filter(col("row_count") > 1)
    )


def build_row_funnel(students: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Count, per year, the bronze rows that reach gold and the rows dropped for each reason."""
    counts_by_code = students.groupBy(CODE, "ano").agg(
        count("*").alias("rows"),
        count_if(is_present()).alias("present"),
        count_if(is_present() & col("id_aluno").isNotNull()).alias("counted"),
        count_if(is_present() & nan_to_null(SCORE).isNotNull()).alias("averaged"),
    )
    is_known = col("is_known")
    has_code = col(CODE).isNotNull()

    def sum_if(column: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(column)))

    return (
        with_is_known(counts_by_code, municipalities)
        .groupBy("ano")
        .agg(
            F.sum("rows").alias("bronze_rows"),
            F.sum(col("rows") - col("present")).alias("not_present"),
            sum_if("present", ~has_code).alias("null_code"),
            sum_if("present", has_code & ~is_known).alias("unknown_code"),
            sum_if("present", is_known).alias("reached_gold"),
            sum_if("counted", is_known).alias("counted"),
            sum_if("averaged", is_known).alias("averaged"),
        )
    )


def reconcile_municipalities(
    students: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compare each municipality's published mean, literacy rate and status with those computed from ``students``."""
    published = deduplicate_by_code(
        municipalities.filter(col(CODE).isNotNull()),
        "vl_media_lp",
        "pc_aluno_alfabetizado",
    )
    return _reconcile(published, _totals_by_code(students), CODE).withColumnRenamed(
        CODE, "id_municipio"
    )


def reconcile_states(
    students: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Like ``reconcile_municipalities``, but compare published state metrics with students aggregated by state."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("scored", "literate", "score_sum")
    ]
    totals = (
        with_non_null_state(_totals_by_code(students), municipalities)
        .groupBy("sigla_uf")
        .agg(*sum_exprs)
    )
    return _reconcile(states.withColumnRenamed("sg_uf", "sigla_uf"), totals, "sigla_uf")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes in students, events, targets or archived gold that are missing from the municipality table."""
    tables = {
        table.name: table.read(spark, data_dir)
        for table in (STUDENTS, EVENTS, MUNICIPAL_TARGETS, GOLD_EDITIONS)
    }
    return find_unknown_codes(tables, MUNICIPALITIES.read(spark, data_dir))


def municipality_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate municipality codes, and whether the published status depends on which duplicate is kept."""
    return find_duplicate_codes(MUNICIPALITIES.read(spark, data_dir))


def row_count_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many student rows are dropped between bronze and gold, by reason."""
    return build_row_funnel(
        STUDENTS.read(spark, data_dir), MUNICIPALITIES.read(spark, data_dir)
    )


def published_vs_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each municipality's published metrics with the latest year's student data."""
    students = filter_latest_year(STUDENTS.read(spark, data_dir))
    return reconcile_municipalities(students, MUNICIPALITIES.read(spark, data_dir))


def published_vs_computed_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each state's published metrics with the latest year's student data."""
    students = filter_latest_year(STUDENTS.read(spark, data_dir))
    return reconcile_states(
        students, MUNICIPALITIES.read(spark, data_dir), STATES.read(spark, data_dir)
    )


def _totals_by_code(students: DataFrame) -> DataFrame:
    return (
        scored(students, [CODE])
        .groupBy(CODE)
        .agg(*literacy_counts(), F.sum(SCORE).alias("score_sum"))
    )


def _reconcile(published: DataFrame, totals: DataFrame, join_key: str) -> DataFrame:
    published_mean = nan_to_null("vl_media_lp")
    computed_mean = col("score_sum") / col("scored")
    status_matches = (published_mean >= CUTOFF) == (computed_mean >= CUTOFF)
    return published.join(totals, join_key, "full").select(
        join_key,
        published_mean.alias("published_mean"),
        nan_to_null("pc_aluno_alfabetizado").alias("published_rate"),
        zeroifnull("scored").alias("scored"),
        computed_mean.alias("computed_mean"),
        literacy_rate().alias("computed_rate"),
        when(status_matches, "agree")
        .when(~status_matches, "disagree")
        .otherwise("incomplete")
        .alias("agreement"),
    )
