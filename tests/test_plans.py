"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, lit, repeat, when, xxhash64

from cartilha.operators import joins
from cartilha.operators.similarity import fuzzy_join
from cartilha.plans.cleaning.records import dedup_records
from cartilha.plans.cleaning.text_records import clean_and_type
from cartilha.plans.dashboard.panels import top_municipalities
from cartilha.plans.distributions.audit import audit_sample, sample_students
from cartilha.plans.indicators.places import schools_for_intervention
from cartilha.plans.medallion.gold import computed_gold
from cartilha.plans.medallion.silver import join_municipality_scores, read_bronze
from cartilha.plans.register import with_state
from tests.support.tables import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_gold_prunes_student_columns_and_aggregates_before_shuffle(
    spark, folders, plan_of
):
    plan = plan_of(
        computed_gold(join_municipality_scores(*read_bronze(spark, folders["sample"])))
    )
    assert "EqualTo(in_presenca_lp,1)" in plan
    assert (
        "struct<id_aluno:bigint,co_municipio:bigint,in_presenca_lp:int,vl_proficiencia_lp:double>"
        in plan
    )
    assert "partial_avg" in plan


def test_top_municipalities_pushes_down_year_filter_and_avoids_full_sort(
    spark, folders, plan_of
):
    plan = plan_of(top_municipalities(spark, folders["sample"]))
    assert "EqualTo(ano,ScalarSubquery" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Join" not in plan


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, folders, plan_of
):
    plan = plan_of(dedup_records(spark, folders["sample"]))
    assert "partial_max" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize("report", [audit_sample, schools_for_intervention])
def test_top_n_per_group_uses_partial_window_group_limit(
    spark, folders, plan_of, report
):
    assert "row_number(), 20, Partial" in plan_of(report(spark, folders["sample"]))


def test_large_stratum_is_repartitioned_by_row_count_before_aggregation(spark, plan_of):
    columns = (
        "10L AS co_municipio",
        "2025 AS ano",
        "id % 1100000 AS id_aluno",
        "1 AS in_presenca_lp",
    )
    students_df = spark.range(1_200_000, numPartitions=1).selectExpr(*columns)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        sample_df = sample_students(students_df)
        plan = plan_of(sample_df)
        sampled_rows = sorted(sample_df.collect())
    assert re.search(r"\) (Exchange|HashAggregate)", plan)[1] == "Exchange"
    assert int(re.search(r"id_aluno.*, (\d+)\), REPARTITION_BY_NUM", plan)[1]) >= 3
    population_df = spark.range(1_100_000).selectExpr(*columns[:3])
    expected = population_df.orderBy(xxhash64(lit(0), *population_df.columns)).take(20)
    assert sampled_rows == [
        (2025, 10, draw, row.id_aluno, 1_100_000, 55_000)
        for draw, row in enumerate(expected, 1)
    ]


def test_text_cleaning_uses_no_python_udf_or_shuffle(spark, folders, plan_of):
    assert not re.search(
        "EvalPython|Exchange", plan_of(clean_and_type(spark, folders["sample"]))
    )


def test_fuzzy_join_uses_only_sort_merge_joins(spark, plan_of):
    names_df = spark.range(3).select(col("id").cast("string"))
    plan = plan_of(
        fuzzy_join(names_df.toDF("typed"), "typed", names_df.toDF("known"), "known")
    )
    assert set(re.findall(r"\w+Join|CartesianProduct", plan)) == {"SortMergeJoin"}


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(10, True), (5000, False)])
def test_lookup_broadcast_depends_on_measured_size(
    spark, plan_of, monkeypatch, name_length, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    lookup_df = spark.range(100).withColumn("name", repeat(lit("a"), name_length))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert (
            "BroadcastHashJoin"
            in plan_of(joins.lookup(spark.range(1000), lookup_df, "id"))
        ) == is_broadcast


def test_large_lookup_is_not_broadcast_despite_small_compressed_size(
    spark, plan_of, tmp_path
):
    spark.range(100_000).withColumn("name", repeat(lit("a"), 10_000)).write.parquet(
        path := str(tmp_path / "names")
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 2**20
    assert "Broadcast" not in plan_of(
        joins.lookup(spark.range(10), spark.read.parquet(path), "id", "inner")
    )


def test_skew_join_splits_hot_key_when_register_is_too_large_to_broadcast(
    spark, plan_of
):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    skewed_df = spark.range(60_000, numPartitions=8).select(
        xxhash64("id").alias("id"), skewed_key.alias("co_municipio")
    )
    register_df = (
        spark.range(1000)
        .selectExpr("id AS src_order", "id AS co_municipio", "'JA' AS sg_uf")
        .repartition(2)
    )
    scaled_down_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, scaled_down_conf):
        joined_df = with_state(skewed_df, register_df)
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in plan_of(joined_df)
