"""Tests for the medallion layers and the four gold variants, using a small dataset with hand-computed results."""

from datetime import datetime, timezone

import pytest

from cartilha.errors import MissingTableError
from cartilha.plans.medallion import gold, runs
from cartilha.plans.medallion.silver import (
    BRONZE_TIMESTAMP,
    SILVER_TIMESTAMP,
    build_silver,
    read_bronze,
    silver_integrated,
)
from cartilha.plans.quality.gate import check_gold, gold_checks
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS
from tests.support.tables import assert_rows_approx_equal, write_data_dir

MET = "Meta Atingida (≥ 743 pts)"
BELOW = "Atenção (< 743 pts)"
NO_DATA = "Sem Dados"
PUBLISHED_MET = "Meta Atingida (≥ 743 pts SAEB)"
PUBLISHED_BELOW = "Atenção (< 743 pts SAEB)"

# Synthetic municipalities and results.
MUNICIPALITY_ROWS = [
    (2, 1, "Alfa", "JA", 729.5, 40.0),
    (1, 1, "Alfa", "JA", 765.2, 80.0),
    (3, 2, "Bravo", "OR", 743.0, 50.0),
    (4, 3, "Céu", "TB", 729.5, 45.0),
    (5, 4, "Delta", "TB", None, None),
    (6, 5, "Eco", "TB", 750.0, 65.0),
]
STUDENT_RESULT_ROWS = [
    (1, 1, 1, 743.0),
    (2, 1, 1, 743.25),  # the mean of 743.125 is a rounding tie
    (3, 1, 0, None),
    (4, 2, 1, 743.0),
    (5, 2, 1, None),  # counted but not averaged
    (6, 3, 1, 742.996),  # rounds to 743.0 but is below the threshold
    (None, 3, 1, 742.996),  # averaged but not counted
    (8, 4, 0, None),
    (9, 5, 1, None),
    (10, 99, 1, 700.0),
    (11, None, 1, 800.0),
    (12, 1, None, 900.0),
]


@pytest.fixture(scope="module")
def bronze(tmp_path_factory):
    student_rows = [
        (student_id, 2025, code, 1, 3, 1, attendance_flag, score, 1, "stamp")
        for student_id, code, attendance_flag, score in STUDENT_RESULT_ROWS
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("bronze"),
        {STUDENTS: student_rows, MUNICIPALITIES: MUNICIPALITY_ROWS},
    )


def test_computed_gold_keeps_every_municipality_row(spark, bronze):
    expected = [
        *[(1, "Alfa", "JA", 2, 743.12, MET)] * 2,
        (2, "Bravo", "OR", 2, 743.0, MET),
        (3, "Céu", "TB", 1, 743.0, BELOW),
        (4, "Delta", "TB", 0, None, NO_DATA),
        (5, "Eco", "TB", 1, None, NO_DATA),
    ]
    assert_rows_approx_equal(gold.gold_computed(spark, bronze), expected)


def test_yearly_gold_keeps_unmatched_codes_and_drops_municipalities_without_attendance(
    spark, bronze
):
    expected = [
        *[(1, "Alfa", "JA", 2, 743.12, MET, 2025)] * 2,
        (2, "Bravo", "OR", 2, 743.0, MET, 2025),
        (3, "Céu", "TB", 1, 743.0, BELOW, 2025),
        (5, "Eco", "TB", 1, None, NO_DATA, 2025),
        (99, None, None, 1, 700.0, BELOW, 2025),
    ]
    assert_rows_approx_equal(gold.gold_yearly(spark, bronze), expected)


@pytest.mark.parametrize(
    ("report", "without_score", "placeholder"),
    [
        (gold.gold_official, PUBLISHED_BELOW, "Não Informado"),
        (gold.gold_official_nullaware, NO_DATA, "Não Informada"),
    ],
)
def test_official_gold_keeps_first_row_per_municipality_code(
    spark, bronze, report, without_score, placeholder
):
    expected = [
        (1, 80.0, 2, PUBLISHED_MET),
        (2, 50.0, 2, PUBLISHED_MET),
        (3, 45.0, 1, PUBLISHED_BELOW),
        (4, None, 0, without_score),
        (5, 65.0, 1, PUBLISHED_MET),
    ]
    metrics_df = report(spark, bronze).drop("nome_municipio", "sigla_uf")
    assert_rows_approx_equal(metrics_df, [(*row, placeholder) for row in expected])


def test_gold_is_deterministic_with_uppercase_bronze_columns_and_no_src_order(
    spark, bronze, tmp_path
):
    for table, df in zip((STUDENTS, MUNICIPALITIES), read_bronze(spark, bronze)):
        unordered_df = df.drop("src_order")
        unordered_df.toDF(*map(str.upper, unordered_df.columns)).write.parquet(
            table.path(str(tmp_path))
        )
    municipality_df = gold.gold_official_nullaware(spark, str(tmp_path)).filter(
        "id_municipio = 1"
    )
    assert_rows_approx_equal(
        municipality_df.select("taxa_alfabetizacao", "qtd_alunos_avaliados"),
        [(40.0, 2)],
    )


@pytest.mark.parametrize("name", gold.GOLD_VARIANTS)
def test_variant_overwrites_table_and_is_validated_against_its_own_labels(
    spark, bronze, tmp_path, name
):
    variant = gold.GOLD_VARIANTS[name]
    gold_path = str(tmp_path / "gold")
    source_path = (
        build_silver(spark, bronze, str(tmp_path / "silver")).path
        if name == "official"
        else bronze
    )
    spark.range(3).write.parquet(gold_path)
    build_result = variant.build(spark, source_path, gold_path)
    assert build_result.row_count == spark.read.parquet(gold_path).count()
    failed_checks_df = check_gold(
        spark, gold_path, gold_checks(variant.rule, variant.key)
    ).filter("NOT passed")
    assert_rows_approx_equal(
        failed_checks_df.select("check_name"),
        [] if name.startswith("official") else [("unique_id",)],
    )


@pytest.mark.parametrize(
    "build", [build_silver, *[variant.build for variant in gold.GOLD_VARIANTS.values()]]
)
def test_missing_input_raises_before_output_is_modified(spark, tmp_path, build):
    (tmp_path / "old").write_text("still here")
    with pytest.raises(MissingTableError, match="nowhere"):
        build(spark, str(tmp_path / "nowhere"), str(tmp_path))
    assert (tmp_path / "old").exists()


def test_build_reports_input_and_output_row_counts(spark, bronze, tmp_path):
    build_result = gold.build_official_nullaware_gold(spark, bronze, str(tmp_path))
    assert (
        build_result.students_read,
        build_result.municipalities_read,
        build_result.row_count,
    ) == (12, 6, 5)


def test_silver_rows_share_one_processing_timestamp(spark, bronze):
    [(timestamp,)] = (
        silver_integrated(spark, bronze).select(SILVER_TIMESTAMP).distinct().collect()
    )
    assert abs((datetime.now() - timestamp).total_seconds()) < 600


def test_medallion_run_is_idempotent_and_only_bronze_has_ingestion_timestamp(
    spark, bronze, tmp_path
):
    loaded_at = datetime(2026, 1, 31, 8, 0, tzinfo=timezone.utc)
    runs.run_medallion(*read_bronze(spark, bronze), tmp_path.as_uri())
    run = runs.run_medallion(*read_bronze(spark, bronze), tmp_path.as_uri(), loaded_at)
    table_stats = run.tables.collect()
    expected = [
        ("municipios", 6, None),
        ("alunos", 12, None),
        ("dados_integrados", 6, 8),
    ]
    assert_rows_approx_equal(
        [row[1:4] for row in table_stats],
        [*expected, ("indicador_alfabetizacao", 6, 8)],
    )
    assert sum(row.size_kb for row in table_stats) * 1024 == sum(
        row.size_bytes for row in run.files.collect()
    )
    timestamps_df = (
        spark.read.parquet(str(tmp_path / runs.BRONZE_STUDENTS))
        .select(BRONZE_TIMESTAMP)
        .distinct()
    )
    assert_rows_approx_equal(timestamps_df, [("2026-01-31T08:00:00.000000",)])
    assert not {BRONZE_TIMESTAMP, "in_presenca_lp"} & set(
        spark.read.parquet(str(tmp_path / runs.SILVER)).columns
    )
