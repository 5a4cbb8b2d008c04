"""Tests for sketches, samples and models against exact, brute-force reference results."""

import math
from collections import defaultdict

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from cartilha.plans.distributions.audit import audit_sample, sample_students
from cartilha.plans.distributions.sketches import (
    approx_distinct_counts,
    approx_score_quantiles,
)
from cartilha.plans.models.profiles import (
    FEATURES,
    assign_clusters,
    municipality_clusters,
)
from cartilha.plans.models.raking import attendance_raking, rake
from cartilha.plans.models.schools import (
    literacy_risk_model,
    predict_risk,
    school_adjusted_means,
)
from cartilha.sources.tables import STUDENTS
from tests.support.tables import assert_rows_approx_equal, database, create_dataframe

SCORED_FILTER = "in_presenca_lp = 1 AND isfinite(vl_proficiencia_lp)"
LATEST_YEAR_FILTER = "ano = (SELECT max(ano) FROM ts_aluno)"
STUDENT_STATE_JOIN_SQL = """
    FROM ts_aluno JOIN (
        FROM ts_municipio QUALIFY row_number() OVER (PARTITION BY co_municipio ORDER BY src_order) = 1
    ) USING (co_municipio)
    WHERE ano IS NOT NULL AND sg_uf IS NOT NULL
"""
CELL_SCHEMA = "ano int, co_municipio bigint, tp_dependencia int, tp_localizacao int, enrolled bigint, scored bigint"
POINT_SCHEMA = "id_municipio bigint, mean_score double, literacy_rate double, attendance_rate double"


def query(data_dir, sql):
    return database(data_dir).execute(sql).fetchall()


def test_approx_quantiles_are_observed_scores_within_one_percent_rank_error(
    spark, data_dir
):
    sql = f"SELECT ano, sg_uf, list(vl_proficiencia_lp) {STUDENT_STATE_JOIN_SQL} AND {SCORED_FILTER} GROUP BY ano, ROLLUP (sg_uf)"
    scores_by_group = {
        (year, state): np.array(scores) for year, state, scores in query(data_dir, sql)
    }
    estimates = approx_score_quantiles(spark, data_dir).collect()
    assert_rows_approx_equal(
        [row[:3] for row in estimates],
        [(*key, len(scores)) for key, scores in scores_by_group.items()],
    )
    for row in estimates:
        scores = scores_by_group[row.ano, row.sigla_uf]
        for quantile, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            assert value in scores
            assert (scores < value).mean() <= quantile + 0.01
            assert (scores <= value).mean() >= quantile - 0.01


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""SELECT ano, sg_uf, count(*), count(DISTINCT id_aluno), count(DISTINCT id_escola)
              {STUDENT_STATE_JOIN_SQL} AND in_presenca_lp = 1 GROUP BY ano, ROLLUP (sg_uf)"""
    exact_counts = {row[:3]: row[3:] for row in query(data_dir, sql)}
    estimates = approx_distinct_counts(spark, data_dir).collect()
    assert_rows_approx_equal([row[:3] for row in estimates], exact_counts)
    for row in estimates:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.05, abs=2)


def test_audit_sample_is_full_size_distinct_and_unbiased(spark, data_dir):
    sql = """SELECT ano, co_municipio, list_sort(list(DISTINCT id_aluno)) FROM ts_aluno
             WHERE in_presenca_lp = 1 AND ano + co_municipio + id_aluno IS NOT NULL GROUP BY ALL"""
    strata = {
        (year, code): student_ids for year, code, student_ids in query(data_dir, sql)
    }
    samples, relative_ranks = defaultdict(list), []
    for row in audit_sample(spark, data_dir).collect():
        samples[row.ano, row.id_municipio].append(row)
    assert samples.keys() == strata.keys()
    for key, student_ids in strata.items():
        sample_size = min(20, len(student_ids))
        assert sorted(row.draw for row in samples[key]) == list(
            range(1, sample_size + 1)
        )
        assert len({row.id_aluno for row in samples[key]}) == sample_size
        assert {(row.population, row.weight) for row in samples[key]} == {
            (len(student_ids), len(student_ids) / sample_size)
        }
        relative_ranks += [
            (student_ids.index(row.id_aluno) + 0.5) / len(student_ids)
            for row in samples[key]
        ]
    assert abs(sum(relative_ranks) - len(relative_ranks) / 2) <= 2 * math.sqrt(
        len(relative_ranks)
    )


def test_audit_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, folders):
    students_df = STUDENTS.read(spark, folders["odd"])
    sample = set(sample_students(students_df).collect())
    assert (
        set(sample_students(students_df.union(students_df).repartition(5)).collect())
        == sample
    )
    assert set(sample_students(students_df, seed=1).collect()) != sample


def assert_matches_reference_raking(weights_pdf: pd.DataFrame):
    """Assert that the weights match iterative proportional fitting run to convergence."""
    margins = ("co_municipio", "tp_dependencia", "tp_localizacao")
    group_ids_per_margin = [
        weights_pdf.groupby(["ano", margin]).ngroup().to_numpy(int)
        for margin in margins
    ]
    enrolled = weights_pdf.enrolled.to_numpy(float)
    fitted = weights_pdf.scored.to_numpy(float)
    for _ in range(20_000):
        for group_ids in group_ids_per_margin:
            fitted = (
                fitted
                * (np.bincount(group_ids, enrolled) / np.bincount(group_ids, fitted))[
                    group_ids
                ]
            )
    assert weights_pdf.weight.to_numpy() == pytest.approx(
        fitted / weights_pdf.scored.to_numpy(), rel=1e-5
    )


def test_raking_matches_enrolment_on_every_margin(spark, data_dir):
    sql = f"""SELECT ano, co_municipio, tp_dependencia, tp_localizacao, count(*), count(*) FILTER ({SCORED_FILTER}) AS scored
              FROM ts_aluno WHERE ano + co_municipio + tp_dependencia + tp_localizacao IS NOT NULL
              GROUP BY ALL HAVING scored > 0"""
    weights_df = attendance_raking(spark, data_dir)
    assert_rows_approx_equal(weights_df.drop("weight"), query(data_dir, sql))
    assert_matches_reference_raking(weights_df.toPandas())


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param(
            [(2025, 1, 2, 1, 5, 5), (2025, 1, 3, 2, 7, 7), (2025, 2, 3, 1, 1, 1)],
            id="everyone scored",
        ),
        pytest.param(
            [(2025, 1, 2, 1, 9, 3), (2025, 2, 3, 2, 8, 4), (2024, 1, 2, 1, 2, 1)],
            id="nothing in common",
        ),
        pytest.param(
            [
                (2025, 1, 2, 1, 900, 1),
                (2025, 1, 3, 2, 500, 500),
                (2025, 2, 2, 2, 40, 39),
                (2025, 2, 3, 1, 300, 2),
            ]
            + [(2025, 2, 3, 2, 10, 10), (2025, 3, 4, 1, 3, 1), (2025, 3, 2, 1, 50, 50)],
            id="extreme absence",
        ),
    ],
)
def test_raking_converges_on_degenerate_cells(spark, cells):
    assert_matches_reference_raking(
        rake(create_dataframe(spark, CELL_SCHEMA, cells)).toPandas()
    )


def test_raking_converges_on_thousands_of_year_network_location_combinations(spark):
    rng = np.random.default_rng(1)
    cell_keys = product(range(25), range(4), range(100), range(2))
    cells = [(*key, 20, int(rng.integers(12, 21))) for key in cell_keys]
    assert_matches_reference_raking(
        rake(create_dataframe(spark, CELL_SCHEMA, cells)).toPandas()
    )


def assert_cluster_quality(clusters_pdf: pd.DataFrame):
    clusters_pdf = clusters_pdf.sort_values(["mean_score", "id_municipio"])
    non_constant_features = [
        name for name in FEATURES if clusters_pdf[name].nunique() > 1
    ]
    points = (
        clusters_pdf[non_constant_features] / clusters_pdf[non_constant_features].std()
    ).to_numpy(float)
    num_clusters = min(5, len(clusters_pdf[list(FEATURES)].drop_duplicates()))
    labels = clusters_pdf.cluster_id.to_numpy() - 1
    assert set(labels) == set(range(num_clusters))
    if num_clusters == 0:
        return
    assert clusters_pdf.groupby("cluster_id").mean_score.mean().is_monotonic_increasing
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = squared_distances[np.arange(len(points)), labels]
    assert (assigned_distances <= squared_distances.min(axis=1) + 1e-9).mean() >= 0.95
    score_bands = [band for band in np.array_split(points, 5) if len(band)]
    assert (
        assigned_distances.sum()
        <= sum(((band - band.mean(axis=0)) ** 2).sum() for band in score_bands) + 1e-9
    )


def test_cluster_inertia_does_not_exceed_score_band_baseline(spark, data_dir):
    sql = f"""SELECT co_municipio, avg(vl_proficiencia_lp) FILTER ({SCORED_FILTER}) AS mean,
                     100 * avg((vl_proficiencia_lp >= 743)::INT) FILTER ({SCORED_FILTER}),
                     100 * count(*) FILTER (in_presenca_lp = 1) / count(*)
              FROM ts_aluno WHERE {LATEST_YEAR_FILTER} AND co_municipio IS NOT NULL GROUP BY ALL HAVING mean IS NOT NULL"""
    clusters_df = municipality_clusters(spark, data_dir)
    assert_rows_approx_equal(clusters_df.drop("cluster_id"), query(data_dir, sql))
    assert_cluster_quality(clusters_df.toPandas())


@pytest.mark.parametrize(
    "points",
    [
        pytest.param(
            [(700.0, 10.0)] * 40
            + [(701.0, 10.0), (702.0, 11.0), (750.0, 60.0), (790.0, 90.0)],
            id="crowd",
        ),
        pytest.param([(700.0, 10.0)] * 6 + [(760.0, 70.0)] * 5, id="two distinct"),
        pytest.param([(743.0, 50.0)], id="single"),
    ],
)
def test_clustering_uses_as_many_clusters_as_distinct_points_allow(spark, points):
    features_df = create_dataframe(
        spark,
        POINT_SCHEMA,
        [(code, *point, 100.0) for code, point in enumerate(points)],
    )
    assert_cluster_quality(assign_clusters(features_df).toPandas())


def test_clustering_does_not_depend_on_partitioning(spark):
    points = np.random.default_rng(3).normal(size=(200, 3)).tolist()
    features_df = create_dataframe(
        spark, POINT_SCHEMA, [(code, *point) for code, point in enumerate(points)]
    )
    assert_rows_approx_equal(
        assign_clusters(features_df.repartition(7)),
        assign_clusters(features_df.coalesce(1)),
    )


def test_adjusted_means_match_ridge_regression(spark, folders):
    sql = """SELECT ano, co_municipio, id_escola, vl_proficiencia_lp AS score FROM ts_aluno
             WHERE in_presenca_lp = 1 AND score BETWEEN 0 AND 1000 AND ano + co_municipio + id_escola IS NOT NULL"""
    expected = {}
    for year, year_pdf in database(folders["odd"]).execute(sql).df().groupby("ano"):
        schools = list(zip(year_pdf.co_municipio, year_pdf.id_escola))
        design_matrix = np.hstack(
            [pd.get_dummies(year_pdf.co_municipio), pd.get_dummies(pd.Series(schools))]
        ).astype(float)
        penalised_gram = design_matrix.T @ design_matrix + 10 * np.eye(
            design_matrix.shape[1]
        )
        fitted = year_pdf.score.mean() + design_matrix @ np.linalg.solve(
            penalised_gram, design_matrix.T @ (year_pdf.score - year_pdf.score.mean())
        )
        expected |= {
            (year, *school): value for school, value in zip(schools, fitted.tolist())
        }
    actual_df = school_adjusted_means(spark, folders["odd"]).drop("scored", "raw_mean")
    assert_rows_approx_equal(
        actual_df, [(*key, value) for key, value in expected.items()]
    )


def test_risk_model_scores_every_school_in_latest_year(spark, data_dir):
    sql = f"""SELECT co_municipio, id_escola, tp_dependencia, tp_localizacao, count(*),
                     count(*) FILTER (vl_proficiencia_lp < 743)
              FROM ts_aluno WHERE {SCORED_FILTER} AND {LATEST_YEAR_FILTER} GROUP BY ALL"""
    schools = literacy_risk_model(spark, data_dir).collect()
    assert_rows_approx_equal([row[:-1] for row in schools], query(data_dir, sql))
    assert all(0 < row.risk < 1 for row in schools)


def test_risk_model_beats_base_rate_on_held_out_year(spark, folders):
    sql = f"SELECT avg((vl_proficiencia_lp < 743)::INT) FROM ts_aluno WHERE {SCORED_FILTER} AND NOT {LATEST_YEAR_FILTER}"
    [(base_rate,)] = query(folders["sample"], sql)
    schools_pdf = literacy_risk_model(spark, folders["sample"]).toPandas()

    def log_loss(risk):
        return -(
            schools_pdf.not_literate * np.log(risk)
            + (schools_pdf.scored - schools_pdf.not_literate) * np.log(1 - risk)
        ).sum()

    assert log_loss(schools_pdf.risk) <= 0.98 * log_loss(base_rate)


def test_latest_year_scores_do_not_leak_into_risk_predictions(spark, folders):
    students_df = STUDENTS.read(spark, folders["odd"])
    score = col("vl_proficiencia_lp")
    is_latest = col("ano") == 2025
    perturbed_df = students_df.withColumn(
        "vl_proficiencia_lp", when(is_latest, score - 90).otherwise(score)
    ).repartition(3)
    predictions = [
        set(predict_risk(df).drop("not_literate").collect())
        for df in (students_df, perturbed_df)
    ]
    assert predictions[0] == predictions[1]
    assert {
        row.risk for row in predict_risk(students_df.where(is_latest)).collect()
    } == {0.5}
