"""Test reports against hand-calculated results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from math import nan

import pytest

from cartilha.reports import get_all_reports
from cartilha.rules import COMPUTED_STATUS
from cartilha.sources import tables
from tests.support.odd_tables import START_TIME
from tests.support.tables import assert_rows_approx_equal, write_data_dir

MET = COMPUTED_STATUS.met
BELOW = COMPUTED_STATUS.below
NO_DATA = COMPUTED_STATUS.no_data

# Columns: student, year, municipality, school, network, location, attendance, score, load number.
STUDENT_ROWS = [
    (1, 2024, 1, 10, 3, 1, 1, 700.0, 1),
    (1, 2025, 1, 10, 3, 1, 1, 742.0, 1),
    (2, 2025, 1, 10, 3, 1, 1, 743.0, 1),
    (1, 2025, 1, 10, 3, 1, 1, 750.0, 2),  # corrects the second row
    (3, 2025, 1, 10, 3, 1, 0, 800.0, 2),  # absent but has a score
    (4, 2025, 2, 20, 2, 2, 1, nan, 2),
    (5, 2025, 2, 20, 2, 2, 9, 1200.0, 2),
    (None, 2025, 9, 90, 2, 2, 1, 600.0, 2),  # references an unknown municipality
    (6, 2025, None, None, None, None, 1, None, 2),
]

INPUT_TABLES = {
    tables.STUDENTS: [(*row, "stamp") for row in STUDENT_ROWS],
    tables.MUNICIPALITIES: [
        (5, 1, "São José", "OR", 700.0, 40.0),
        (2, 1, "São José", "JA", 743.0, 60.0),
        (7, 2, "Ipu", "OR", None, 101.0),
        (8, 1234567, "Itu", "OR", 700.0, 10.0),
    ],
    tables.STATES: [("JA", "Jacarandá", "Sul", 740.0, 50.0)],
    tables.MUNICIPAL_TARGETS: [
        (1, 2025, 50.0, None, None),
        (1, 2025, 70.0, None, None),
        (1, 2027, 100.0, None, None),
        (None, 2025, 60.0, "SAO-jose ", "ja"),
        (None, 2025, 60.0, "Ipuu", "OR"),
        (None, 2026, -1.0, "Ibu", "OR"),
    ],
    tables.STATE_TARGETS: [("JA", 2025, 60.0), ("JA", 2025, nan), ("ja", 2024, 0.0)],
    tables.TEXT_STUDENTS: [
        (row_index, None, None, code, None, None, None, None)
        for row_index, code in enumerate(
            [" 01234567.0", "7654321", "+1234567", "NA", "999999"]
        )
    ],
    tables.GOLD_EDITIONS: [
        (1, "São José", "JA", 10, 700.0, BELOW, 2018),
        (1, "São José", "JA", 10, 710.0, BELOW, 2019),
        (1, "São José", "JA", 10, 730.0, BELOW, 2021),
        (2, "Ipu", "OR", -1, 743.0, MET, 2021),
    ],
    tables.RAW_ARCHIVE: [
        ("raw/a/x/_1", "a", START_TIME, bytes(512)),
        ("raw/a/2", "a", START_TIME, b""),
        ("top", "b", START_TIME, b""),
    ],
}

# Maps each report name to a SQL filter on its output and the rows expected after filtering.
EXPECTED_RESULTS = {
    "silver_student_fact": (
        "true",
        [
            (2024, 1, 1, "São José", "JA", "Sul", 10, 700.0, False, None),
            (2025, 1, 1, "São José", "JA", "Sul", 10, 750.0, True, 70.0),
            (2025, 2, 1, "São José", "JA", "Sul", 10, 743.0, True, 70.0),
        ],
    ),
    "gold_by_state": (
        "ano = 2025 AND level != 'municipality'",
        [
            (2025, "country", None, None, 4, 708.75, BELOW),
            (2025, "state", "JA", None, 3, 745.0, MET),
            (2025, "state", "OR", None, 1, None, NO_DATA),
            (2025, "state", None, None, 0, 600.0, BELOW),
        ],
    ),
    "gold_as_of_load": (
        "id_municipio = 1 AND ano = 2025",
        [(1, 2025, 1, 2, 742.5, BELOW, False), (1, 2025, 2, 3, 745.0, MET, True)],
    ),
    "student_literacy_rate": (
        "ano = 2025",
        [(1, 2025, 3, 2, 200 / 3), (2, 2025, 0, 0, None), (9, 2025, 1, 0, 0.0)],
    ),
    "attendance_rates": (
        "enrolled > 1",
        [(1, 2025, 4, 3, 1, 0, 0, 75.0), (2, 2025, 2, 1, 0, 1, 1, 50.0)],
    ),
    "join_targets_municipal": (
        "id_municipio = 1",
        [
            (1, 2024, 1, 0, 0.0, None, None, None),
            (1, 2025, 3, 2, 200 / 3, 70.0, -10 / 3, False),
        ],
    ),
    "join_targets_state": (
        "true",
        [
            ("JA", 2024, 1, 0, 0.0, None, None, None),
            ("JA", 2025, 3, 2, 200 / 3, 60.0, 20 / 3, True),
        ],
    ),
    "yearly_trend": ("true", [(2024, 2, 700.0), (2025, 4, 696.67)]),
    "year_over_year": (
        "ano = 2025",
        [
            (1, 2025, 745.0, 700.0, 45.0, "reached"),
            (9, 2025, 600.0, None, None, "no_previous"),
        ],
    ),
    "below_cutoff_streaks": (
        "true",
        [(1, 2018, 2019, 2, 700.0, False), (1, 2021, 2021, 1, 730.0, True)],
    ),
    "schools_for_intervention": ("true", [(2024, "JA", 1, 1, 10, 1, 1, 700.0)]),
    "literacy_breakdown_cube": (
        "ano = 2025 AND totals_mask IN (3, 7)",
        [
            (2025, 3, "Sul", None, None, 3, 2, 200 / 3, 745.0),
            (2025, 3, None, None, None, 1, 0, 0.0, 600.0),
            (2025, 7, None, None, None, 4, 2, 50.0, 708.75),
        ],
    ),
    "dashboard_kpi_cube": (
        "ano = 2021 AND status_alfabetizacao IS NULL",
        [
            (2021, "JA", None, 1, 10, 73.0),
            (2021, "OR", None, 1, -1, 74.3),
            (2021, None, None, 2, 9, 73.65),
        ],
    ),
    "score_histogram": (
        "ano = 2025",
        [
            (2025, "JA", -1, 1, 100 / 3, 100 / 3),
            (2025, "JA", 0, 2, 200 / 3, 100.0),
            (2025, None, -6, 1, 100.0, 100.0),
        ],
    ),
    "cutoff_sensitivity": (
        "ano = 2025 AND cutoff IN (742, 743, 745, 746, 793)",
        [
            (2025, 742, 3, 75.0, 1),
            (2025, 743, 2, 50.0, 1),
            (2025, 745, 1, 25.0, 1),
            (2025, 746, 1, 25.0, 0),
        ]
        + [(2025, 793, 0, 0.0, 0)],
    ),
    "status_confidence": (
        "ano = 2025",
        [
            (
                1,
                2025,
                3,
                745.0,
                745 - 1.96 * (19 / 3) ** 0.5,
                745 + 1.96 * (19 / 3) ** 0.5,
                "unclear",
            ),
            (9, 2025, 1, 600.0, None, None, "unclear"),
        ],
    ),
    "score_trend_forecast": (
        "true",
        [(1, 3, 2022, 730.0, 740.0), (2, 1, 2022, None, None)],
    ),
    "mask_absent_scores": (
        "id_aluno IN (3, 4, 5)",
        [
            (3, 2025, 1, 10, 3, 1, 0, None, 2),
            (4, 2025, 2, 20, 2, 2, 1, None, 2),
            STUDENT_ROWS[6],
        ],
    ),
    "drop_critical_nulls": ("true", [*STUDENT_ROWS[:5], STUDENT_ROWS[6]]),
    "standardize_keys": (
        "true",
        [
            (0, " 01234567.0", 1234567, "known"),
            (1, "7654321", 7654321, "unknown"),
            (2, "+1234567", None, "malformed"),
            (3, "NA", None, "missing"),
            (4, "999999", None, "malformed"),
        ],
    ),
    "targets_name_match": (
        "true",
        [
            ("SAO-jose ", "ja", 1, 1, 1),
            ("Ipuu", "OR", 1, 0, None),
            ("Ibu", "OR", 1, 0, None),
        ],
    ),
    "targets_with_codes": (
        "meta IN (-1, 50, 60)",
        [
            (1, 2025, 50.0, None, None, "source"),
            (1, 2025, 60.0, "SAO-jose ", "ja", "name"),
            (2, 2025, 60.0, "Ipuu", "OR", "spelling"),
            (None, 2026, -1.0, "Ibu", "OR", None),
        ],
    ),
    "check_range": (
        "table_name = 'ts_aluno' OR column_name IN ('vl_media_lp', 'qtd_alunos_avaliados')",
        [
            ("ts_aluno", "vl_proficiencia_lp", 2, 0, 1, 1, False),
            ("ts_aluno", "in_presenca_lp", 0, 0, 1, 1, False),
            ("ts_municipio", "vl_media_lp", 1, 0, 0, 0, True),
            ("indicador_historico", "qtd_alunos_avaliados", 0, 1, 0, 1, False),
        ],
    ),
    "orphan_keys": (
        "true",
        [
            ("ts_aluno", 9, 1, 2025, 2025),
            ("ts_aluno", None, 1, 2025, 2025),
            ("metas_municipios", None, 3, 2025, 2026),
        ],
    ),
    "row_count_funnel": (
        "true",
        [(2024, 1, 0, 0, 0, 1, 1, 1), (2025, 8, 2, 1, 1, 4, 4, 3)],
    ),
    "municipality_key_conflicts": ("true", [(1, 2, 2, 2, True)]),
    "student_column_profile": (
        "nu_carga = 2 AND column_name IN ('id_aluno', 'vl_proficiencia_lp')",
        [
            (2, "id_aluno", 6, 1, 5, 1.0, 6.0),
            (2, "vl_proficiencia_lp", 6, 2, 4, 600.0, 1200.0),
        ],
    ),
    "published_vs_computed": (
        "id_municipio < 10",
        [
            (1, 743.0, 60.0, 3, 745.0, 200 / 3, "agree"),
            (2, None, 101.0, 0, None, None, "incomplete"),
            (9, None, None, 1, 600.0, 0.0, "incomplete"),
        ],
    ),
    "published_vs_computed_states": (
        "true",
        [("JA", 740.0, 50.0, 3, 745.0, 200 / 3, "disagree")],
    ),
    "target_outlook": (
        "true",
        [
            (1, 2025, 200 / 3, 200 / 3, 2027, 100.0, 50 / 3, True),
            (9, 2025, 0.0, None, None, None, None, None),
        ],
    ),
    "load_score_drift": (
        "true",
        [
            (1, "JA", 3, 0, None, None),
            (2, "JA", 1, 3, 1.0, False),
            (2, None, 1, 0, None, None),
        ],
    ),
    "lake_inventory": (
        "true",
        [
            ("raw/a/x/_1", "raw/a", 512, 0.5, 512),
            ("raw/a/2", "raw/a", 0, 0.0, 512),
            ("top", "top", 0, 0.0, 0),
        ],
    ),
    "row_counts": (
        "table_name IN ('ts_aluno', 'avaliacao_eventos', 'other')",
        [
            ("ts_aluno", 9, False, False),
            ("avaliacao_eventos", 0, True, False),
            ("other", 4, False, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected report. Reports run concurrently, as one alone would leave most cores idle."""
    data_dir = write_data_dir(tmp_path_factory.mktemp("worked"), INPUT_TABLES)
    reports = get_all_reports()
    spark.range(4).write.parquet(f"{data_dir}/other.parquet")

    def run_report(name):
        return (
            reports[name](spark, data_dir).filter(EXPECTED_RESULTS[name][0]).collect()
        )

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_result(results, name):
    assert_rows_approx_equal(results[name].result(), EXPECTED_RESULTS[name][1])
