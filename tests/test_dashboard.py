"""Tests for dashboard queries with non-default selections and gold schemas that differ from the archive's."""

import pytest

from cartilha.errors import MissingTableError
from cartilha.plans.dashboard.loading import conform_schema, read_gold_with_fallback
from cartilha.plans.dashboard.page import flatten_panels, load_dashboard
from cartilha.plans.dashboard.panels import headline, state_ranking, status_shares
from cartilha.plans.dashboard.selectors import Selection, get_selector_options
from cartilha.sources.tables import GOLD_EDITIONS
from tests.support.tables import assert_rows_approx_equal, create_dataframe

ROWS = [
    (1, "Alfa", "JA", 1_000_000, 742.5, "baixo", 2025),
    (2, "Bravo", "OR", 1_200_000, 743.12, "alto", 2025),
    (3, "Céu", None, 7, 800.0, None, 2025),
    (1, "Alfa", "JA", 5, 700.0, "baixo", 999),
]


@pytest.fixture(scope="module")
def gold(spark):
    return conform_schema(create_dataframe(spark, GOLD_EDITIONS.schema, ROWS))


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection(), (2025, 2, 2_200_000, 74.25, "2.200.000", "74.2%")),
        (
            Selection(states=[], statuses=[]),
            (2025, 3, 2_200_007, 228.5 / 3, "2.200.007", "76.2%"),
        ),
        (Selection(999, ["JA"], ["baixo"]), (999, 1, 5, 70.0, "5", "70.0%")),
        (Selection(states=["ja"]), (2025, 0, 0, None, "0", None)),
    ],
)
def test_headline_applies_selection_filters(gold, selection, expected):
    assert_rows_approx_equal(headline(gold, selection), [expected])


def test_charts_exclude_nulls_when_selectors_are_cleared(gold):
    empty_selection = Selection(states=[], statuses=[])
    assert_rows_approx_equal(
        state_ranking(gold, empty_selection), [(1, "OR", 74.3), (2, "JA", 74.2)]
    )
    assert_rows_approx_equal(
        status_shares(gold, empty_selection),
        [(1, "alto", 1, 50.0), (2, "baixo", 1, 50.0)],
    )


def test_year_options_are_sorted_numerically(gold):
    assert_rows_approx_equal(
        get_selector_options(gold).filter("filter_name = 'ano'"),
        [("ano", "2025", 1), ("ano", "999", 2)],
    )


def test_state_ranking_breaks_ties_by_name(spark):
    scores_by_state = {
        "A": [701.0, 701.0, 701.0],
        "B": [701.0],
        "C": [699.0, 701.0, 703.0],
        "D": [700.0, 702.0],
    }
    rows = [
        (1, state, score)
        for state, scores in scores_by_state.items()
        for score in scores
    ]
    ranking_df = state_ranking(
        conform_schema(
            create_dataframe(
                spark,
                "id_municipio int, sigla_uf string, proficiencia_media double",
                rows,
            )
        )
    )
    assert sorted(ranking_df.collect()) == [
        (rank, state, 70.1) for rank, state in enumerate("ABCD", 1)
    ]


def test_conform_schema_preserves_published_rate_and_existing_nulls(spark):
    schema = "id_municipio int, sigla_uf string, taxa_alfabetizacao string, proficiencia_media double"
    row = conform_schema(
        create_dataframe(spark, schema, [(None, None, "55.5", 743.0)])
    ).first()
    assert row[:3] == (None, None, 55.5)
    assert row.nome_municipio == "Não informado"


def test_dashboard_loads_table_without_metric_columns(spark, tmp_path):
    create_dataframe(
        spark, "municipio string", [("Alfa",), ("Alfa",), (None,)]
    ).write.parquet(str(tmp_path / "gold"))
    panels = load_dashboard(spark, str(tmp_path / "gold"))
    assert list(panels) == ["options", "headline", "statuses"]
    assert panels["options"].filter("filter_name = 'ano'").isEmpty()
    assert_rows_approx_equal(panels["headline"], [(None, 3, 0, 0.0, "0", "0.0%")])


def test_read_gold_falls_back_to_first_fully_readable_location(spark, tmp_path):
    missing_path, corrupt_path, local_path = (
        tmp_path / name for name in ("missing", "damaged", "local")
    )
    spark.range(5000, numPartitions=1).write.parquet(str(corrupt_path))
    spark.range(2).write.parquet(str(local_path))
    # Deliberately corrupt the data while leaving the Parquet footer readable.
    [file] = corrupt_path.glob("*.parquet")
    file.write_bytes(b"PAR1" + bytes(200) + file.read_bytes()[204:])

    result = read_gold_with_fallback(
        spark, missing_path.as_uri(), corrupt_path.as_uri(), local_path.as_uri()
    )
    assert (result.source, result.rows.count()) == ("local", 2)
    assert result.passed_over["yearly"] == "missing"
    assert result.passed_over["remote"].startswith("unreadable")
    assert (
        read_gold_with_fallback(
            spark, str(missing_path), "unknown://lake/gold", str(local_path)
        ).source
        == "local"
    )


def test_missing_gold_raises_unless_allow_empty_is_set(spark, tmp_path):
    missing_paths = [str(tmp_path / "missing")] * 3
    with pytest.raises(MissingTableError):
        read_gold_with_fallback(spark, *missing_paths)
    result = read_gold_with_fallback(spark, *missing_paths, allow_empty=True)
    assert result.source is None
    assert_rows_approx_equal(
        headline(conform_schema(result.rows)), [(None, 0, 0, None, "0", None)]
    )


def test_unreadable_yearly_gold_is_reported_without_fallback(spark, tmp_path):
    yearly_path = tmp_path / "yearly.parquet"
    valid_path = str(tmp_path / "sound")
    # Deliberately write an invalid Parquet file.
    yearly_path.write_text("not Parquet")
    spark.range(2).write.parquet(valid_path)
    with pytest.raises(MissingTableError, match="unreadable"):
        read_gold_with_fallback(spark, str(yearly_path), valid_path, valid_path)
    result = read_gold_with_fallback(
        spark, str(yearly_path), valid_path, valid_path, allow_empty=True
    )
    assert (result.source, list(result.passed_over), result.rows.count()) == (
        None,
        ["yearly"],
        0,
    )


def test_selection_filters_panels_but_not_selector_options(spark, tmp_path):
    create_dataframe(spark, GOLD_EDITIONS.schema, ROWS).write.parquet(
        path := str(tmp_path / "gold")
    )
    selectors = {
        "ano": ["2025", "999"],
        "sigla_uf": ["JA", "OR"],
        "status_alfabetizacao": ["alto", "baixo"],
    }
    option_rows = [
        (name, position, value, None)
        for name, values in selectors.items()
        for position, value in enumerate(values, 1)
    ]

    def build_kpi_rows(*values):
        return list(
            zip(
                ["kpis"] * 3,
                (1, 2, 3),
                ("municipalities", "assessed", "mean_rate"),
                values,
            )
        )

    def load_page(state):
        return flatten_panels(
            spark, load_dashboard(spark, path, Selection(states=[state]))
        )

    chart_rows = [
        ("states", 1, "JA", 74.2),
        ("statuses", 1, "baixo", 1.0),
        ("top", 1, "Alfa", 742.5),
    ]
    assert_rows_approx_equal(
        load_page("JA"), [*option_rows, *build_kpi_rows(1.0, 1e6, 74.2), *chart_rows]
    )
    assert_rows_approx_equal(
        load_page("ZZ"), [*option_rows, *build_kpi_rows(0.0, 0.0, None)]
    )


@pytest.mark.parametrize("state", ["missing", "unreadable", "no rows"])
def test_dashboard_shows_empty_state_without_gold(spark, tmp_path, caplog, state):
    path = tmp_path / "gold"
    if state == "unreadable":
        # Deliberately write an invalid Parquet file.
        path.write_text("not Parquet")
    elif state == "no rows":
        create_dataframe(spark, GOLD_EDITIONS.schema, []).write.parquet(str(path))
    assert_rows_approx_equal(
        flatten_panels(spark, load_dashboard(spark, str(path))),
        [("empty", 1, None, None)],
    )
    assert "no gold to show" in caplog.text
