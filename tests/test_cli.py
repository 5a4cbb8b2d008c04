"""End-to-end CLI tests, from raw file ingestion to the dashboard."""

import pytest

from cartilha.cli import BAD_LOCATION, GATE_FAILED, main
from cartilha.sources.parquet import read_table
from cartilha.sources.raw import MUNICIPALITY_FILES, STUDENT_FILES
from cartilha.sources.tables import EVENTS
from tests.support.raw_files import build_csv_file


@pytest.fixture
def run(spark, folders, tmp_path, capsys):
    """Provide a function that runs a CLI command, checks its exit code and returns its stdout.

    In the command, ``@`` expands to a temporary directory and ``DATA`` to the edge-case data directory.
    """

    def run_command(command, *extra_args, status=0):
        args = [
            arg.replace("@", f"{tmp_path}/").replace("DATA", folders["odd"])
            for arg in command.split()
        ]
        assert main([*args, *extra_args]) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_raw_files_to_dashboard(run, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw/TS_ALUNO.csv").write_bytes(
        build_csv_file(STUDENT_FILES, "1;2026;7;1;1;750;", "2;2026;7;1;1;x;")
    )
    (tmp_path / "raw/TS_MUNICIPIO.csv").write_bytes(
        build_csv_file(MUNICIPALITY_FILES, "7;Ipê;JA;700;41.5")
    )
    assert "skipped" in run("ingest @raw @bronze")
    run("silver @bronze @silver")
    run("gold --variant official @silver @gold")
    assert "Approved, score 100%" in run("check --variant official @gold")
    assert "FAILED  status_allowed" in run("check @gold", status=GATE_FAILED)
    run(
        "publish --variant official @gold @served --also large",
        "qtd_alunos_avaliados > 2",
        status=GATE_FAILED,
    )
    run("publish --variant official @gold @served")
    assert "41.5%" in run("dashboard @missing @served --states JA")
    assert "41.5%" not in run("dashboard @served --states OR")
    assert "Ipê" in run("preview @served")
    run("export @served @collection")
    run("stream-documents @served @streamed --files-per-batch 1")
    listing = run("inventory @")
    assert "collection/part-" in listing and "streamed/part-" in listing


def test_streamed_files_are_loaded_or_reported_as_rejected(run, spark, tmp_path):
    visible = ["a_b.csv", "_day=1/a.csv"]
    hidden = ["_late.csv", ".part.csv", "_held/a.csv", "sub/_b.csv"]
    for name in visible + hidden:
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_bytes(
            build_csv_file(STUDENT_FILES, "1;2026;7;1;1;750;")
        )
    (tmp_path / "raw/empty.csv").touch()
    (tmp_path / "raw/_SUCCESS").touch()

    def read_file_paths(table_name):
        return sorted(
            row.caminho
            for row in read_table(spark, str(tmp_path / table_name)).collect()
        )

    assert "_late.csv" in run("stream-files @raw @bronze --refused @refused")
    assert (read_file_paths("bronze"), read_file_paths("refused")) == (
        sorted(visible),
        sorted([*hidden, "empty.csv"]),
    )

    (tmp_path / "raw/_late.csv").rename(tmp_path / "raw/late.csv")
    run("stream-files @raw @bronze --refused @refused")
    assert read_file_paths("bronze") == sorted([*visible, "late.csv"])
    assert read_file_paths("refused") == sorted([*hidden[1:], "empty.csv"])


@pytest.mark.parametrize(
    "line",
    [
        "report yearly_trend DATA --output @out",
        "inventory DATA --output @out",
        "dashboard DATA/indicador_historico.parquet --output @out",
        "refresh DATA @students @out",
        "stream-silver INBOX DATA @deliveries @out @rejected",
        "stream-students INBOX @students --gold @out",
        "stream-gold INBOX DATA @out",
        "stream-hours INBOX DATA @out",
        "stream-alerts INBOX @out",
    ],
)
def test_job_writes_output_table(spark, run, tmp_path, line):
    run(line.replace("INBOX", EVENTS.path("DATA")))
    assert not read_table(spark, str(tmp_path / "out")).isEmpty()


def test_ingestion_report_is_written_without_truncation(spark, run, tmp_path):
    (tmp_path / "raw/TS_ALUNO").mkdir(parents=True)
    for index in range(60):
        (tmp_path / f"raw/TS_ALUNO/{index}.csv").write_text(
            "ano;id_aluno\n2026;1\n" if index else "ano\n"
        )
    run("ingest @raw @bronze --require TS_ALUNO ID_ALUNO --output @report")
    status_counts_df = (
        read_table(spark, str(tmp_path / "report")).groupBy("status").count()
    )
    assert dict(status_counts_df.collect()) == {"loaded": 59, "failed": 1, "skipped": 4}


def test_dashboard_shows_options_and_empty_state(run):
    assert "option_value" in run("dashboard DATA/indicador_historico.parquet")
    assert "nothing to show" in run("dashboard @missing")


def test_missing_input_returns_bad_location_exit_code(run):
    run("silver @nothing @silver", status=BAD_LOCATION)


def test_does_not_overwrite_non_table_directory(run, tmp_path):
    (tmp_path / "bronze").mkdir()
    run("gold DATA @", status=BAD_LOCATION)
    run("export DATA/indicador_historico.parquet @", status=BAD_LOCATION)
    assert (tmp_path / "bronze").exists()


def test_lists_reports_with_descriptions(run):
    assert "Which municipalities reach the cut-off" in run("reports")
