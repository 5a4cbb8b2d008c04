"""End-to-end tests from raw files to indicators, for full and incremental loads. All places and results are synthetic."""

from collections import defaultdict
from datetime import timedelta
from statistics import fmean
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cartilha.cli import main
from cartilha.plans.history.raw_loads import (
    CURRENT_GOLD,
    raw_loads_refresh,
    refresh_from_raw,
)
from cartilha.plans.indicators.rates import attendance_rates, student_literacy_rate
from cartilha.plans.indicators.targets import join_targets_municipal
from cartilha.plans.indicators.trends import yearly_trend
from cartilha.plans.ingestion import bronze as ingestion
from cartilha.plans.medallion.runs import (
    raw_to_indicators_run,
    run_medallion,
    run_raw_to_indicators,
)
from cartilha.plans.medallion.silver import read_bronze
from cartilha.plans.medallion.student_fact import silver_student_fact
from cartilha.plans.quality.profiles import row_counts
from cartilha.rules import COMPUTED_STATUS
from cartilha.sources.parquet import read_table
from cartilha.sources.raw import (
    MUNICIPAL_TARGET_FILES,
    MUNICIPALITY_FILES,
    STATE_FILES,
    STUDENT_FILES,
)
from cartilha.sources.tables import RAW_ARCHIVE
from tests.support.raw_files import (
    build_csv_file,
    parse_double,
    parse_integer,
    read_valid_records,
    workbook,
    write_files,
)
from tests.support.stops import stop_before_commit
from tests.support.tables import assert_rows_approx_equal, snapshot_data_files

LARGE_ID = 9007199254740995
MET = COMPUTED_STATUS.met
BELOW = COMPUTED_STATUS.below

INPUT_FILES = {
    "TS_ALUNO/a.csv": build_csv_file(
        STUDENT_FILES,
        f"{LARGE_ID};2026;7;1;1;743,5;",
        "3;2026;7;1;1;700;",
        "4;2026;7;1;0;;",
    ),
    "TS_ALUNO/b.csv": build_csv_file(STUDENT_FILES, "2.5;2026;8;1;1;800;"),
    "TS_MUNICIPIO.csv": build_csv_file(
        MUNICIPALITY_FILES, "7;Ipê;07;700;40", "7;Antigo;08;700;40"
    ),
    "TS_ESTADO.csv": build_csv_file(
        STATE_FILES, "07;Sete;Sul;1;1", "07;Sete;Norte;1;1"
    ),
    "metas_municipios.xlsx": workbook(
        {
            1: MUNICIPAL_TARGET_FILES.header,
            2: [7, 2025, 10],
            3: [7, 2026, "> 80"],
            4: [7, 2026, 60],
            5: [7, 2030, 90],
        }
    ),
}


def read_student_records(data_dir):
    """Yield (file name, (year, student ID), (municipality, school, attendance flag, score)) for records with a valid key."""
    for (
        file_name,
        student_id,
        year,
        municipality_id,
        school_id,
        attendance_flag,
        score,
        _,
    ) in read_valid_records(data_dir, STUDENT_FILES):
        parsed_score = parse_double(score and score.strip(" \t\xa0").replace(",", "."))
        if None not in (key := (parse_integer(year, 32), parse_integer(student_id))):
            finite_score = (
                parsed_score
                if parsed_score is not None and abs(parsed_score) < float("inf")
                else None
            )
            yield file_name, key, (
                parse_integer(municipality_id),
                parse_integer(school_id),
                parse_integer(attendance_flag, 32),
                finite_score,
            )


def min_record_per_student(records):
    min_by_key = {}
    for _, key, values in sorted(
        records, key=lambda record: [(value is None, value) for value in record[2]]
    ):
        min_by_key.setdefault(key, values)
    return min_by_key


def test_ingested_bronze_feeds_reports_and_refresh(spark, tmp_path, capsys):
    bronze_dir = str(tmp_path / "bronze")
    gold_dir = str(tmp_path / "gold")
    ingestion.ingest(spark, write_files(tmp_path / "raw", INPUT_FILES), bronze_dir)
    expected_rates = [(7, 2026, 2, 1, 50.0), (8, 2026, 1, 1, 100.0)]
    assert_rows_approx_equal(student_literacy_rate(spark, bronze_dir), expected_rates)
    expected_attendance = [
        (7, 2026, 3, 2, 1, 0, 0, 200 / 3),
        (8, 2026, 1, 1, 0, 0, 0, 100.0),
    ]
    assert_rows_approx_equal(attendance_rates(spark, bronze_dir), expected_attendance)
    assert_rows_approx_equal(yearly_trend(spark, bronze_dir), [(2026, 3, 747.83)])
    assert_rows_approx_equal(
        join_targets_municipal(spark, bronze_dir),
        [(*expected_rates[0], 60.0, -10.0, False), (*expected_rates[1], *[None] * 3)],
    )
    location = (7, "Ipê", "07", "Sul", 1)
    expected_facts = [
        (2026, LARGE_ID, *location, 743.5, True, 60.0),
        (2026, 3, *location, 700.0, False, 60.0),
    ]
    assert_rows_approx_equal(silver_student_fact(spark, bronze_dir), expected_facts)
    counts = {
        name: metrics for name, *metrics in row_counts(spark, bronze_dir).collect()
    }
    assert (counts["ts_aluno"], counts["metas_ufs"]) == (
        [4, False, False],
        [None, None, True],
    )
    student_literacy_rate(spark, bronze_dir).explain("formatted")
    assert "EqualTo(in_presenca_lp,1)" in capsys.readouterr().out

    def refresh_and_read_gold():
        assert main(["refresh", bronze_dir, str(tmp_path / "students"), gold_dir]) == 0
        return read_table(spark, gold_dir).select(
            "id_municipio", "qtd_alunos_avaliados", "proficiencia_media"
        )

    assert_rows_approx_equal(refresh_and_read_gold(), [(7, 2, 721.75)])
    correction = {"TS_ALUNO/c.csv": build_csv_file(STUDENT_FILES, "3;2026;7;1;1;800;")}
    report_df = ingestion.ingest(
        spark, write_files(tmp_path / "raw", correction), bronze_dir, [STUDENT_FILES]
    )
    assert_rows_approx_equal(
        report_df.select("caminho", "nu_carga"),
        [("a.csv", 1), ("b.csv", 1), ("c.csv", 2)],
    )
    assert_rows_approx_equal(refresh_and_read_gold(), [(7, 2, 771.75)])


def test_indicator_pipeline_is_idempotent_and_its_bronze_feeds_medallion_run(
    spark, tmp_path
):
    raw_dir = write_files(tmp_path / "raw", INPUT_FILES)
    lake_dir = str(tmp_path / "lake")
    for _ in range(2):
        gold_df = run_raw_to_indicators(spark, raw_dir, lake_dir).result
        assert_rows_approx_equal(
            gold_df, [(7, 2026, "Ipê", "07", "Sul", 2, 1, 50.0, 721.75, 2026, 60.0)]
        )
    run_medallion(*read_bronze(spark, f"{lake_dir}/bronze"), str(tmp_path / "other"))
    rates_df = student_literacy_rate(spark, str(tmp_path / "other/bronze"))
    assert_rows_approx_equal(rates_df, [(7, 2026, 2, 1, 50.0), (8, 2026, 1, 1, 100.0)])


def test_indicator_pipeline_matches_python_reference(spark, data_dir):
    municipalities = {}
    regions = {}
    targets = defaultdict(list)
    scores = defaultdict(list)
    for _, municipality_id, name, state, *_ in read_valid_records(
        data_dir, MUNICIPALITY_FILES
    ):
        municipalities.setdefault(parse_integer(municipality_id), (name, state))
    for _, state, _, region, *_ in read_valid_records(data_dir, STATE_FILES):
        regions.setdefault(state, region if state is not None else None)
    for _, municipality_id, year, target, *_ in read_valid_records(
        data_dir, MUNICIPAL_TARGET_FILES
    ):
        municipality_id, year = (
            parse_integer(cell) if isinstance(cell, str) and cell.isdigit() else cell
            for cell in (municipality_id, year)
        )
        if (
            isinstance(target, float)
            and isinstance(year, int | float)
            and year % 1 == 0
            and abs(year) < 2**31
        ):
            targets[municipality_id].append((int(year), -target))
    for (year, _), (
        municipality_id,
        _,
        attendance_flag,
        score,
    ) in min_record_per_student(read_student_records(data_dir)).items():
        if (
            attendance_flag == 1
            and score is not None
            and 0 <= score <= 1000
            and municipality_id is not None
            and municipality_id in municipalities
        ):
            scores[municipality_id, year].append(score)
    expected = []
    for (municipality_id, year), group_scores in scores.items():
        literate_count = sum(score >= 743 for score in group_scores)
        upcoming_targets = [
            (target_year, -target)
            for target_year, target in sorted(targets[municipality_id])
            if target_year >= year
        ] or [(None, None)]
        metrics = (
            len(group_scores),
            literate_count,
            100 * literate_count / len(group_scores),
            fmean(group_scores),
        )
        expected.append(
            (
                municipality_id,
                year,
                *municipalities[municipality_id],
                regions.get(municipalities[municipality_id][1]),
                *metrics,
                *upcoming_targets[0],
            )
        )
    assert_rows_approx_equal(raw_to_indicators_run(spark, data_dir), expected)


def test_gold_after_each_weekly_load_matches_python_reference(spark, data_dir):
    files = [
        row
        for row in pq.read_table(RAW_ARCHIVE.path(data_dir)).to_pylist()
        if row["fonte"] == STUDENT_FILES.name
    ]
    week_start_by_file = {
        row["caminho"]: row["ts_chegada"].date()
        - timedelta(row["ts_chegada"].weekday())
        for row in files
    }
    records = list(read_student_records(data_dir))
    latest_records = {}
    expected = []
    for load_number, week_start in enumerate(
        sorted(set(week_start_by_file.values())), 1
    ):
        latest_records |= min_record_per_student(
            record for record in records if week_start_by_file[record[0]] == week_start
        )
        scores_by_group = defaultdict(list)
        for (year, _), (
            municipality_id,
            _,
            attendance_flag,
            score,
        ) in latest_records.items():
            if attendance_flag == 1 and municipality_id is not None:
                scores_by_group[municipality_id, year].append(score)
        for group_key, group_scores in scores_by_group.items():
            mean = (
                fmean(non_null_scores)
                if (
                    non_null_scores := [
                        score for score in group_scores if score is not None
                    ]
                )
                else None
            )
            status = (
                COMPUTED_STATUS.no_data
                if mean is None
                else MET if mean >= 743 else BELOW
            )
            expected.append((load_number, *group_key, len(group_scores), mean, status))
    history_df = raw_loads_refresh(spark, data_dir)
    assert_rows_approx_equal(history_df.drop("bronze_ts"), expected)
    assert history_df.select(
        "nu_carga", "bronze_ts"
    ).dropna().distinct().count() == len({row[0] for row in expected})


def test_loads_recover_from_interruptions_and_rerun_without_new_files_is_noop(
    spark, tmp_path
):
    lake_dir = tmp_path / "lake"

    def run_refresh(**files):
        raw_dir = write_files(
            tmp_path / "raw",
            {f"TS_ALUNO/{name}.csv": content for name, content in files.items()},
        )
        return refresh_from_raw(spark, raw_dir, str(lake_dir))

    def fail_on_file_log_write(df, path, *partition, write=ingestion.replace_partition):
        if "raw_files" in path:
            raise InterruptedError
        write(df, path, *partition)

    # b.csv first arrives as a synthetic error page and is later replaced by the intended file.
    run_refresh(
        a=build_csv_file(STUDENT_FILES, "1;2026;7;1;1;700;", "2;2026;7;1;1;740;"),
        b=b"<html></html>",
    )
    first_load_snapshot = snapshot_data_files(lake_dir / "bronze")
    with patch.object(
        ingestion, "replace_partition", fail_on_file_log_write
    ), pytest.raises(InterruptedError):
        run_refresh(b=build_csv_file(STUDENT_FILES, "1;2026;7;1;1;746,5;"))
    with stop_before_commit(lake_dir / CURRENT_GOLD):
        run_refresh()
    completed_run = run_refresh()
    snapshot = snapshot_data_files(lake_dir)
    assert_rows_approx_equal(
        completed_run.result.select("qtd_alunos_avaliados", "mean_score"), [(2, 743.25)]
    )
    expected_statuses = [
        ("a.csv", "loaded", 1),
        ("b.csv", "failed", 1),
        ("b.csv", "loaded", 2),
    ]
    assert_rows_approx_equal(
        run_refresh().raw_files.select("caminho", "status", "nu_carga"),
        expected_statuses,
    )
    assert spark.read.parquet(str(lake_dir / "bronze/ts_aluno.parquet")).count() == 3
    assert (
        first_load_snapshot.items()
        < snapshot.items()
        == snapshot_data_files(lake_dir).items()
    )
