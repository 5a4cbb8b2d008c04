"""Tests for mutable tables under interrupted writes, retries and editions that fail validation."""

import math
import re
from datetime import datetime
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from cartilha import scratch
from cartilha.errors import NotATableError
from cartilha.operators import joins
from cartilha.plans.history.live_gold import LiveGold, gold_incremental_refresh
from cartilha.plans.history.loads import summarize_loads, read_loads, write_loads
from cartilha.plans.history.student_table import (
    merge_corrections,
    open_student_table,
    build_batch_from_events,
    build_batch_from_loads,
)
from cartilha.plans.history.years import overwrite_year_partition
from cartilha.plans.quality.publish import ValidationResult, publish_editions
from cartilha.reports import get_report_sql
from cartilha.rules import COMPUTED_STATUS
from cartilha.sinks import upsert, versioned
from cartilha.sinks.parquet import overwrite_table
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.parquet import read_table
from cartilha.sources.tables import EVENTS, GOLD_EDITIONS, STUDENTS
from tests.support.stops import stop_before_commit
from tests.support.tables import (
    assert_rows_approx_equal,
    database,
    snapshot_data_files,
    create_dataframe,
    settings,
    corrupt_parquet_files,
)


def students(spark, *rows):
    """Create a students DataFrame from (load, student, year, municipality, attendance flag, score) tuples."""
    full_rows = [
        (student_id, year, municipality_id, 1, 3, 1, attendance_flag, score, load, "t")
        for load, student_id, year, municipality_id, attendance_flag, score in rows
    ]
    return create_dataframe(spark, STUDENTS.schema, full_rows)


def create_editions_df(spark, *rows):
    """Create a gold editions DataFrame from (year, municipality, count) tuples."""
    full_rows = [
        (municipality_id, "Ipu", "JA", count, None, "Sem Dados", year)
        for year, municipality_id, count in rows
    ]
    return create_dataframe(spark, GOLD_EDITIONS.schema, full_rows)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = VersionedTable(spark, str(tmp_path))
    second_writer = VersionedTable(spark, str(tmp_path))
    assert not second_writer.exists()
    first_writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.replace(spark.range(2))
    assert read_table(spark, str(tmp_path)).count() == 1


def test_reader_finds_latest_version_after_each_commit(spark, tmp_path):
    writer = VersionedTable(spark, str(tmp_path))
    for batch_id in range(10):
        writer.commit([], spark.range(0).schema, batch=batch_id)
        assert VersionedTable(spark, str(tmp_path)).progress("batch") == batch_id


def test_writer_expires_only_its_own_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    previous_run_dirs = set((tmp_path / "data").iterdir())
    table = VersionedTable(spark, str(tmp_path))
    assert table.superseded() == []
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert len(set((tmp_path / "data").iterdir()) - previous_run_dirs) == 2
    assert VersionedTable(spark, str(tmp_path)).superseded() == list(
        map(str, previous_run_dirs)
    )
    assert all(folder.exists() for folder in previous_run_dirs)
    assert table.read().count() == 5


def test_small_batch_skips_files_for_other_years_and_student_ranges(spark, tmp_path):
    table = upsert.UpsertTable(spark, str(tmp_path), ["student", "year"], ["rank"])
    history_df = spark.range(16_000).selectExpr(
        "id DIV 2 AS student", "int(2024 + id % 2) AS year", "1 AS rank"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.merge(history_df)
    corrupted_count = corrupt_parquet_files(
        tmp_path, lambda rows: not {(5, 2025, 1), (7990, 2025, 1)} & rows
    )
    table.merge(
        create_dataframe(
            spark,
            "student bigint, year int, rank int",
            [(5, 2025, 2), (7990, 2025, 0), (9000, 2025, 2)],
        )
    )
    assert corrupted_count >= 5
    assert_rows_approx_equal(table.last_losers(), [(5, 2025, 1), (7990, 2025, 0)])


def test_batch_over_broadcast_limit_shuffles_few_unmatched_rows(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    table = upsert.UpsertTable(spark, str(tmp_path), ["student", "year"], ["rank"])
    table.merge(
        spark.range(50_000).selectExpr("id AS student", "2024 AS year", "1 AS rank")
    )
    corrections_df = spark.range(0, 50_000, 100).selectExpr(
        "id AS student", "2024 AS year", "int(id % 3) AS rank"
    )
    table.merge(corrections_df.union(spark.range(20_000).selectExpr("id", "2025", "2")))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        superseded_df = table.last_losers()
        assert_rows_approx_equal(
            superseded_df,
            [
                (student_id, 2024, min(1, student_id % 3))
                for student_id in range(0, 50_000, 100)
            ],
        )
        superseded_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 5000


@pytest.mark.parametrize(
    ("most_bytes", "threshold"), [(0, "1"), (2000, "1"), (2000, "-1")]
)
def test_all_superseded_rows_are_found_with_low_broadcast_limits(
    spark, tmp_path, monkeypatch, most_bytes, threshold
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", most_bytes)
    table = upsert.UpsertTable(spark, str(tmp_path), ["key"], ["rank"])
    rng = Random(5)
    keys = [-(2**63), 2**63 - 1, *(rng.randrange(-(2**63), 2**63) for _ in range(900))]
    table.merge(
        create_dataframe(
            spark, "key bigint, rank int", [(key, 1) for key in keys[:600]]
        )
    )
    table.merge(
        create_dataframe(
            spark, "key bigint, rank int", [(key, 2) for key in keys[:200] + keys[600:]]
        )
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert_rows_approx_equal(table.last_losers(), [(key, 1) for key in keys[:200]])


def test_upserts_match_dict_reference_across_compaction_and_expiry(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MAX_FOLDERS", 3)
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 1)
    table, expected, rng = (
        upsert.UpsertTable(spark, str(tmp_path), ["key"], ["rank"]),
        {},
        Random(4),
    )
    for size in (3000, 5, 0, 40, 7, 9):
        batch = [(key, rng.random()) for key in rng.sample(range(max(size, 60)), size)]
        table.merge(create_dataframe(spark, "key int, rank double", batch).coalesce(1))
        expected |= {key: max(rank, expected.get(key, 0)) for key, rank in batch}
        if size == 3000:
            base_snapshot = snapshot_data_files(tmp_path)
    assert_rows_approx_equal(table.read(), expected.items())
    assert len(table.versions.folders) <= 3
    assert base_snapshot.items() <= snapshot_data_files(tmp_path).items()


def test_merge_corrections_is_atomic_and_idempotent(spark, folders, tmp_path):
    events_df, table = EVENTS.read(spark, folders["odd"]), open_student_table(
        spark, str(tmp_path)
    )
    table.merge(build_batch_from_loads(STUDENTS.read(spark, folders["odd"])))
    original_rows = table.read().collect()
    with stop_before_commit(tmp_path):
        merge_corrections(table, events_df)
    table = open_student_table(spark, str(tmp_path))
    assert_rows_approx_equal(table.read(), original_rows)
    first_result, second_result = (
        merge_corrections(table, events_df).drop("merge_action").collect()
        for _ in range(2)
    )
    assert_rows_approx_equal(second_result, first_result)


def test_correction_fully_retracts_student_from_previous_group(spark, tmp_path):
    live_gold = LiveGold(spark, str(tmp_path / "students"), str(tmp_path / "gold"))
    scores = [743.0, 700.1, 1e300, float("inf")]
    first_load = [
        (1, student_id, 2025, 10, 1, score) for student_id, score in enumerate(scores)
    ] + [(1, 4, 2025, 20, 1, 800.0)]
    second_load = [(2, student_id, 2025, 10, 0, None) for student_id in (1, 2, 3)] + [
        (2, 4, 2025, 30, 1, None)
    ]
    live_gold.apply_loads(students(spark, *first_load, *second_load))
    expected = [
        (10, 2025, 1, 0, 743.0, COMPUTED_STATUS.met),
        (30, 2025, 1, 0, None, COMPUTED_STATUS.no_data),
    ]
    assert_rows_approx_equal(live_gold.read(), expected)

    snapshot = snapshot_data_files(tmp_path)
    live_gold.apply_loads(students(spark, *second_load))
    assert snapshot_data_files(tmp_path) == snapshot


@pytest.mark.parametrize("table", ["students", "gold"])
def test_refresh_resumes_from_first_incomplete_load(spark, folders, tmp_path, table):
    bronze_df = STUDENTS.read(spark, folders["odd"])
    paths = (str(tmp_path / "students"), str(tmp_path / "gold"))
    with stop_before_commit(tmp_path / table, commits_allowed=1):
        LiveGold(spark, *paths).apply_loads(bronze_df)
    resumed = LiveGold(spark, *paths)
    resumed.apply_loads(bronze_df)
    expected = (
        database(folders["odd"])
        .execute(get_report_sql(gold_incremental_refresh))
        .fetchall()
    )
    assert_rows_approx_equal(resumed.read().drop("from_stream"), expected)
    assert len(resumed.students.versions.folders) == 3


@pytest.mark.parametrize("stored_before", [False, True])
def test_pending_loads_do_not_rescan_student_table(
    spark, tmp_path, monkeypatch, stored_before
):
    live_gold = LiveGold(spark, str(tmp_path / "students"), str(tmp_path / "gold"))
    first_load = [(0, student_id, 2025, 10, 1, 700.0) for student_id in range(500)]
    updates = [
        (load, student_id, 2025, 20, 1, 800.0)
        for load in (1, 2, 3)
        for student_id in range(load, 500, 50)
    ]
    if stored_before:
        live_gold.apply_loads(students(spark, *first_load))

    def replace_then_corrupt_first_load(*args, **progress):
        monkeypatch.undo()
        live_gold.gold.replace(*args, **progress)
        versions = live_gold.students.versions
        assert corrupt_parquet_files(
            Path(versions.folder_path(versions.folders[0])), lambda rows: True
        )

    monkeypatch.setattr(live_gold.gold, "replace", replace_then_corrupt_first_load)
    live_gold.apply_loads(students(spark, *first_load, *updates))
    assert_rows_approx_equal(
        live_gold.read().select("id_municipio", "qtd_alunos_avaliados"),
        [(10, 470), (20, 30)],
    )


@pytest.mark.parametrize("with_events", [False, True])
def test_batched_and_sequential_loads_produce_same_gold_versions(
    spark, tmp_path, monkeypatch, with_events
):
    monkeypatch.setattr(upsert, "MAX_FOLDERS", 3)
    rng = Random(7)
    choices = (
        [None, *range(12)],
        [None, 2024, 2025],
        [None, 10, 20],
        [None, 0, 1, 1],
        [None, math.nan, 700.5, 800.0],
    )
    rows = [
        (load, *map(rng.choice, choices)) for load in (1, 2, 4, 5) for _ in range(25)
    ]
    bronze_df = students(spark, *rows, *rows[::5], (3, 99, 2025, 30, 1, 750.0))
    timestamp = datetime(2025, 10, 1)
    events_df = create_dataframe(
        spark,
        EVENTS.schema,
        [
            (key, key, timestamp, timestamp, key, 2025, 40, 1, 1, 760.0)
            for key in range(4)
        ],
    )
    batched, sequential = (
        LiveGold(spark, f"{tmp_path}/{name}/students", f"{tmp_path}/{name}/gold")
        for name in "ab"
    )
    if with_events:
        for live_gold in (batched, sequential):
            live_gold.apply(build_batch_from_events(events_df), "batch", 0)
    batched.apply_loads(bronze_df)
    for load in range(1, 6):
        sequential.apply_loads(bronze_df.filter(col("nu_carga") == load))
        batched_version = batched.gold._version(sequential.gold.current.number)
        assert_rows_approx_equal(
            batched.gold.read(batched_version.folders).drop("_totals"),
            sequential.read(with_mean=True),
        )
    assert_rows_approx_equal(batched.students.read(), sequential.students.read())


def test_redelivered_load_overwrites_only_its_partition(spark, tmp_path):
    first_load_df = students(
        spark,
        (1, 1, 2025, 10, 1, 700.0),
        (1, 1, 2025, 10, 1, 700.0),
        (1, None, 2025, 10, 1, None),
    )
    second_load_df = students(
        spark, (2, 1, 2025, 10, 0, None), (2, 1, 2024, 10, 1, 750.0)
    )
    write_loads(first_load_df, str(tmp_path))
    snapshot = snapshot_data_files(tmp_path)
    for _ in range(2):
        write_loads(second_load_df, str(tmp_path))
    assert snapshot_data_files(tmp_path / "nu_carga=1") == snapshot
    assert_rows_approx_equal(
        read_loads(spark, str(tmp_path)), first_load_df.union(second_load_df)
    )
    assert_rows_approx_equal(
        summarize_loads(read_loads(spark, str(tmp_path))),
        [(1, 3, 3, 1, 0), (2, 2, 5, 1, 1)],
    )


def test_overwriting_year_with_no_rows_preserves_other_partitions(spark, tmp_path):
    students_df = students(
        spark,
        (1, 1, 2024, 10, 1, 700.0),
        (1, 1, 2025, 10, 0, None),
        (1, 1, None, 10, 1, None),
    )
    overwrite_table(students_df, str(tmp_path), ["ano"])
    other_partition_files = {
        name: content
        for name, content in snapshot_data_files(tmp_path).items()
        if "ano=2025" not in name
    }
    overwrite_year_partition(
        students_df.filter("in_presenca_lp = 1"), str(tmp_path), 2025
    )
    assert other_partition_files.items() <= snapshot_data_files(tmp_path).items()
    assert_rows_approx_equal(
        spark.read.parquet(str(tmp_path)).select("ano"), [(2024,), (None,)]
    )


def test_readers_see_only_complete_validated_editions(spark, tmp_path):
    serving_dir = str(tmp_path)
    valid_df = create_editions_df(spark, (2021, 1, 5), (2021, 2, 0))
    invalid_df = create_editions_df(spark, (2022, 1, 5), (2022, 2, -1), (2022, 2, 3))
    validation_results = publish_editions(
        create_editions_df(spark, (2020, 9, 1)).union(valid_df).union(invalid_df),
        serving_dir,
    )
    assert validation_results == [
        ValidationResult(2020, []),
        ValidationResult(2021, []),
        ValidationResult(2022, ["count_non_negative", "unique_id"]),
    ]
    with stop_before_commit(tmp_path):
        publish_editions(create_editions_df(spark, (2023, 1, 1)), serving_dir)
    assert publish_editions(create_editions_df(spark, (2019, 1, 1)), serving_dir) == [
        ValidationResult(2019, [])
    ]
    assert_rows_approx_equal(read_table(spark, serving_dir), valid_df)


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(2), "lasting")
    with scratch.scratch_scope(spark):
        [file_uri, *_] = scratch.materialize(spark.range(1), "brief").inputFiles()
        scoped_file = Path(file_uri.removeprefix("file:"))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            scratch.get_shared_folder(spark).removeprefix("file:")
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 2


def test_cluster_requires_configured_shared_folder():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session({}))


def test_overwrite_table_reports_written_row_count(spark, tmp_path):
    assert (
        overwrite_table(
            spark.range(10).filter(col("id") < 7), tmp_path.as_uri()
        ).row_count
        == 7
    )


def test_valid_gold_without_year_column_replaces_yearly_edition(spark, tmp_path):
    publish_editions(create_editions_df(spark, (2021, 1, 5)), str(tmp_path))
    no_year_df = create_editions_df(spark, (0, 2, 7)).drop("ano")
    assert publish_editions(no_year_df, str(tmp_path)) == [ValidationResult(0, [])]
    assert_rows_approx_equal(read_table(spark, str(tmp_path)), no_year_df)


def test_failed_overwrite_leaves_existing_table_readable(spark, tmp_path):
    overwrite_table(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="failed for the test"):
        overwrite_table(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('failed for the test')) id"
            ),
            str(tmp_path),
        )
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize("name", ["a.docx", "notes.txt", "zz"])
def test_single_non_table_file_among_many_part_files_blocks_overwrite(
    spark, tmp_path, name
):
    for file_name in [*(f"part-{i:05d}.parquet" for i in range(2000)), name]:
        (tmp_path / file_name).touch()
    with pytest.raises(NotATableError, match=name):
        overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / name).exists()
