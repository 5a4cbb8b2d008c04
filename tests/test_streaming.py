"""Test that streaming jobs match their reference SQL after failures and restarts."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import isnull

from cartilha.errors import MissingTableError
from cartilha.operators import ordering
from cartilha.operators.slices import split_by_range
from cartilha.plans.history.live_gold import LiveGold
from cartilha.plans.history.student_table import open_student_table
from cartilha.reports import get_report_sql
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.parquet import read_table
from cartilha.sources.raw import STUDENT_FILES, WRONG_HEADER
from cartilha.sources.tables import EVENTS, MUNICIPALITIES, STUDENTS
from cartilha.streaming import alerts, events, indicators, students
from cartilha.streaming.documents import gold_to_documents
from cartilha.streaming.raw_files import files_to_bronze
from cartilha.streaming.replay import (
    backfill,
    checkpoint_path,
    run_available_now,
    read_event_stream,
)
from tests.support.odd_tables import START_TIME
from tests.support.raw_files import build_csv_file
from tests.support.stops import (
    FileDocumentStore,
    remove_last_batch_commit,
    stop_before_commit,
)
from tests.support.tables import (
    assert_rows_approx_equal,
    database,
    create_dataframe,
    settings,
    corrupt_parquet_files,
)


class StreamingScenario:
    """Test harness that feeds edge-case events to a job in two batches and holds its input and output paths."""

    def __init__(self, spark, data_dir, root):
        self.spark = spark
        self.data_dir = data_dir
        self.root = root
        self.municipalities = MUNICIPALITIES.read(spark, data_dir)
        self.table, self.other, self.inbox = (
            str(root / name) for name in ("table", "other", "inbox")
        )

    def run(self, job, stop_in=None):
        """Run the job on both batches, then replay the last micro-batch.

        If ``stop_in`` is set, the second batch is first interrupted before a commit to that table.
        """

        def process_available_events():
            run_available_now(job(read_event_stream(self.spark, self.inbox)))

        first_batch_df, second_batch_df = split_by_range(
            EVENTS.read(self.spark, self.data_dir), "id_entrega", 2
        )
        first_batch_df.write.parquet(self.inbox)
        process_available_events()
        second_batch_df.write.mode("append").parquet(self.inbox)
        if stop_in:
            with stop_before_commit(stop_in):
                process_available_events()
        process_available_events()
        remove_last_batch_commit(Path(checkpoint_path(self.table)))
        process_available_events()

    def assert_gives(self, actual_df, report):
        expected = database(self.data_dir).execute(get_report_sql(report))
        assert_rows_approx_equal(
            actual_df.select(*[column[0] for column in expected.description]),
            expected.fetchall(),
        )


@pytest.fixture
def campaign(spark, folders, tmp_path):
    return StreamingScenario(spark, folders["odd"], tmp_path)


def test_bronze_keeps_all_deliveries_and_silver_deduplicates_accepted_events(
    spark, campaign
):
    bronze_path = campaign.table
    silver_path = campaign.other
    rejected_path = str(campaign.root / "rejected")
    campaign.run(
        lambda stream: events.events_to_silver(
            stream, campaign.municipalities, bronze_path, silver_path, rejected_path
        )
    )
    accepted_df = read_table(spark, silver_path)
    rejected_df = read_table(spark, rejected_path)
    assert_rows_approx_equal(
        read_table(spark, bronze_path).drop("batch"),
        EVENTS.read(spark, campaign.data_dir),
    )
    assert_rows_approx_equal(
        accepted_df.select("outcome", isnull("timestamp_ingestao")).distinct(),
        [("accepted", False)],
    )
    campaign.assert_gives(
        accepted_df.union(rejected_df), events.stream_events_to_silver
    )


def test_detects_late_duplicate_without_scanning_unrelated_files(spark, campaign):
    def ingest_events(event_ids):
        rows = [
            (event_id, event_id, START_TIME, START_TIME, 1, 2026, None, 1, 1, 700.0)
            for event_id in event_ids
        ]
        create_dataframe(spark, EVENTS.schema, rows).write.mode("append").parquet(
            campaign.inbox
        )
        run_available_now(
            events.events_to_silver(
                read_event_stream(spark, campaign.inbox),
                campaign.municipalities,
                *table_paths,
            )
        )

    table_paths = campaign.table, campaign.other, str(campaign.root / "rejected")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ingest_events(range(0, 80_000, 10))
    assert (
        corrupt_parquet_files(Path(campaign.table), lambda rows: (10, 0) not in rows)
        >= 7
    )
    ingest_events([10, 80_000])
    assert_rows_approx_equal(
        read_table(spark, table_paths[2]).filter("batch = 1").select("id_evento"),
        [(80_000,)],
    )


def test_student_table_recovers_after_restarts(spark, campaign):
    def open_table():
        return open_student_table(spark, campaign.table)

    campaign.run(
        lambda stream: students.events_to_students(stream, open_table()),
        stop_in=campaign.table,
    )
    campaign.assert_gives(open_table().read(), students.stream_student_upsert)


def test_hybrid_gold_recovers_from_failure_between_table_commits(spark, campaign):
    def open_live_gold():
        return LiveGold(spark, campaign.table, campaign.other)

    open_live_gold().apply_history(STUDENTS.read(spark, campaign.data_dir))
    campaign.run(
        lambda stream: students.events_to_live_gold(stream, open_live_gold()),
        stop_in=campaign.other,
    )
    campaign.assert_gives(open_live_gold().read(), students.hybrid_gold)


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (indicators.events_to_yearly_gold, indicators.stream_indicators),
        (indicators.events_to_hourly_progress, indicators.stream_hourly_progress),
    ],
)
def test_running_totals_are_updated_exactly_once(spark, campaign, job, report):
    def build_job(stream):
        return job(
            stream, campaign.municipalities, VersionedTable(spark, campaign.table)
        )

    campaign.run(build_job, stop_in=campaign.table)
    campaign.assert_gives(read_table(spark, campaign.table), report)


def test_alerts_recover_after_restarts_with_skewed_municipalities_split_into_blocks(
    spark, campaign, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 2)
    campaign.run(
        lambda stream: alerts.events_to_alerts(stream, campaign.table),
        stop_in=f"{campaign.table}/_totals",
    )
    campaign.assert_gives(
        read_table(spark, campaign.table), alerts.stream_status_alerts
    )


def test_mean_equal_to_cutoff_triggers_alert_despite_rounding_error(spark, tmp_path):
    scores = [743.0, 700.1, 700.3, 828.6, 742.9]
    rows = [
        (event_id, event_id, START_TIME, START_TIME, 1, 2026, 1, 1, 1, score)
        for event_id, score in enumerate(scores)
    ]
    backfill(
        create_dataframe(spark, EVENTS.schema, rows),
        lambda stream: alerts.events_to_alerts(stream, str(tmp_path)),
        1,
    )
    alerts_df = read_table(spark, str(tmp_path)).select("id_entrega", "direction")
    assert_rows_approx_equal(alerts_df, [(1, "fell"), (3, "reached"), (4, "fell")])


def test_backfilled_job_resumes_with_live_events(spark, tmp_path):
    input_path = str(tmp_path / "inbox")
    alerts_path = str(tmp_path / "alerts")
    archived_event = (1, 1, START_TIME, START_TIME, 1, 2026, 1, 1, 1, 700.0)
    live_event = (2, 2, START_TIME, START_TIME, 2, 2026, 1, 1, 1, 800.0)
    backfill(
        create_dataframe(spark, EVENTS.schema, [archived_event]),
        lambda stream: alerts.events_to_alerts(stream, alerts_path),
        1,
        input_path,
    )
    create_dataframe(spark, EVENTS.schema, [live_event]).write.mode("append").parquet(
        input_path
    )
    run_available_now(
        alerts.events_to_alerts(read_event_stream(spark, input_path), alerts_path)
    )
    assert_rows_approx_equal(
        read_table(spark, alerts_path).drop("batch"),
        [(2, 1, 2026, 2, 750.0, "reached")],
    )


def test_ingests_files_exactly_once_and_quarantines_invalid_file(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    bronze_path = str(tmp_path / "bronze")
    rejected_path = str(tmp_path / "refused")
    raw_dir.mkdir()

    def ingest_file(filename, content):
        (raw_dir / filename).write_bytes(content)
        run_available_now(
            files_to_bronze(spark, str(raw_dir), bronze_path, refused=rejected_path)
        )

    ingest_file("a.csv", build_csv_file(STUDENT_FILES, "1;2026;7;8;1;743,5;não"))
    remove_last_batch_commit(Path(checkpoint_path(bronze_path)))
    # Simulate an HTML error page saved as a CSV file.
    ingest_file("b.csv", b"<html></html>")
    assert_rows_approx_equal(
        read_table(spark, bronze_path),
        [("a.csv", 2, 1, 2026, 7, 8, 1, "743,5", "não", 0)],
    )
    assert_rows_approx_equal(
        read_table(spark, rejected_path), [("b.csv", 13, WRONG_HEADER, 1)]
    )


@pytest.mark.parametrize("to_store", [False, True], ids=["folder", "store"])
def test_writes_one_document_with_ingestion_metadata_per_gold_row_across_restarts(
    spark, tmp_path, to_store
):
    gold_path = str(tmp_path / "gold")
    checkpoint_dir = tmp_path / "checkpoint"
    collection = (
        FileDocumentStore(tmp_path) if to_store else str(tmp_path / "collection")
    )
    for municipality_ids in ([1, 1], [2]):
        create_dataframe(
            spark, "id_municipio bigint", zip(municipality_ids)
        ).write.mode("append").parquet(gold_path)
        run_available_now(
            gold_to_documents(spark, gold_path, collection, str(checkpoint_dir))
        )
        remove_last_batch_commit(checkpoint_dir)
    documents = (
        collection.documents() if to_store else spark.read.json(collection).collect()
    )
    assert sorted(document["id_municipio"] for document in documents) == [1, 1, 2]
    for document in documents:
        assert document["tipo_ingestao"] == "STREAMING"
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", document["timestamp_ingestao"]
        )


def test_streaming_from_missing_gold_table_raises_clear_error(spark, tmp_path):
    with pytest.raises(MissingTableError, match="Run the job that writes it first"):
        gold_to_documents(spark, str(tmp_path / "gold"), str(tmp_path / "collection"))
