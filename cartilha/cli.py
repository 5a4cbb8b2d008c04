"""Command-line interface with one subcommand per job. Every location is a path or a Hadoop-compatible URI.

The exit status is 0 on success, 1 when the data fails a quality gate, and 2 when an input is missing
or an output location contains unrelated data. Commands that show the first rows of a result write the full
result as Parquet when given ``--output``.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.streaming import DataStreamWriter

from cartilha.operators.checks import Check, expect_condition
from cartilha.plans.dashboard.page import flatten_panels, load_dashboard
from cartilha.plans.dashboard.panels import preview
from cartilha.plans.dashboard.selectors import Selection
from cartilha.plans.history.live_gold import LiveGold
from cartilha.plans.history.raw_loads import refresh_from_raw
from cartilha.plans.history.student_table import open_student_table
from cartilha.plans.ingestion.bronze import ingest
from cartilha.plans.ingestion.lake import inventory
from cartilha.plans.ingestion.ledger import LOADED
from cartilha.plans.medallion.gold import GOLD_VARIANTS
from cartilha.plans.medallion.runs import (
    run_medallion,
    run_raw_to_indicators,
    run_raw_to_serving,
)
from cartilha.plans.medallion.silver import build_silver, read_bronze
from cartilha.plans.quality.gate import check_gold, gold_checks
from cartilha.plans.quality.publish import publish_editions
from cartilha.plans.serving.documents import export_gold, upsert_editions
from cartilha.reports import get_all_reports
from cartilha.session import build_session
from cartilha.sinks.compaction import TARGET_FILE_BYTES, compact_table
from cartilha.sinks.documents import DocumentStore
from cartilha.sinks.mongodb import MongoCollection
from cartilha.sinks.parquet import overwrite_table
from cartilha.sinks.versioned import VersionedTable
from cartilha.sources.parquet import read_table
from cartilha.sources.raw import RAW_SOURCES
from cartilha.sources.tables import MUNICIPALITIES, STUDENTS
from cartilha.streaming.alerts import events_to_alerts
from cartilha.streaming.documents import gold_to_documents
from cartilha.streaming.events import events_to_silver
from cartilha.streaming.indicators import (
    events_to_hourly_progress,
    events_to_yearly_gold,
)
from cartilha.streaming.raw_files import files_to_bronze, report_ignored_files
from cartilha.streaming.replay import (
    run_available_now,
    read_event_stream,
    build_small_state_session,
)
from cartilha.streaming.students import events_to_live_gold, events_to_students

log = logging.getLogger("cartilha")

GATE_FAILED, BAD_LOCATION = 1, 2
MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, report in sorted(get_all_reports().items()):
            print(f"{name:30}{report.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(build_session(), args) or 0
    except (FileNotFoundError, FileExistsError) as error:
        log.error("%s", error)
        return BAD_LOCATION


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cartilha", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("reports", help="List the reports.").set_defaults(run=None)

    def add_command(name: str, handler: Command, *locations: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(location)
        return subparser

    def add_stream_command(
        name: str, handler: Command, *locations: str
    ) -> ArgumentParser:
        subparser = add_command(name, handler, *locations)
        subparser.add_argument(
            "--follow",
            action="store_true",
            help="keep running instead of stopping when caught up",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        return subparser

    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "name", choices=sorted(get_all_reports()), metavar="name"
    )
    report_parser.add_argument("data_dir")

    ingest_parser = add_command("ingest", _ingest, "raw", "bronze")
    ingest_parser.add_argument(
        "--require",
        nargs="+",
        action="append",
        default=[],
        metavar=("SOURCE", "COLUMN"),
        help="take this source's files under any header that has these columns",
    )
    raw_parsers = [
        ingest_parser,
        add_command("raw-to-serving", _run_raw_to_serving, "raw", "root"),
        add_command("raw-to-indicators", _run_raw_to_indicators, "raw", "root"),
    ]
    load_parser = add_command("load", _run_incremental_load, "raw", "root")
    add_command("silver", _build_silver, "bronze", "silver")
    gold_parser = add_command("gold", _build_gold, "source", "gold")
    medallion_parser = add_command("medallion", _run_medallion, "source", "root")
    add_command("refresh", _refresh, "bronze", "students", "gold")
    gate_parsers = [
        add_command("check", _run_quality_gate, "gold"),
        add_command("publish", _publish, "gold", "served"),
    ]
    export_parser = add_command("export", _export, "gold", "collection")
    add_command("upsert", _upsert, "gold", "collection")
    inventory_parser = add_command("inventory", _list_lake_files, "root")
    add_command("preview", _preview, "table")
    add_command("superseded", _list_superseded_folders, "table")
    compact_parser = add_command("compact", _compact, "table")
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the wanted file size; default: 128 MiB",
    )

    dashboard_parser = add_command("dashboard", _show_dashboard)
    dashboard_parser.add_argument(
        "gold", nargs="+", help="gold locations; the first usable one is read"
    )
    dashboard_parser.add_argument("--year", type=int, help="default: the latest")
    dashboard_parser.add_argument(
        "--states",
        nargs="*",
        help="default: all that are not null; no values: no filter",
    )
    dashboard_parser.add_argument(
        "--statuses",
        nargs="*",
        help="default: all that are not null; no values: no filter",
    )

    documents_parser = add_stream_command(
        "stream-documents", _stream_documents, "gold", "collection"
    )
    documents_parser.add_argument("--checkpoint", help="required with --mongo")
    add_stream_command("stream-files", _stream_files, "folder", "table").add_argument(
        "--refused", help="table of refused files"
    )
    add_stream_command(
        "stream-silver",
        _stream_silver,
        "inbox",
        "bronze",
        "deliveries",
        "silver",
        "rejected",
    )
    add_stream_command(
        "stream-students", _stream_students, "inbox", "students"
    ).add_argument("--gold", help="keep this gold too")
    add_stream_command("stream-gold", _stream_gold, "inbox", "bronze", "gold")
    add_stream_command(
        "stream-hours", _stream_hourly_metrics, "inbox", "bronze", "hours"
    )
    add_stream_command("stream-alerts", _stream_alerts, "inbox", "alerts")

    for subparser in raw_parsers:
        subparser.add_argument(
            "--own-headers",
            action="store_true",
            help="accept further columns, in any order",
        )
    for subparser in (
        report_parser,
        *raw_parsers,
        load_parser,
        medallion_parser,
        inventory_parser,
        compact_parser,
        dashboard_parser,
    ):
        subparser.add_argument(
            "--output",
            help="store the whole result as Parquet here instead of showing it",
        )
    for subparser in (gold_parser, *gate_parsers):
        subparser.add_argument("--variant", choices=GOLD_VARIANTS, default="computed")
    for subparser in gate_parsers:
        subparser.add_argument(
            "--also",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "SQL_CONDITION"),
        )
    for subparser in (export_parser, documents_parser):
        subparser.add_argument(
            "--mongo",
            nargs=2,
            metavar=("URI", "DATABASE"),
            help="serve to MongoDB, not a folder",
        )
    return parser


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Run a report over a data folder."""
    _write_or_show(get_all_reports()[args.name](spark, args.data_dir), args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a raw folder into bronze tables."""
    sources = {
        source.name: source.requiring() if args.own_headers else source
        for source in RAW_SOURCES
    }
    for name, *columns in args.require:
        if name not in sources:
            raise FileNotFoundError(
                f"There is no source {name}; the sources are {', '.join(sources)}."
            )
        sources[name] = sources[name].requiring(columns or None)
    _output_file_report(
        ingest(spark, args.raw, args.bronze, list(sources.values())), args
    )


def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Build silver from a bronze folder."""
    build_silver(spark, args.bronze, args.silver)


def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Build gold: the official variant from silver, the others from a bronze folder."""
    GOLD_VARIANTS[args.variant].build(spark, args.source, args.gold)


def _run_medallion(spark: SparkSession, args: Namespace) -> None:
    """Write bronze, silver and gold under a lake root, from a folder of student and municipality tables."""
    result = run_medallion(*read_bronze(spark, args.source), args.root)
    _show(result.tables)
    _write_or_show(result.files, args)


def _run_raw_to_serving(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from a raw folder through bronze, silver and official gold to serving documents."""
    _output_file_report(
        run_raw_to_serving(spark, args.raw, args.root, args.own_headers).raw_files, args
    )


def _run_raw_to_indicators(spark: SparkSession, args: Namespace) -> None:
    """Build bronze, the student fact table and per-child literacy indicators with targets from a raw folder."""
    _output_file_report(
        run_raw_to_indicators(spark, args.raw, args.root, args.own_headers).raw_files,
        args,
    )


def _run_incremental_load(spark: SparkSession, args: Namespace) -> None:
    """Append a raw folder's new student files to bronze as a numbered load, and refresh gold."""
    _output_file_report(refresh_from_raw(spark, args.raw, args.root).raw_files, args)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Apply new bronze loads to the student table and to the yearly gold table derived from it."""
    LiveGold(spark, args.students, args.gold).apply_loads(
        STUDENTS.read(spark, args.bronze)
    )


def _run_quality_gate(spark: SparkSession, args: Namespace) -> int:
    """Run the quality gate on a stored gold table."""
    results = check_gold(spark, args.gold, _build_checks(args)).collect()
    for result in results:
        print(
            f"{'passed' if result.passed else 'FAILED'}  {result.check_name}: {result.violations} violations"
        )
    print(
        f"{'Approved' if results[0].approved else 'Refused'}, score {results[0].score:.0f}%"
    )
    return 0 if results[0].approved else GATE_FAILED


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Publish the latest gold edition that passes the quality gate."""
    gate_results = publish_editions(
        read_table(spark, args.gold), args.served, _build_checks(args)
    )
    return GATE_FAILED if gate_results and not gate_results[-1].approved else 0


def _export(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a collection with one document per gold row."""
    export_gold(spark, args.gold, _resolve_collection(args))


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert yearly gold into a folder that holds each municipality's latest document."""
    upsert_editions(read_table(spark, args.gold), args.collection)


def _list_lake_files(spark: SparkSession, args: Namespace) -> None:
    """List the files under a lake root, largest first."""
    _write_or_show(inventory(spark, args.root).orderBy(desc("size_bytes")), args)


def _list_superseded_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders of a versioned table that no recent version references. Nothing is deleted."""
    for path in VersionedTable(spark, args.table).superseded():
        print(path)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in every partition of a table except the latest."""
    _write_or_show(
        compact_table(spark, args.table, args.file_bytes).orderBy(desc("folder")), args
    )


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a stored table."""
    _show(preview(read_table(spark, args.table)))


def _show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the dashboard's filter options and all of its panels."""
    panels = load_dashboard(
        spark, args.gold, Selection(args.year, args.states, args.statuses)
    )
    if args.output:
        overwrite_table(flatten_panels(spark, panels), args.output)
        return
    if not panels:
        print("There is nothing to show yet. Build gold first.")
    for name, panel in panels.items():
        print(name)
        panel.show(panel.count(), truncate=False)


def _stream_documents(spark: SparkSession, args: Namespace) -> None:
    """Stream gold rows into a collection."""
    _run_stream(
        gold_to_documents(
            spark,
            args.gold,
            _resolve_collection(args),
            args.checkpoint,
            args.files_per_batch,
        ),
        args,
    )


def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Append raw student files to a bronze table as they arrive, after reporting any that the stream ignores."""
    ignored_files = report_ignored_files(spark, args.folder, args.refused)
    if count := ignored_files.count():
        log.warning(
            "The stream passes over %d empty or hidden files; --refused stores the whole list",
            count,
        )
        _show(ignored_files)
    writer = files_to_bronze(
        spark,
        args.folder,
        args.table,
        refused=args.refused,
        files_per_batch=args.files_per_batch,
    )
    _run_stream(writer, args)


def _stream_silver(spark: SparkSession, args: Namespace) -> None:
    """Store every delivery, and route deduplicated events to silver or to the rejected table."""
    tables = (args.deliveries, args.silver, args.rejected)
    _run_stream(
        events_to_silver(
            _read_event_stream(spark, args), _read_municipalities(spark, args), *tables
        ),
        args,
    )


def _stream_students(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each student's current result."""
    if args.gold:
        _run_stream(
            events_to_live_gold(
                _read_event_stream(spark, args),
                LiveGold(spark, args.students, args.gold),
            ),
            args,
        )
    else:
        _run_stream(
            events_to_students(
                _read_event_stream(spark, args),
                open_student_table(spark, args.students),
            ),
            args,
        )


def _stream_gold(spark: SparkSession, args: Namespace) -> None:
    """Maintain yearly gold aggregates over all deliveries."""
    events = _read_event_stream(build_small_state_session(spark), args)
    _run_stream(
        events_to_yearly_gold(
            events, _read_municipalities(spark, args), VersionedTable(spark, args.gold)
        ),
        args,
    )


def _stream_hourly_metrics(spark: SparkSession, args: Namespace) -> None:
    """Maintain campaign metrics per state and hour."""
    hourly_table = VersionedTable(spark, args.hours)
    _run_stream(
        events_to_hourly_progress(
            _read_event_stream(spark, args),
            _read_municipalities(spark, args),
            hourly_table,
        ),
        args,
    )


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert whenever a municipality's running mean crosses the threshold."""
    _run_stream(events_to_alerts(_read_event_stream(spark, args), args.alerts), args)


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_event_stream(spark, args.inbox, args.files_per_batch)


def _read_municipalities(spark: SparkSession, args: Namespace) -> DataFrame:
    return MUNICIPALITIES.read(spark, args.bronze)


def _build_checks(args: Namespace) -> list[Check]:
    variant = GOLD_VARIANTS[args.variant]
    return [
        *gold_checks(variant.rule, variant.key),
        *(expect_condition(name, expr(sql)) for name, sql in args.also),
    ]


def _resolve_collection(args: Namespace) -> str | DocumentStore:
    return (
        MongoCollection(*args.mongo, args.collection) if args.mongo else args.collection
    )


def _run_stream(writer: DataStreamWriter, args: Namespace) -> None:
    if args.follow:
        writer.start().awaitTermination()
    else:
        run_available_now(writer)


def _output_file_report(report: DataFrame, args: Namespace) -> None:
    _show(
        report.groupBy("fonte", "status").agg(
            F.count("caminho").alias("files"), F.sum("row_count").alias("rows")
        )
    )
    _write_or_show(
        report if args.output else report.filter(col("status") != LOADED), args
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        overwrite_table(df, args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=80)
