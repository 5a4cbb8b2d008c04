"""Ingest a raw folder into bronze Parquet tables.

A source is the folder ``<raw>/<source>`` or the single file ``<raw>/<source>.<format>``. Its table is partitioned by
load, and each row records its source file, line number and load timestamp. Files are validated independently: an
invalid file adds no rows and does not fail the run. Each file's status is stored alongside the tables (see ``ledger``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from cartilha.concurrency import run_concurrently
from cartilha.functions import named
from cartilha.operators.joins import lookup
from cartilha.operators.layout import union_tables
from cartilha.plans.ingestion.archive import unpack_raw_folder
from cartilha.plans.ingestion.ledger import (
    FILE_VERSION_KEY,
    LOADED,
    SKIPPED,
    FileLedger,
    load_metadata_columns,
)
from cartilha.plans.students import LOAD
from cartilha.scratch import materialize, new_scratch_path
from cartilha.sinks.parquet import replace_partition, overwrite_table
from cartilha.sources.delimited import read_delimited
from cartilha.sources.inventory import table_size_bytes
from cartilha.sources.raw import (
    METADATA_COLUMNS,
    CSV_SOURCES,
    RAW_SOURCES,
    RawFiles,
    RawSource,
    column_name,
    find_files,
    heading_of,
)
from cartilha.sources.workbooks import read_workbooks
from cartilha.storage import Location, join_path

_READERS = {"csv": read_delimited, "xlsx": read_workbooks}


def ingest(
    spark: SparkSession,
    raw: str,
    bronze: str,
    sources: Sequence[RawSource] = RAW_SOURCES,
    lossless: bool = True,
) -> DataFrame:
    """Overwrite each source's bronze table with the records of its valid files, and return a per-file report.

    Columns are cast to their declared types. If a value cannot be cast, its column stays a string when ``lossless``
    is set; otherwise the value becomes null. For files with extra columns, pass ``source.requiring(...)``. Unchanged
    files keep their load number and timestamp, and the rest form a new load. A source with no files keeps its
    existing table.
    """
    files_by_source = find_files(spark, raw, sources)

    def ingest_source(source: RawSource) -> DataFrame:
        if not files_by_source[source.name].count:
            return _skipped_source_report(spark, source)
        ledger = FileLedger(spark, bronze, source)
        table = bronze_path(bronze, source)
        parsed = _READERS[source.file_format](
            files_by_source[source.name], source, lossless
        )
        load_number = ledger.last_load() + 1
        metadata = load_metadata_columns(load_number)
        files = parsed.files.withColumns(metadata)
        records = parsed.records.withColumns(metadata)
        if load_number > 1:
            previous = ledger.entries().select(*FILE_VERSION_KEY, *metadata)
            coalesced = {
                name: coalesce(name, value) for name, value in metadata.items()
            }
            files = materialize(
                parsed.files.join(previous, FILE_VERSION_KEY, "left").withColumns(
                    coalesced
                ),
                "files",
            )
            records = lookup(
                parsed.records, files.select("caminho", *metadata), "caminho"
            )
        _overwrite_loads(records, table, load_number)
        _overwrite_loads(files, ledger.path, load_number)
        return ledger.report()

    return union_tables(run_concurrently(spark, ingest_source, sources))


def load_new_files(
    spark: SparkSession, raw: str, bronze: str, source: RawSource
) -> int | None:
    """Incrementally ingest the source's new files and return the new load number, or None if there are none.

    Previous loads are never rewritten. A rejected file is retried once it has changed. The ledger is written last,
    so an interrupted load is redone on the next run.
    """
    ledger = FileLedger(spark, bronze, source)
    table = bronze_path(bronze, source)
    entries = ledger.entries()
    listing = find_files(spark, raw, [source])[source.name].listing.join(
        entries, FILE_VERSION_KEY, "left_anti"
    )
    listing = listing.join(entries.filter(isnull("problem")), "caminho", "left_anti")
    new_files = RawFiles.measured(raw, materialize(listing, "listing"))
    if not new_files.count:
        return None
    load_number = ledger.last_load() + 1
    if load_number > 1:
        # Keep the schema consistent across loads: a column previously stored as a string must stay a string.
        existing_types = dict(spark.read.parquet(table).dtypes)
        schema = {
            name: existing_types.get(column_name(name), dtype)
            for name, dtype in source.schema.items()
        }
        source = replace(source, schema=schema)
    parsed = _READERS[source.file_format](new_files, source)
    metadata = load_metadata_columns(load_number)
    replace_partition(parsed.records.withColumns(metadata), table, LOAD, load_number)
    replace_partition(
        parsed.files.withColumns(metadata), ledger.path, LOAD, load_number
    )
    return load_number


def compute_column_coverage(records: DataFrame, report: DataFrame) -> DataFrame:
    """Return the row count and non-null count for each loaded file in ``report`` and each bronze data column.

    A file that was not loaded gets a single row with a null ``column_name``.
    """
    data_columns = [name for name in records.columns if name not in METADATA_COLUMNS]
    non_null_counts = array(*[count(named(name)) for name in data_columns])
    file_counts = records.groupBy("caminho").agg(
        count("*").alias("row_count"), non_null_counts.alias("counts")
    )
    headers = when(col("status") == LOADED, lit(list(map(heading_of, data_columns))))
    return (
        report.select("caminho", "status")
        .join(file_counts, "caminho", "left")
        .select("*", posexplode_outer(headers).alias("index", "column_name"))
        .select(
            "caminho",
            "column_name",
            "status",
            "row_count",
            get("counts", "index").alias("filled"),
        )
        .fillna(0)
    )


def bronze_path(bronze: str, source: RawSource) -> str:
    """Return the path of a source's table in a bronze folder."""
    return join_path(bronze, f"{source.name.lower()}.parquet")


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all five raw sources into bronze, reporting files as loaded or failed and empty sources as skipped."""
    report = ingest(
        spark,
        unpack_raw_folder(spark, data_dir, RAW_SOURCES),
        new_scratch_path(spark, "bronze"),
    )
    return report.select("fonte", "caminho", "status", "row_count")


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of each CSV source's valid files with the size of its bronze Parquet table."""
    bronze = new_scratch_path(spark, "bronze")
    report = ingest(
        spark, unpack_raw_folder(spark, data_dir, CSV_SOURCES), bronze, CSV_SOURCES
    )
    bronze_bytes = lit(None).cast("long")
    for source in CSV_SOURCES:
        if Location(spark, path := bronze_path(bronze, source)).exists():
            bronze_bytes = when(
                col("fonte") == source.name, table_size_bytes(spark, path)
            ).otherwise(bronze_bytes)
    return (
        report.filter(col("status") == LOADED)
        .groupBy("fonte")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("raw_bytes"),
            F.sum("row_count").alias("row_count"),
        )
        .withColumn("bronze_bytes", bronze_bytes)
        .withColumn("saving_pct", 100 * (1 - col("bronze_bytes") / col("raw_bytes")))
    )


def _overwrite_loads(df: DataFrame, table: str, last_load: int) -> None:
    """Overwrite the whole table with ``df``. An empty DataFrame still writes a file, to preserve the schema."""
    is_first_load = last_load == 1 and not Location(df.sparkSession, table).exists()
    if is_first_load or not overwrite_table(df, table, [LOAD]).row_count:
        replace_partition(df, table, LOAD, last_load)


def _skipped_source_report(spark: SparkSession, source: RawSource) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        lit(source.name).alias("fonte"),
        lit(None).cast("string").alias("caminho"),
        lit(SKIPPED).alias("status"),
        lit(0).cast("long").alias("row_count"),
        lit(None).cast("long").alias("size_bytes"),
        lit("no files").alias("problem"),
    )
