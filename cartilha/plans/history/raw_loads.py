"""Incremental gold refresh from raw student files, with one numbered load per run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, trunc, unix_date

from cartilha.plans.history.live_gold import LiveGold
from cartilha.plans.ingestion.bronze import load_new_files
from cartilha.plans.ingestion.ledger import FileLedger
from cartilha.plans.medallion.runs import BRONZE, RawRunResult
from cartilha.plans.students import LOAD, LOAD_TIMESTAMP
from cartilha.scratch import new_scratch_path, scratch_scope
from cartilha.sinks.parquet import replace_partition
from cartilha.sources.landing import unpack_by_source
from cartilha.sources.raw import STUDENT_FILES
from cartilha.sources.tables import RAW_ARCHIVE, STUDENTS
from cartilha.storage import Location, join_path

log = logging.getLogger(__name__)

# Paths of the two incrementally updated tables, relative to the lake root.
CURRENT_STUDENTS = "silver/alunos_atuais"
CURRENT_GOLD = "gold/indicador_atual"

_HISTORY_COLUMN_TYPES = {
    LOAD: "int",
    LOAD_TIMESTAMP: "string",
    "id_municipio": "bigint",
    "ano": "int",
    "qtd_alunos_avaliados": "bigint",
    "mean_score": "double",
    "status_alfabetizacao": "string",
}


def refresh_from_raw(spark: SparkSession, raw_dir: str, lake_root: str) -> RawRunResult:
    """Ingest new student files from ``raw_dir`` into bronze as one load, and apply all pending loads to gold.

    A run with no new files is a no-op, except that it completes any work left by an interrupted run. The result
    contains the current gold table, including the unrounded ``mean_score``.
    """
    bronze_dir = join_path(lake_root, BRONZE)
    ledger = FileLedger(spark, bronze_dir, STUDENT_FILES)
    live_gold = LiveGold(
        spark,
        join_path(lake_root, CURRENT_STUDENTS),
        join_path(lake_root, CURRENT_GOLD),
    )
    with scratch_scope(spark):
        if load_id := load_new_files(spark, raw_dir, bronze_dir, STUDENT_FILES):
            log.info("Stored load %d", load_id)
        last_load = ledger.last_load()
        students = (
            STUDENTS.read(spark, bronze_dir)
            if last_load
            else spark.createDataFrame([], STUDENTS.schema)
        )
        live_gold.apply_loads(students.filter(col(LOAD) <= last_load))
    return RawRunResult(ledger.report(), live_gold.read(with_mean=True))


def raw_loads_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived student files in weekly loads, and return a snapshot of gold after each load."""
    weekly_dir, raw_dir, lake_root, history_path = (
        new_scratch_path(spark, name) for name in ("weeks", "raw", "lake", "history")
    )
    archive = RAW_ARCHIVE.read(spark, data_dir).filter(
        col("fonte") == STUDENT_FILES.name
    )
    week_start_col = unix_date(trunc(to_date("ts_chegada"), "week"))
    archive.withColumn("week", week_start_col).write.partitionBy("week").parquet(
        weekly_dir
    )
    week_starts = sorted(
        int(name.partition("=")[2])
        for name in Location(spark, weekly_dir).names()
        if "=" in name
    )
    Location(spark, history_path).make_folder()
    for load_id, week_start in enumerate(week_starts, 1):
        unpack_by_source(
            spark.read.schema(archive.schema).parquet(
                join_path(weekly_dir, f"week={week_start}")
            ),
            raw_dir,
        )
        run = refresh_from_raw(spark, raw_dir, lake_root)
        load_timestamp = (
            run.raw_files.filter(col(LOAD) == load_id)
            .select(F.max(LOAD_TIMESTAMP))
            .scalar()
        )
        replace_partition(
            run.result.withColumn(LOAD_TIMESTAMP, load_timestamp),
            history_path,
            LOAD,
            load_id,
        )
    return (
        spark.read.schema(", ".join(map(" ".join, _HISTORY_COLUMN_TYPES.items())))
        .parquet(history_path)
        .select(*_HISTORY_COLUMN_TYPES)
    )
