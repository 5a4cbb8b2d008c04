"""End-to-end medallion pipeline runs.

Each layer reads the previous layer's stored output and overwrites its own table. A failure therefore stops
the downstream layers, and runs are idempotent: rerunning after an interruption neither loses nor duplicates rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cartilha.concurrency import run_concurrently
from cartilha.functions.formats import ISO_TIMESTAMP_FORMAT, format_run_timestamp
from cartilha.functions.numbers import sum_or_zero
from cartilha.operators.layout import union_tables
from cartilha.plans.ingestion.archive import unpack_raw_folder
from cartilha.plans.ingestion.bronze import bronze_path, ingest
from cartilha.plans.medallion.gold import build_official_gold, computed_gold
from cartilha.plans.medallion.silver import (
    BRONZE_TIMESTAMP,
    build_silver,
    join_municipality_scores,
)
from cartilha.plans.medallion.student_fact import (
    build_student_fact,
    literacy_with_next_target,
)
from cartilha.plans.students import LOAD
from cartilha.scratch import new_scratch_path
from cartilha.sinks.documents import read_documents, replace_documents
from cartilha.sinks.parquet import StoredTable, replace_partition, overwrite_table
from cartilha.sources.inventory import table_size_bytes, list_files
from cartilha.sources.raw import (
    CSV_SOURCES,
    MUNICIPAL_TARGET_FILES,
    MUNICIPALITY_FILES,
    STUDENT_FILES,
    RawSource,
)
from cartilha.sources.tables import MUNICIPAL_TARGETS, MUNICIPALITIES, STUDENTS
from cartilha.storage import Location, join_path

log = logging.getLogger(__name__)

# Table paths relative to the lake root.
BRONZE = "bronze"
BRONZE_MUNICIPALITIES = f"{BRONZE}/{MUNICIPALITIES.lake_name}"
BRONZE_STUDENTS = f"{BRONZE}/{STUDENTS.lake_name}"
SILVER = "silver/dados_integrados"
STUDENT_FACT = "silver/fato_alunos"
GOLD = "gold/indicador_alfabetizacao"
LITERACY_GOLD = "gold/alfabetizacao_e_metas"
SERVING = "serving/municipios"

_SERVING_SOURCES = (STUDENT_FILES, MUNICIPALITY_FILES)
_INDICATOR_SOURCES = (*CSV_SOURCES, MUNICIPAL_TARGET_FILES)


@dataclass(frozen=True)
class MedallionRunResult:
    """Summary of the tables written under ``root``: one row per table, with its counts and size."""

    root: str
    tables: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per stored file, with its size."""
        return list_files(self.tables.sparkSession, self.root).select(
            "caminho", "size_bytes"
        )


@dataclass(frozen=True)
class RawRunResult:
    """Result of a run from raw files: the per-file ingestion report and the final output, read back from storage."""

    raw_files: DataFrame
    result: DataFrame


def run_medallion(
    students: DataFrame,
    municipalities: DataFrame,
    root: str,
    as_of: datetime | None = None,
) -> MedallionRunResult:
    """Write the bronze, silver and computed gold tables, in that order, to ``<root>/<layer>/<table>``."""
    spark = students.sparkSession
    inputs = {BRONZE_MUNICIPALITIES: municipalities, BRONZE_STUDENTS: students}

    def write_bronze(table: str) -> StoredTable:
        timestamped = inputs[table].withColumn(
            BRONZE_TIMESTAMP, format_run_timestamp(ISO_TIMESTAMP_FORMAT, as_of)
        )
        return overwrite_table(timestamped, join_path(root, table))

    tables = dict(zip(inputs, run_concurrently(spark, write_bronze, list(inputs))))
    silver = join_municipality_scores(
        tables[BRONZE_STUDENTS].rows, tables[BRONZE_MUNICIPALITIES].rows
    )
    tables[SILVER] = overwrite_table(silver, join_path(root, SILVER))
    tables[GOLD] = overwrite_table(
        computed_gold(tables[SILVER].rows), join_path(root, GOLD)
    )
    return MedallionRunResult(
        root, union_tables(_compute_table_stats(*item) for item in tables.items())
    )


def run_raw_to_serving(
    spark: SparkSession, raw: str, root: str, own_headers: bool = False
) -> RawRunResult:
    """Build the official gold table and its serving documents from raw student and municipality files.

    An empty source folder is treated as an empty table; a missing source fails the run.
    With ``own_headers``, files may have extra columns, and columns may appear in any order.
    """
    bronze = join_path(root, BRONZE)
    serving = join_path(root, SERVING)
    ingest_report = _ingest_typed(spark, raw, bronze, _SERVING_SOURCES, own_headers)
    silver = build_silver(spark, bronze, join_path(root, SILVER))
    gold = build_official_gold(spark, silver.path, join_path(root, GOLD))
    log.info(
        "Serving %d documents from %s", replace_documents(gold.rows, serving), serving
    )
    return RawRunResult(ingest_report, read_documents(spark, serving, gold.rows.schema))


def run_raw_to_indicators(
    spark: SparkSession, raw: str, root: str, own_headers: bool = False
) -> RawRunResult:
    """Build bronze, the student fact table and literacy rates from raw student, municipality, state and target files.

    Sources and ``own_headers`` are handled as in ``run_raw_to_serving``. Any report can read the resulting bronze.
    """
    bronze = join_path(root, BRONZE)
    ingest_report = _ingest_typed(spark, raw, bronze, _INDICATOR_SOURCES, own_headers)
    fact = build_student_fact(spark, bronze, join_path(root, STUDENT_FACT))
    gold = literacy_with_next_target(fact.rows, MUNICIPAL_TARGETS.read(spark, bronze))
    return RawRunResult(
        ingest_report, overwrite_table(gold, join_path(root, LITERACY_GOLD)).rows
    )


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze, silver and gold under one lake root, and report each table's row count, student count and size."""
    students = STUDENTS.read(spark, data_dir)
    municipalities = MUNICIPALITIES.read(spark, data_dir)
    return run_medallion(
        students, municipalities, new_scratch_path(spark, "lake")
    ).tables


def raw_to_serving_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline, from raw CSV files to serving documents, and return those documents."""
    raw = unpack_raw_folder(spark, data_dir, _SERVING_SOURCES)
    return run_raw_to_serving(spark, raw, new_scratch_path(spark, "lake")).result


def raw_to_indicators_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw files and return the literacy rate and next target per municipality and year."""
    raw = unpack_raw_folder(spark, data_dir, _INDICATOR_SOURCES)
    return run_raw_to_indicators(spark, raw, new_scratch_path(spark, "lake")).result


def _ingest_typed(
    spark: SparkSession,
    raw: str,
    bronze: str,
    sources: Sequence[RawSource],
    own_headers: bool,
) -> DataFrame:
    configured_sources = [
        source.requiring() if own_headers else source for source in sources
    ]
    report = ingest(spark, raw, bronze, configured_sources, lossless=False)
    for source in sources:
        table_path = bronze_path(bronze, source)
        if (
            Location(spark, join_path(raw, source.name)).exists()
            and not Location(spark, table_path).exists()
        ):
            columns = [
                lit(None).cast(dtype).alias(name)
                for name, dtype in source.types.items()
            ]
            replace_partition(spark.range(0).select(*columns), table_path, LOAD, 1)
    return report


def _compute_table_stats(relative_path: str, table: StoredTable) -> DataFrame:
    layer, table_name = relative_path.split("/")
    assessed = (
        lit(None).cast("long")
        if layer == "bronze"
        else sum_or_zero("qtd_alunos_avaliados")
    )
    return table.rows.agg(
        count("*").alias("row_count"), assessed.alias("assessed")
    ).select(
        lit(layer).alias("layer"),
        lit(table_name).alias("table_name"),
        "row_count",
        "assessed",
        (table_size_bytes(table.rows.sparkSession, table.path) / 1024).alias("size_kb"),
    )
