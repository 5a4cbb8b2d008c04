"""Definitions of the five raw file sources, file discovery, and the result type shared by their readers."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartilha.functions.numbers import sum_or_zero
from cartilha.functions.text import MISSING_MARKERS
from cartilha.sources.files import get_task_filesystem
from cartilha.sources.inventory import list_files

# File rejection reasons.
EMPTY = "empty"
UNREADABLE = "unreadable"
WRONG_HEADER = "wrong header"
MISSING_COLUMNS = "required columns are missing"
INVALID_COLUMN_NAMES = "a column name is empty or repeated"
TOO_MANY_FIELDS = "more fields than the header"

FILE_SCHEMA = "path string, caminho string, size_bytes long, modified_ns long"

# Metadata columns that the bronze layer adds to the source columns.
METADATA_COLUMNS = ("caminho", "linha", "nu_carga", "bronze_ts")

# A file's read cost is its size plus a fixed open cost. Tasks are sized between the two bounds to use available cores.
_OPEN_COST_BYTES = 64 << 10
_LEAST_TASK_BYTES = 2 << 20
_MOST_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class RawSource:
    """A raw file source: its format (``csv`` or ``xlsx``) and its schema, mapping header names to declared types."""

    name: str
    file_format: str
    schema: dict[str, str]
    required: Collection[str] | None = None

    @property
    def header(self) -> list[str]:
        """The column names as they appear in the file header."""
        return list(self.schema)

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column, keyed by normalized column name."""
        return {column_name(name): data_type for name, data_type in self.schema.items()}

    def requiring(self, columns: Collection[str] | None = None) -> RawSource:
        """Return a copy that accepts any header containing ``columns`` (default: all), ignoring order and case."""
        return replace(self, required=self.header if columns is None else list(columns))

    def header_problem(self, header: Sequence[str]) -> str | None:
        """Validate a file header and return the rejection reason, or None if it is valid."""
        if self.required is None:
            return None if list(header) == self.header else WRONG_HEADER
        names = set(map(column_name, header))
        if not names.issuperset(map(column_name, self.required)):
            return MISSING_COLUMNS
        return INVALID_COLUMN_NAMES if "" in names or len(names) < len(header) else None


@dataclass(frozen=True)
class RawFiles:
    """A ``listing`` of files under ``root``, with the ``FILE_SCHEMA`` columns, plus the file count and total size."""

    root: str
    listing: DataFrame
    count: int
    size_bytes: int

    @classmethod
    def measured(cls, root: str, listing_df: DataFrame) -> RawFiles:
        """Create an instance from a listing, computing its file count and total size."""
        return cls(
            root,
            listing_df,
            *listing_df.agg(F.count("*"), sum_or_zero("size_bytes")).first(),
        )

    def read(
        self,
        splits_df: DataFrame,
        reader: Callable[[dict, pa.NativeFile], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Distribute the file splits across tasks, calling ``reader`` with each split's row and its open file.

        The reader yields batches as dicts of columns; any ``schema`` column it omits is filled with nulls.
        """
        spark = splits_df.sparkSession
        filesystem, base_path = get_task_filesystem(spark, self.root)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (row for batch in batches for row in batch.to_pylist()):
                with filesystem.open_input_file(f"{base_path}/{split['path']}") as file:
                    for columns in reader(split, file):
                        nulls = pa.nulls(len(columns["caminho"]))
                        yield pa.record_batch(
                            [columns.get(name, nulls) for name in arrow_schema.names],
                            schema=arrow_schema,
                        )

        cost_bytes = self.size_bytes + self.count * _OPEN_COST_BYTES
        usable_cores = min(
            spark.sparkContext.defaultParallelism, cost_bytes // _LEAST_TASK_BYTES
        )
        num_partitions = max(1, usable_cores, math.ceil(cost_bytes / _MOST_TASK_BYTES))
        return splits_df.repartition(num_partitions).mapInArrow(read_splits, schema)


@dataclass(frozen=True)
class RawReadResult:
    """The result of reading a source's files.

    ``records`` has ``caminho`` and ``linha`` (the source file and its line or sheet row number) plus the data columns,
    from valid files only. ``files`` has every file's ``caminho``, ``size_bytes``, ``modified_ns``, ``problem`` (null if
    valid) and ``row_count``. ``kinds`` holds value counts by type for ``inference``, if requested.
    """

    records: DataFrame
    files: DataFrame
    kinds: DataFrame | None

    @classmethod
    def of(
        cls,
        records_df: DataFrame,
        file_status_df: DataFrame,
        type_counts_df: DataFrame | None = None,
    ) -> RawReadResult:
        """Build a result from a reader's records and its per-file validation status."""
        row_count = (
            when(isnull("problem"), col("row_count")).otherwise(0).alias("row_count")
        )
        return cls(
            records_df,
            file_status_df.select(
                "caminho", "size_bytes", "modified_ns", "problem", row_count
            ),
            type_counts_df,
        )


def find_files(
    spark: SparkSession, raw_dir: str, sources: Sequence[RawSource]
) -> dict[str, RawFiles]:
    """Map each source name to its files: those under ``<raw_dir>/<source>``, plus ``<raw_dir>/<source>.<format>``."""
    entries = [
        name
        for source in sources
        for name in (source.name, f"{source.name}.{source.file_format}")
    ]
    listing_df = list_files(spark, raw_dir, only=entries).withColumns(
        {
            "fonte": regexp_extract("path", r"\A[^/.]*", 0),
            "caminho": regexp_replace("caminho", r"\A[^/]*/", ""),
        }
    )
    totals = {
        name: stats
        for name, *stats in listing_df.groupBy("fonte")
        .agg(F.count("*"), F.sum("size_bytes"))
        .collect()
    }
    return {
        name: RawFiles(
            raw_dir,
            listing_df.where(col("fonte") == name).drop("fonte"),
            *totals.get(name, (0, 0)),
        )
        for name in (source.name for source in sources)
    }


def column_name(heading: str) -> str:
    """Normalize a header name to lower case, prefixing an underscore if it could collide with a metadata column."""
    name = heading.upper().lower()
    return f"_{name}" if name.lstrip("_") in METADATA_COLUMNS else name


def heading_of(name: str) -> str:
    """Convert a name normalized by ``column_name`` back to an upper-case header name."""
    return (name[1:] if name.lstrip("_") in METADATA_COLUMNS else name).upper()


def resolve_table_columns(source: RawSource, valid_files_df: DataFrame) -> list[str]:
    """Return the declared columns or, if headers may vary, the union of the required columns and all files' columns."""
    if source.required is None:
        return list(source.types)
    all_columns = {
        name
        for (name,) in valid_files_df.select(explode("columns")).distinct().collect()
    }
    all_columns.update(map(column_name, source.required))
    return [
        *(name for name in source.types if name in all_columns),
        *sorted(all_columns - source.types.keys()),
    ]


def nullify_missing_markers(values: pa.Array) -> pa.Array:
    """Replace strings that exactly match a missing-value marker with null."""
    is_marker = pc.is_in(values, pa.array(MISSING_MARKERS, pa.string()))
    return (
        pc.if_else(is_marker, pa.scalar(None, pa.string()), values)
        if is_marker.true_count
        else values
    )


STUDENT_FILES = RawSource(
    "TS_ALUNO",
    "csv",
    {
        "ID_ALUNO": "bigint",
        "ANO": "int",
        "CO_MUNICIPIO": "bigint",
        "ID_ESCOLA": "bigint",
        "IN_PRESENCA_LP": "int",
        "VL_PROFICIENCIA_LP": "string",
        "TX_OBSERVACAO": "string",
    },
)
MUNICIPALITY_FILES = RawSource(
    "TS_MUNICIPIO",
    "csv",
    {
        "CO_MUNICIPIO": "bigint",
        "NO_MUNICIPIO": "string",
        "SG_UF": "string",
        "VL_MEDIA_LP": "double",
        "PC_ALUNO_ALFABETIZADO": "double",
    },
)
STATE_FILES = RawSource(
    "TS_ESTADO",
    "csv",
    {
        "SG_UF": "string",
        "NO_UF": "string",
        "NO_REGIAO": "string",
        "VL_MEDIA_LP": "double",
        "PC_ALUNO_ALFABETIZADO": "double",
    },
)
MUNICIPAL_TARGET_FILES = RawSource(
    "metas_municipios",
    "xlsx",
    {
        "id_municipio": "bigint",
        "ano": "int",
        "meta": "double",
        "nome_municipio": "string",
        "sigla_uf": "string",
    },
)
STATE_TARGET_FILES = RawSource(
    "metas_ufs", "xlsx", {"sigla_uf": "string", "ano": "int", "meta": "double"}
)

CSV_SOURCES = (STUDENT_FILES, MUNICIPALITY_FILES, STATE_FILES)
RAW_SOURCES = (*CSV_SOURCES, MUNICIPAL_TARGET_FILES, STATE_TARGET_FILES)
