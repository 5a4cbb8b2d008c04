"""Helpers for writing small test tables and for reading and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cartilha.sources.tables import TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        {
            name: ARROW_TYPES[dtype]
            for name, dtype in Table("rows", schema).types.items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write every table to ``data_dir``. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            create_arrow_table(table.schema, rows_by_table.get(table, [])),
            table.path(str(data_dir)),
        )
    return str(data_dir)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Load the tables in ``data_dir`` into an in-memory DuckDB database under the same names."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.from_arrow(pq.read_table(table.path(data_dir))).create(table.name)
    return connection


def assert_rows_approx_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, in any order. Floats are compared with a small tolerance."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def snapshot_data_files(root: Path) -> dict[str, bytes]:
    """Return the contents of the data files under ``root``, keyed by path, so tests can detect rewrites."""
    return {
        str(file): file.read_bytes() for file in root.rglob("part-*") if file.is_file()
    }


def corrupt_parquet_files(
    root: Path, should_corrupt: Callable[[set[tuple]], bool]
) -> int:
    """Zero out the data in Parquet files whose rows satisfy ``should_corrupt`` and return the file count.

    Footers are left intact. A job that still succeeds afterwards has not read any data from these files.
    """
    rows_by_file = {
        file: set(zip(*pq.read_table(file).to_pydict().values()))
        for file in root.rglob("*.parquet")
    }
    files = [file for file in rows_by_file if should_corrupt(rows_by_file[file])]
    for file in files:
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    return len(files)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def floats_last_key(row: tuple) -> tuple:
        non_float_key = repr(
            [None if isinstance(value, float) else [value] for value in row]
        )
        return non_float_key, [
            (math.isnan(value), value) for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=floats_last_key,
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
