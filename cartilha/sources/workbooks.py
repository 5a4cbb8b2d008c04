"""Read the first sheet of Excel workbooks. Each workbook is validated independently and accepted or rejected in full.

Workbooks are distributed across tasks. A single task decodes a whole workbook, which is safe because the format
itself limits a sheet to about a million rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_position, get, inline, when

from cartilha.functions.parsing import parse_decimal, parse_digits, parse_whole_number
from cartilha.functions.text import MISSING_MARKERS
from cartilha.scratch import materialize
from cartilha.sources import xlsx
from cartilha.sources.inference import (
    TYPE_COUNTS_SCHEMA,
    count_kinds,
    with_lossless_types,
)
from cartilha.sources.raw import (
    EMPTY,
    FILE_SCHEMA,
    TOO_MANY_FIELDS,
    UNREADABLE,
    RawReadResult,
    RawFiles,
    RawSource,
    column_name,
    resolve_table_columns,
)

_ROWS_PER_BATCH = 10_000

# Decoding a workbook takes about as long as parsing a text file this many times its size.
_DECODING_COST = 20

# Each workbook yields a status row (``linha`` = 1) and, if valid, its records; ``numeric`` lists numeric cell indexes.
_ROW_SCHEMA = (
    f"{FILE_SCHEMA}, problem string, row_count long, kinds {TYPE_COUNTS_SCHEMA}, "
    "linha long, columns array<string>, cells array<string>, numeric array<int>"
)


def read_workbooks(
    files: RawFiles, source: RawSource, lossless: bool = False
) -> RawReadResult:
    """Read workbooks using the source's declared types or, if ``lossless``, keeping mixed-type columns as strings.

    A declared integer column accepts whole numbers and digit-only strings. A declared decimal column accepts numeric
    cells only; any text values are preserved in a separate ``<column>_text`` column.
    """

    def decode_file(file_info: dict, file: pa.NativeFile) -> Iterator[dict]:
        file_status, batches = _decode_workbook(file.read(), source, lossless)
        yield {
            name: [value]
            for name, value in (file_info | file_status | {"linha": 1}).items()
        }
        for batch in batches:
            num_rows = len(batch["linha"])
            yield batch | {
                "caminho": [file_info["caminho"]] * num_rows,
                "columns": pa.repeat(file_status["columns"], num_rows),
            }

    weighted_files = replace(files, size_bytes=files.size_bytes * _DECODING_COST)
    decoded_df = materialize(
        weighted_files.read(files.listing, decode_file, _ROW_SCHEMA), "sheets"
    )
    file_status_df = decoded_df.filter(F.col("linha") == 1)
    types = {} if lossless else source.types
    typed_cols = [
        col
        for name in resolve_table_columns(source, file_status_df)
        for col in _cast_cell_columns(name, types.get(name, "string"))
    ]
    records_df = decoded_df.filter(F.col("linha") > 1).select(
        "caminho", "linha", *typed_cols
    )
    if not lossless:
        return RawReadResult.of(records_df, file_status_df)
    type_counts_df = file_status_df.select(inline("kinds"))
    return RawReadResult.of(
        with_lossless_types(records_df, type_counts_df, source.types),
        file_status_df,
        type_counts_df,
    )


def _cast_cell_columns(name: str, data_type: str) -> list[Column]:
    index = (array_position("columns", name) - 1).cast("int")
    text = get("cells", index)
    is_number = array_contains("numeric", index)
    if data_type == "string":
        return [text.alias(name)]
    if data_type == "double":
        return [
            when(is_number, parse_decimal(text)).alias(name),
            when(~is_number, text).alias(f"{name}_text"),
        ]
    return [
        when(is_number, parse_whole_number(text, data_type))
        .otherwise(parse_digits(text, data_type))
        .alias(name)
    ]


def _decode_workbook(
    content: bytes, source: RawSource, with_type_counts: bool
) -> tuple[dict, list[dict]]:
    """Return a workbook's status and records, buffered as compact Arrow arrays until the whole sheet is validated."""
    if not content:
        return {"problem": EMPTY}, []
    batches, type_counts = [], []
    try:
        rows = xlsx.read_first_sheet(content)
        row_number, header_cells = next(rows, (0, {}))
        header = [
            header_cells[index].text if index in header_cells else ""
            for index in range(max(header_cells, default=0) + 1)
        ]
        if problem := source.header_problem(header if row_number == 1 else [""]):
            return {"problem": problem}, []
        columns = list(map(column_name, header))
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            if any(max(cells) >= len(columns) for _, cells in chunk):
                return {"problem": TOO_MANY_FIELDS}, []
            row_values = [
                [_text(cells.get(index)) for index in range(len(columns))]
                for _, cells in chunk
            ]
            numeric_indexes = [
                [index for index, cell in cells.items() if cell.is_number]
                for _, cells in chunk
            ]
            batches.append(
                {
                    "linha": pa.array([row_number for row_number, _ in chunk]),
                    "cells": pa.array(row_values, pa.list_(pa.string())),
                    "numeric": pa.array(numeric_indexes, pa.list_(pa.int32())),
                }
            )
            if with_type_counts:
                type_counts += [
                    count_kinds(name, pa.array(values, pa.string()))
                    for name, values in zip(columns, zip(*row_values))
                ]
    except xlsx.DECODING_ERRORS:
        return {"problem": UNREADABLE}, []
    return {
        "columns": columns,
        "row_count": sum(len(batch["linha"]) for batch in batches),
        "kinds": type_counts,
    }, batches


def _text(cell: xlsx.Cell | None) -> str | None:
    return None if cell is None or cell.text in MISSING_MARKERS else cell.text
