"""Read Latin-1, semicolon-delimited files, accepting or rejecting each whole file based only on its contents.

Spark's CSV reader validates line by line, cannot distinguish a short line from one with an extra empty field, and
skips or decompresses files based on their names. Instead, the listed files are split into blocks that tasks parse with
Arrow. The first pass only collects counts into a small table of validation results; the second parses valid blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    when,
)

from cartilha.scratch import materialize
from cartilha.sources.inference import (
    TYPE_COUNTS_SCHEMA,
    count_kinds,
    with_declared_types,
    with_lossless_types,
)
from cartilha.sources.raw import (
    EMPTY,
    FILE_SCHEMA,
    TOO_MANY_FIELDS,
    RawReadResult,
    RawFiles,
    RawSource,
    column_name,
    resolve_table_columns,
    nullify_missing_markers,
)

ENCODING = "ISO-8859-1"
SEPARATOR = ";"

# A block contains the lines that start within a byte range of this size.
BLOCK_BYTES = 4 << 20
_READ_AHEAD_BYTES = 64 << 10

# A field may start with a quoted section, in which separators are literal and quotes are escaped by doubling.
_FIELD = re.compile(f'{SEPARATOR}(?:"([^"]*(?:""[^"]*)*)"?)?([^{SEPARATOR}]*)')

_BLOCK_SCHEMA = (
    f"{FILE_SCHEMA}, start long, end long, lines long, row_count long, most_fields int, "
    f"columns array<string>, problem string, kinds {TYPE_COUNTS_SCHEMA}"
)


def read_delimited(
    files: RawFiles, source: RawSource, lossless: bool = False
) -> RawReadResult:
    """Read the files using the source's declared types. If ``lossless``, keep mixed-type columns as strings.

    A file is valid if the source accepts its header and no line has more fields than the header. Every non-empty
    line after the header becomes a record; absent fields and missing-value markers become null.
    """
    blocks = materialize(_validate_blocks(files, source, lossless), "blocks")
    valid_blocks = blocks.filter(isnull("problem"))
    columns = resolve_table_columns(source, valid_blocks)

    def parse_block(block: dict, file: pa.NativeFile) -> Iterator[dict]:
        line_indices, records = _extract_records(_read_lines(file, block), block)
        if len(records) != block["row_count"]:
            raise OSError(f"{block['caminho']} changed while it was being read")
        column_values = dict(
            zip(block["columns"], _split(records, len(block["columns"])))
        )
        file_name = pa.scalar(block["caminho"], pa.string())
        lineage = {
            "caminho": pa.repeat(file_name, len(records)),
            "linha": block["lines_before"] + line_indices + 1,
        }
        yield lineage | column_values

    columns_ddl = ", ".join(f"`{name.replace('`', '``')}` string" for name in columns)
    records = files.read(
        valid_blocks.drop("kinds"),
        parse_block,
        f"caminho string, linha long, {columns_ddl}",
    )
    validation_results = blocks.filter(col("start") == 0).withColumn(
        "row_count", col("file_rows")
    )
    if not lossless:
        return RawReadResult.of(
            with_declared_types(records, source.types), validation_results
        )
    type_counts = valid_blocks.select(inline("kinds"))
    return RawReadResult.of(
        with_lossless_types(records, type_counts, source.types),
        validation_results,
        type_counts,
    )


def _validate_blocks(
    files: RawFiles, source: RawSource, count_types: bool
) -> DataFrame:
    """Return one row per block, with its line offset and its file's ``columns``, ``problem`` and ``file_rows``."""

    def profile_block(block: dict, file: pa.NativeFile) -> Iterator[dict]:
        lines = _read_lines(file, block)
        _, records = _extract_records(lines, block)
        max_fields = _max_field_count(records)
        block |= {
            "lines": len(lines),
            "row_count": len(records),
            "most_fields": max_fields,
        }
        header = (
            _fields(
                (lines if block["start"] == 0 else _read_first_line(file))[0].as_py()
            )
            if len(lines)
            else None
        )
        header_error = EMPTY if header is None else source.header_problem(header)
        if block["start"] == 0:
            block |= {
                "problem": header_error,
                "columns": None if header_error else list(map(column_name, header)),
            }
        if count_types and not header_error and max_fields <= len(header):
            block["kinds"] = list(
                map(count_kinds, map(column_name, header), _split(records, len(header)))
            )
        yield {name: [value] for name, value in block.items()}

    last_byte = greatest(col("size_bytes") - 1, lit(0))
    blocks = files.listing.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(BLOCK_BYTES)))
    )
    block_stats = files.read(
        blocks.withColumn("end", col("start") + BLOCK_BYTES),
        profile_block,
        _BLOCK_SCHEMA,
    )
    file_window = Window.partitionBy("path")
    has_extra_fields = F.max("most_fields").over(file_window) > F.max(
        array_size("columns")
    ).over(file_window)
    return block_stats.withColumns(
        {
            "lines_before": F.sum("lines").over(file_window.orderBy("start"))
            - col("lines"),
            "file_rows": F.sum("row_count").over(file_window),
            "columns": F.max("columns").over(file_window),
            "problem": coalesce(
                F.max("problem").over(file_window),
                when(has_extra_fields, TOO_MANY_FIELDS),
            ),
        }
    )


def _read_first_line(file: pa.NativeFile) -> pa.Array:
    return _read_lines(file, {"start": 0, "end": 1, "size_bytes": file.size()})


def _read_lines(file: pa.NativeFile, block: dict) -> pa.Array:
    """Decode the lines that start in the block, without line endings. Data appended after listing is ignored."""
    size = block["size_bytes"]
    start = max(block["start"] - 1, 0)
    end = min(block["end"], size)
    chunks = [file.read_at(end - start, start)]
    if block["start"]:
        chunks = [chunks[0].partition(b"\n")[2]]
    if not chunks[0]:
        return pa.array([], pa.string())
    while chunks[-1] and not chunks[-1].endswith(b"\n") and end < size:
        rest_of_line, line_end, _ = file.read_at(
            min(_READ_AHEAD_BYTES, size - end), end
        ).partition(b"\n")
        chunks.append(rest_of_line + line_end)
        end += _READ_AHEAD_BYTES
    content = (b"".join(chunks).removesuffix(b"\n") + b"\n").replace(b"\r\n", b"\n")
    return pc.split_pattern(pa.array([content.decode(ENCODING)]), "\n").flatten()[:-1]


def _extract_records(lines: pa.Array, block: dict) -> tuple[np.ndarray, pa.Array]:
    """Return the indices within the block and the contents of the non-empty lines, excluding the header."""
    indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    indices = indices[indices > 0] if block["start"] == 0 else indices
    return indices, lines.take(indices)


def _fields(line: str) -> list[str]:
    return [
        quoted.replace('""', '"') + unquoted
        for quoted, unquoted in _FIELD.findall(SEPARATOR + line)
    ]


def _max_field_count(records: pa.Array) -> int:
    has_quote = pc.match_substring(records, '"')
    max_separators = (
        pc.max(
            pc.count_substring(records, SEPARATOR).filter(pc.invert(has_quote))
        ).as_py()
        or 0
    )
    return max(
        [
            max_separators + 1,
            *(len(_fields(line)) for line in records.filter(has_quote).to_pylist()),
        ]
    )


def _split(records: pa.Array, width: int) -> Sequence[pa.Array]:
    """Split the first ``width`` fields of each line into columns. Only lines with quotes are parsed row by row."""
    fields = pc.split_pattern(records, SEPARATOR)
    quoted_indices = np.flatnonzero(
        pc.match_substring(records, '"').to_numpy(zero_copy_only=False)
    )
    row_indices = np.arange(len(records))
    if len(quoted_indices):
        row_indices[quoted_indices] = len(records) + np.arange(len(quoted_indices))
        fields = pa.concat_arrays(
            [
                fields,
                pa.array(
                    map(_fields, records.take(quoted_indices).to_pylist()), fields.type
                ),
            ]
        )
    offsets = fields.offsets.to_numpy()
    starts = offsets[row_indices]
    ends = offsets[row_indices + 1]
    indices_by_column = (
        pa.array(starts + index, mask=starts + index >= ends) for index in range(width)
    )
    return [
        nullify_missing_markers(fields.values.take(indices))
        for indices in indices_by_column
    ]
