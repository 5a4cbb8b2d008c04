"""Infer column types from all values, without sampling.

Readers count each column's values by type during a pass they already make, and Spark aggregates the counts.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when

from cartilha.functions import named
from cartilha.functions.parsing import parse_decimal, parse_integer

# Each value is counted under the first type it matches. Integers are also counted as wide (exceeding 32 bits) and
# as padded (with a leading zero) where applicable.
TYPE_COUNT_COLUMNS = ("missing_count", "integer_count", "decimal_count", "text_count")
_COUNT_COLUMNS = (*TYPE_COUNT_COLUMNS, "wide_count", "padded_count")
TYPE_COUNTS_SCHEMA = f"array<struct<column_name: string, {', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>>"

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def count_kinds(column_name: str, texts: pa.Array) -> dict:
    """Count a column's values by type, treating nulls as missing. Return one element of ``TYPE_COUNTS_SCHEMA``."""
    values = texts.drop_null()
    # Fast path: most numbers are short, unsigned integers that need no regex matching.
    is_short_int = pc.and_(
        pc.ascii_is_decimal(values), pa.array(_byte_lengths(values) < 10)
    )
    short_ints = values.filter(is_short_int)
    remaining = values.filter(pc.invert(is_short_int))
    counts = dict.fromkeys(_COUNT_COLUMNS, 0) | {
        "missing_count": texts.null_count,
        "integer_count": len(short_ints),
    }
    counts["padded_count"] = _count_zero_padded(short_ints)
    if len(remaining):
        numbers = remaining.filter(
            pc.match_substring_regex(remaining, _DECIMAL_PATTERN)
        )
        integer_candidates = numbers.filter(
            pc.ascii_is_decimal(pc.ascii_ltrim(numbers, "+-"))
        )
        integers = integer_candidates.filter(_fits_signed_int(integer_candidates, 64))
        counts["integer_count"] += len(integers)
        counts["decimal_count"] = len(numbers) - len(integers)
        counts["text_count"] = len(remaining) - len(numbers)
        counts["wide_count"] = _fits_signed_int(integers, 32).false_count
        counts["padded_count"] += _count_zero_padded(integers)
    return {"column_name": column_name, **counts}


def infer_column_types(type_counts: DataFrame) -> DataFrame:
    """Return the total type counts and ``inferred_type`` per ``column_name``, omitting columns with no records.

    A column is ``string`` if it has any non-numeric value, ``bigint`` if it has only integers, and otherwise ``double``.
    """
    only_integers = (col("integer_count") > 0) & (col("decimal_count") == 0)
    inferred_type = (
        when(col("text_count") > 0, "string")
        .when(only_integers, "bigint")
        .otherwise("double")
    )
    totals = type_counts.groupBy("column_name").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return totals.filter(greatest(*TYPE_COUNT_COLUMNS) > 0).withColumn(
        "inferred_type", inferred_type
    )


def with_declared_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types. Values that cannot be parsed become null."""
    numeric_types = {
        name: dtype
        for name, dtype in types.items()
        if dtype != "string" and name in df.columns
    }
    return df.withColumns(
        {
            name: (
                parse_decimal(name) if dtype == "double" else parse_integer(name, dtype)
            )
            for name, dtype in numeric_types.items()
        }
    )


def with_lossless_types(
    df: DataFrame, type_counts: DataFrame, declared_types: Mapping[str, str]
) -> DataFrame:
    """Cast each string column to its declared type, or its inferred type if undeclared, only if every value fits.

    Columns declared as strings stay strings even if all values are digits, and large integers are never cast to double.
    """
    types = {
        name: declared_types.get(name, "string")
        for name in df.columns
        if name in declared_types
    }
    for stats in infer_column_types(type_counts).collect():
        target_type = declared_types.get(
            stats.column_name, "string" if stats.padded_count else stats.inferred_type
        )
        incompatible_counts = {
            "int": stats.text_count + stats.decimal_count + stats.wide_count,
            "bigint": stats.text_count + stats.decimal_count,
            "double": stats.text_count + stats.wide_count,
        }
        types[stats.column_name] = (
            "string" if incompatible_counts.get(target_type) else target_type
        )
    return df.withColumns(
        {name: named(name).cast(dtype) for name, dtype in types.items()}
    )


def _byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def _count_zero_padded(integers: pa.Array) -> int:
    return int(
        np.count_nonzero(
            _byte_lengths(integers.filter(pc.starts_with(integers, "0"))) > 1
        )
    )


def _fits_signed_int(integers: pa.Array, bits: int) -> pa.Array:
    """Return whether each digit string, with an optional sign, fits in a signed integer of ``bits`` bits."""
    width = len(str(2 ** (bits - 1)))
    limit = pa.scalar(str(2 ** (bits - 1)), pa.string())
    digits = pc.ascii_lpad(pc.ascii_ltrim(integers, "+-0"), width, "0")
    in_range = pc.if_else(
        pc.starts_with(integers, "-"),
        pc.less_equal(digits, limit),
        pc.less(digits, limit),
    )
    return pc.and_(pa.array(_byte_lengths(digits) == width), in_range)
