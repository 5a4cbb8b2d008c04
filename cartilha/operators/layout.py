"""Schema alignment and column-level transformations that preserve all rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, trim

from cartilha.functions.numbers import nan_to_null
from cartilha.functions.parsing import (
    parse_decimal,
    parse_local_decimal,
    parse_whole_number,
)
from cartilha.functions.text import BLANK_CHARS


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: nan_to_null(name).cast(dtype)
            for name, dtype in df.dtypes
            if dtype in ("float", "double")
        }
    )


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are not filled."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def coerce_types(
    df: DataFrame, target_types: Mapping[str, str], decimal_comma: bool = False
) -> DataFrame:
    """Cast the listed columns to their target type: ``string``, ``double``, ``int`` or ``bigint``.

    Values that cannot be parsed become null; ``743,5`` parses only with ``decimal_comma``. Missing columns are
    skipped, and columns that already have the target type are left unchanged to preserve predicate pushdown.
    """
    cols_to_cast = [
        name for name, dtype in df.dtypes if target_types.get(name, dtype) != dtype
    ]
    return df.withColumns(
        {
            name: _coerce(col(name), target_types[name], decimal_comma)
            for name in cols_to_cast
        }
    )


def union_tables(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _coerce(value: Column, data_type: str, decimal_comma: bool) -> Column:
    text = value.cast("string")
    if data_type == "string":
        return text
    if data_type == "double":
        return (
            parse_local_decimal(btrim(text, lit(BLANK_CHARS)))
            if decimal_comma
            else parse_decimal(trim(text))
        )
    return parse_whole_number(trim(text), data_type)
