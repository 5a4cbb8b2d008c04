"""Lookups against the municipality table. Duplicate codes are resolved by keeping the first row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from cartilha.operators.dedup import first_per_key, nulls_last
from cartilha.operators.joins import lookup

CODE = "co_municipio"

# Columns that record source order: either a row position, or the raw file path and line number.
_SOURCE_ORDER_COLUMNS = (("src_order",), ("caminho", "linha"))


def deduplicate_by_code(df: DataFrame, *columns: str, code: str = CODE) -> DataFrame:
    """Return ``code`` and ``columns`` from the first row per code. Null codes form one group."""
    projected = df.select(code, *columns, struct(*_source_order(df)).alias("_order"))
    return first_per_key(projected, [code], ["_order"]).drop("_order")


def with_state(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``sigla_uf`` without normalizing it, or null for an unknown code. The join never duplicates rows."""
    return lookup(
        df,
        deduplicate_by_code(municipalities, "sg_uf").withColumnRenamed(
            "sg_uf", "sigla_uf"
        ),
        CODE,
    )


def with_non_null_state(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Apply ``with_state`` and drop rows with a null state."""
    return with_state(df, municipalities).filter(col("sigla_uf").isNotNull())


def with_is_known(df: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the row's code exists in the municipality table. Always false for a null code."""
    known_codes = (
        municipalities.select(CODE).distinct().withColumn("is_known", lit(True))
    )
    return lookup(df, known_codes, CODE).fillna({"is_known": False})


def with_region(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``no_regiao`` from the first state row that exactly matches ``sigla_uf``, or null if there is no match."""
    return lookup(
        df,
        deduplicate_by_code(states, "no_regiao", code="sg_uf").withColumnRenamed(
            "sg_uf", "sigla_uf"
        ),
        "sigla_uf",
    )


def _source_order(df: DataFrame) -> list[Column | str]:
    """Return the source order columns if present; otherwise sort by all columns to keep the result deterministic."""
    for columns in _SOURCE_ORDER_COLUMNS:
        if set(columns) <= set(df.columns):
            return list(columns)
    return nulls_last(*df.columns)
