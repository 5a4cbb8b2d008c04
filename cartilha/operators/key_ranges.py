"""Key range predicates for data skipping, so that only the parts of a large table relevant to a batch are read.

A key consists of a numeric id, such as a student number, and optional columns that scope it, such as the year.
A table written with ``sort_by_key`` has tight min/max statistics in every file and page, so predicate pushdown lets
Parquet skip everything outside a few ranges covering the batch's keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

# Maximum number of ranges per predicate. More keys widen the ranges; no key is ever excluded.
MAX_RANGES = 64

# Ids are first grouped into buckets of width 2 ** bits, using the smallest width that stays within _MAX_BUCKETS.
_BUCKET_BITS = (12, 20, 32, 63)
_MAX_BUCKETS = 20_000

# A smaller gap cannot span a Parquet page, so excluding it would not skip any data.
_MIN_GAP = 4096


def sort_by_key(
    df: DataFrame, keys: Sequence[str], leading_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Range-partition and sort for writing, by ``leading_cols`` and then by key. ``keys[0]`` is the numeric id."""
    sort_cols = [*leading_cols, *reversed(keys)]
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def key_ranges_predicate(batch_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches all non-null keys in the batch and excludes the widest gaps between them."""
    return _build_range_predicate(batch_df, keys, _BUCKET_BITS)


def key_bounds_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Like ``key_ranges_predicate`` without gap detection: one pass at any table size, shuffling only min/max values."""
    return _build_range_predicate(df, keys, _BUCKET_BITS[-1:])


def _build_range_predicate(
    df: DataFrame, keys: Sequence[str], bucket_bits: Sequence[int]
) -> Column:
    id_col, *scope_cols = keys
    for bits in bucket_bits:
        grouped = df.dropna(subset=list(keys)).groupBy(
            *scope_cols, shiftright(col(id_col).cast("long"), bits)
        )
        bucket_rows = (
            grouped.agg(F.min(id_col), F.max(id_col)).limit(_MAX_BUCKETS + 1).collect()
        )
        if len(bucket_rows) <= _MAX_BUCKETS:
            break
    buckets = sorted((row[: len(scope_cols)], *row[-2:]) for row in bucket_rows)
    if len({scope_values for scope_values, _, _ in buckets}) > MAX_RANGES:
        return lit(True)
    if not buckets:
        return lit(False)
    gaps = [
        (left[0] != right[0], right[1] - left[2], index)
        for index, (left, right) in enumerate(pairwise(buckets), 1)
    ]
    widest_gaps = sorted(gaps, reverse=True)[: MAX_RANGES - 1]
    split_indices = sorted(
        index
        for is_new_scope, width, index in widest_gaps
        if is_new_scope or width > _MIN_GAP
    )
    predicates = []
    for start, end in pairwise([0, *split_indices, len(buckets)]):
        (scope_values, low, _), (_, _, high) = buckets[start], buckets[end - 1]
        predicates.append(col(id_col).between(low, high))
        for name, value in zip(scope_cols, scope_values):
            predicates[-1] &= col(name) == value
    return _any_of(predicates)


def _any_of(conditions: Sequence[Column]) -> Column:
    middle = len(conditions) // 2
    return (
        _any_of(conditions[:middle]) | _any_of(conditions[middle:])
        if middle
        else conditions[0]
    )
