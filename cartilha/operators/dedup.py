"""Deduplicate rows by key.

``first_per_key`` and ``last_per_key`` are aggregations, so partial aggregation reduces each key to one row per task
before the shuffle and hot keys cause no skew. Ties on ``order_by`` are broken by the remaining columns, so the
result is deterministic regardless of input row order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, struct

from cartilha.functions import as_column

SortOrder = Sequence[Column | str]

# Target number of narrow rows held in memory per task.
ROWS_PER_TASK = 500_000


def nulls_last(*columns: str) -> list[Column | str]:
    """Return sort expressions that order by the given columns, ascending with nulls last."""
    return [expr for name in columns for expr in (isnull(name), name)]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key. Null keys compare equal.

    ``extra_aggs`` are additional aggregates computed over all rows for the key and appended as columns.
    """
    return _deduplicate_by_key(df, keys, F.min, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest ``order_by`` value for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, F.max, order_by, extra_aggs)


def range_partitioned_distinct(df: DataFrame) -> DataFrame:
    """Deduplicate narrow, mostly unique rows, with about ``ROWS_PER_TASK`` rows per task at any input size.

    A plain ``distinct`` holds an entire file split or shuffle partition in memory, and both are sized by compressed
    bytes. Range partitioning on all columns keeps small groups of the leading columns together and splits large
    ones. All duplicates of a row go to the same task, which holds only one copy.
    """
    num_partitions = max(
        2,
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )
    return df.repartitionByRange(num_partitions, *df.columns).distinct()


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column], Column],
    order_by: SortOrder,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    # Use one struct as both sort key and payload so that no column is shuffled twice.
    sort_exprs = {
        expr if isinstance(expr, str) else f"_order_{index}": expr
        for index, expr in enumerate(order_by)
    }
    other_cols = [name for name in df.columns if name not in (*keys, *sort_exprs)]
    row_struct = struct(
        *[as_column(expr).alias(name) for name, expr in sort_exprs.items()], *other_cols
    )
    deduped_df = df.groupBy(*keys).agg(agg_func(row_struct).alias("_row"), *extra_aggs)
    extra_cols = deduped_df.columns[len(keys) + 1 :]
    return deduped_df.select(*keys, "_row.*", *extra_cols).select(
        *df.columns, *extra_cols
    )
