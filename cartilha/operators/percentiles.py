"""Exact percentiles that scale to arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from cartilha.operators.joins import lookup
from cartilha.operators.ordering import with_prefix_sums
from cartilha.scratch import materialize


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with ``rows_before`` (rows with a lower value) and ``group_rows``.

    Values are pre-aggregated before the shuffle, so this suits a few large groups with many duplicates.
    """
    counts_df = materialize(df.groupBy(*keys, value_col).count(), "counts")
    group_sizes_df = counts_df.groupBy(*keys).agg(F.sum("count").alias("group_rows"))
    return lookup(
        with_prefix_sums(counts_df, keys, value_col, {"rows_before": "count"}),
        group_sizes_df,
        list(keys),
    ).drop("count")


def compute_percentiles_from_ranks(
    ranked_df: DataFrame, keys: Sequence[str], value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return one row per group with ``group_rows`` and a column such as ``p25`` for each of ``percents``.

    ``ranked_df`` comes from ``rank_distinct_values`` or ``ordering.with_rank``. A percentile lies at position
    ``p * (n - 1)`` of the sorted values and is linearly interpolated between the two adjacent values. These
    are selected with a plain aggregation, so no task has to hold a group's values in memory.
    """

    def value_at(position: Column) -> Column:
        return F.max(when(col("rows_before") <= position, col(value_col)))

    def percentile(percent: int) -> Column:
        position = (col("group_rows") - 1) * percent / 100
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return (lower + (upper - lower) * (position - floor(position))).alias(
            f"p{percent}"
        )

    return ranked_df.groupBy(*keys, "group_rows").agg(*map(percentile, percents))
