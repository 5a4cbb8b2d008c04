"""Split a DataFrame into slices for sequential processing. Every row belongs to exactly one slice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx


def split_by_range(df: DataFrame, order_by: str, num_slices: int) -> list[DataFrame]:
    """Split into up to ``num_slices`` similarly sized, ascending ranges of the non-null ``order_by`` column."""
    quantiles = [index / num_slices for index in range(1, num_slices)]
    bounds = (
        df.agg(percentile_approx(order_by, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    slices, remaining_df = [], df
    for bound in sorted(set(bounds or ())):
        slices.append(remaining_df.filter(col(order_by) <= bound))
        remaining_df = remaining_df.filter(col(order_by) > bound)
    return [*slices, remaining_df]
