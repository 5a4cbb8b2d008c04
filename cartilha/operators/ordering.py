"""Ranks and prefix sums that scale to arbitrarily large groups.

A plain window sends a whole group to one task. To avoid that skew, large groups are range-partitioned into
*blocks* at randomly sampled boundaries, as in a sample sort. The window is evaluated per block, and the
totals of the preceding blocks are then added as offsets. Sampling affects only the partitioning,
never the result. If the sample shows no large groups, only plain windows are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    rand,
    rank,
    row_number,
    sort_array,
    spark_partition_id,
    when,
    zeroifnull,
)

from cartilha.functions import as_column

# Sample one boundary per ROWS_PER_BLOCK rows, up to MAX_BOUNDARIES; beyond that the blocks grow instead.
ROWS_PER_BLOCK = 10_000
MAX_BOUNDARIES = 32_767

# A group with fewer sampled boundaries than this is small enough for one task.
MIN_BOUNDARIES = 6

_VALUE = "_value"
_CUTS = "_cuts"
_BLOCK = "_block"
_LANE = "_lane"
_GROUP_ROWS = "_group_rows"


def with_rank(df: DataFrame, keys: Sequence[str], order_by: Column | str) -> DataFrame:
    """Add ``rows_before`` (the count of rows in the group with a strictly lower ``order_by``) and ``group_rows``.

    ``order_by`` must not be null. With no ``keys`` the whole table is one group. A heavily skewed value
    is almost certain to be sampled as a boundary. Rows equal to a boundary form their own block and
    share one rank, so they are salted by input partition ID to stay distributed across tasks.
    """
    is_boundary = col(_BLOCK) % 2 == 1
    block_window = Window.partitionBy(*keys, _BLOCK, _LANE).orderBy(_VALUE)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _with_block_offsets(df, keys, order_by, {"_offset": count("*")})
        .withColumn(_LANE, when(is_boundary, spark_partition_id()).otherwise(0))
        .select(
            *df.columns,
            (zeroifnull("_offset").cast("long") + rank().over(block_window) - 1).alias(
                "rows_before"
            ),
            coalesce(_GROUP_ROWS, count("*").over(full_block_window)).alias(
                "group_rows"
            ),
        )
    )


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Column | str, sums: Mapping[str, str]
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every ``output name: source column`` in ``sums``.

    ``order_by`` must be non-null and unique within a group. Each sum starts at 0 and keeps its source column's type.
    """
    preceding_window = _preceding_rows_window(Window.partitionBy(*keys, _BLOCK), _VALUE)

    def prefix_sum(name: str, column: str) -> Column:
        data_type = df.schema[column].dataType
        offset = zeroifnull(name)
        block_sum = zeroifnull(F.sum(column).over(preceding_window))
        return (
            (offset.cast(data_type) + block_sum.cast(data_type))
            .cast(data_type)
            .alias(name)
        )

    blocks_df = _with_block_offsets(
        df, keys, order_by, {name: F.sum(column) for name, column in sums.items()}
    )
    return blocks_df.select(
        *df.columns, *[prefix_sum(name, column) for name, column in sums.items()]
    )


def with_position(
    summary_df: DataFrame, order_by: Sequence[Column | str], by: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based row number, ``position``, to a small DataFrame. Use ``with_rank`` for large inputs."""
    return summary_df.select(
        row_number().over(Window.partitionBy(*by).orderBy(*order_by)).alias("position"),
        "*",
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows, overall or per ``by`` group, with their ``position``.

    In both cases Spark applies the limit within each partition before shuffling.
    """
    if by:
        return with_position(df, order_by, by).filter(col("position") <= n)
    return with_position(df.orderBy(*order_by).limit(n), order_by)


def _with_block_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add each row's block ID, the ``aggregates`` summed over its group's preceding blocks, and the group size.

    The offsets and the size are null for groups that were not split.
    """
    values_df = df.withColumn(_VALUE, as_column(order_by))
    boundaries_df, max_boundary_count = _sample_boundaries(values_df, keys)
    if not max_boundary_count:
        return values_df.withColumns(
            {_BLOCK: lit(0), **dict.fromkeys([*aggregates, _GROUP_ROWS], lit(None))}
        )

    def with_block_ids(how: str) -> DataFrame:
        joined_df = (
            values_df.join(broadcast(boundaries_df), list(keys), how)
            if keys
            else values_df.withColumn(_CUTS, boundaries_df.scalar())
        )
        return _assign_blocks(joined_df, max_boundary_count)

    group_window = Window.partitionBy(*keys)
    offsets_df = (
        with_block_ids("inner")
        .groupBy(*keys, _BLOCK)
        .agg(
            count("*").alias(_GROUP_ROWS),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        )
        .withColumns(
            {
                name: F.sum(name).over(_preceding_rows_window(group_window, _BLOCK))
                for name in aggregates
            }
        )
        .withColumn(_GROUP_ROWS, F.sum(_GROUP_ROWS).over(group_window))
    )
    # Each boundary creates at most three blocks, so at most 3 * MAX_BOUNDARIES offsets are broadcast.
    return with_block_ids("left").join(broadcast(offsets_df), [*keys, _BLOCK], "left")


def _sample_boundaries(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the sorted boundaries of each large group and the largest boundary count of any group.

    The sample (at most ``MAX_BOUNDARIES`` values) is collected to the driver so that all later stages and
    task retries see the same boundaries.
    """
    sample_df = df.select(*keys, _VALUE, rand(0).alias("draw")).filter(
        col("draw") < 1 / ROWS_PER_BLOCK
    )
    boundaries_df = (
        sample_df.orderBy("draw")
        .limit(MAX_BOUNDARIES)
        .groupBy(*keys)
        .agg(count("*").alias("draws"), sort_array(collect_set(_VALUE)).alias(_CUTS))
        .filter(col("draws") >= MIN_BOUNDARIES)
        .drop("draws")
    )
    arrow_table = boundaries_df.toArrow()
    return df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema), max(
        map(len, arrow_table[_CUTS]), default=0
    )


def _assign_blocks(df: DataFrame, max_boundary_count: int) -> DataFrame:
    """Assign block IDs by binary search: block ``2i`` lies just below boundary ``i`` and block ``2i + 1`` equals it."""
    value = col(_VALUE)
    boundaries_below = col(_BLOCK)
    df = df.withColumn(_BLOCK, lit(0))
    for bit in reversed(range(max_boundary_count.bit_length())):
        step = 1 << bit
        exceeds_boundary = get(_CUTS, boundaries_below + (step - 1)) < value
        df = df.withColumn(
            _BLOCK, boundaries_below + when(exceeds_boundary, step).otherwise(0)
        )
    block_id = 2 * boundaries_below + when(
        get(_CUTS, boundaries_below) == value, 1
    ).otherwise(0)
    # The optimiser expands a join key back to its source columns, at a cost that doubles with every step above.
    # Expansion stops at a generator, so explode() serves as an optimisation barrier.
    return df.withColumn(_BLOCK, explode(array(block_id))).drop(_CUTS)


def _preceding_rows_window(window: WindowSpec, order_by: str) -> WindowSpec:
    return window.orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
