"""Join a large table to a smaller one when the join keys may be skewed.

The smaller table is broadcast only when it is known to fit, which avoids shuffling the large one. Otherwise both
sides are shuffled, and adaptive query execution (AQE) splits skewed keys across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from cartilha.functions import named
from cartilha.functions.numbers import sum_or_zero
from cartilha.scratch import materialize

# Broadcast limit for tables with a measured size. Spark's own threshold is lower because it relies on estimates.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# Blocked Bloom filter: each key sets a few bits in one 64-bit word. These values give about 0.5% false positives.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

_WORD_BYTES = 8
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup(
    df: DataFrame, table: DataFrame, keys: str | list[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a computed lookup ``table`` that has at most one row per key.

    The table is materialized first unless it is already below the broadcast threshold. This gives its size before
    ``df`` is shuffled and enables AQE skew handling, which does not apply to a join directly on top of an aggregation.
    """
    return df.join(
        (
            table
            if _is_below_broadcast_threshold(table)
            else broadcast_if_small(materialize(table, "lookup"))
        ),
        keys,
        how,
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if a materialized table fits in ``MAX_BROADCAST_BYTES``, or a sort-merge join otherwise.

    No hint is added if broadcasting is disabled in the session or the table is already below Spark's threshold.
    """
    if _get_broadcast_threshold(materialized_df) < 0 or _is_below_broadcast_threshold(
        materialized_df
    ):
        return materialized_df
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df)
        else materialized_df.hint("merge")
    )


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Return whether a materialized table is below Spark's threshold or measures at most ``MAX_BROADCAST_BYTES``."""
    if _is_below_broadcast_threshold(materialized_df):
        return True
    row_bytes = sum(
        (
            _estimate_bytes(named(field.name), field.dataType)
            for field in materialized_df.schema
        ),
        lit(_WORD_BYTES),
    )
    (total_bytes,) = materialized_df.agg(sum_or_zero(row_bytes)).first()
    return total_bytes <= MAX_BROADCAST_BYTES


def apply_bloom_filter(
    df: DataFrame, materialized_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to rows whose keys are in ``materialized_df``, plus some false positives, without shuffling it.

    Key types must match on both sides. Only a Bloom filter of the keys is broadcast. Its size is capped at
    ``MAX_BROADCAST_BYTES``, so the false positive rate rises once the key count exceeds its capacity.
    Returns ``df`` unfiltered if broadcasting is disabled in the session.
    """
    if _get_broadcast_threshold(df) < 0:
        return df
    num_words = 1 + min(
        materialized_df.count() // _KEYS_PER_WORD,
        MAX_BROADCAST_BYTES // (4 * _WORD_BYTES),
    )
    word_index = pmod(xxhash64(*keys), lit(num_words))
    key_hash = F.hash(*keys)
    bit_positions = [
        shiftright(key_hash, 6 * index).bitwiseAND(63) for index in range(_BITS_PER_KEY)
    ]
    key_mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    bloom_df = materialized_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    fixed_bytes = lit(_WORD_BYTES).cast("long")
    if not isinstance(kind, _VARIABLE_WIDTH_TYPES):
        return fixed_bytes
    return fixed_bytes + zeroifnull(
        octet_length(
            value if isinstance(kind, StringType | BinaryType) else to_json(value)
        )
    )


def _is_below_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold.

    Always false with variable-width columns: the estimate uses file sizes, which are unreliable for compressed text.
    """
    if any(isinstance(field.dataType, _VARIABLE_WIDTH_TYPES) for field in table.schema):
        return False
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(table)
    )


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()
