"""Arithmetic on scores and counts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, rint, try_divide, when

from cartilha.functions import as_column

EXACT_DECIMAL_TYPE = "decimal(37,15)"
EXACT_DECIMAL_LIMIT = 1e9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, and a single NaN makes a mean NaN."""
    return nanvl(value, lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round half to even by scaling, rounding to an integer and scaling back, all in double precision.

    Published tables are rounded this way. Spark's built-in rounding uses the decimal
    representation of a double instead, and gives different results for values such as 600.055.
    """
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, unrounded, or null when ``denominator`` is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def to_exact_decimal(value: Column | str) -> Column:
    """Cast the value to a decimal, or return null when its magnitude reaches ``EXACT_DECIMAL_LIMIT``.

    Decimal sums are order-independent and values can be retracted from them without drift, which running
    totals across batches require. ``decimal_overflow_value`` returns the values excluded here.
    """
    value = as_column(value)
    return when(F.abs(value) < EXACT_DECIMAL_LIMIT, value.cast(EXACT_DECIMAL_TYPE))


def decimal_overflow_value(value: Column | str) -> Column:
    """Return the value if it is out of range for ``to_exact_decimal``, otherwise null."""
    value = as_column(value)
    return when(F.abs(value) >= EXACT_DECIMAL_LIMIT, value)
