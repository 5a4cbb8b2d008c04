"""Parse numbers from strings. Invalid input returns null, whether or not the session is in ANSI mode.

Spark's casts are too lenient on their own (they read ``741d`` as 741 and ``nan`` as NaN), so each is
guarded by a regex.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    nullif,
    replace,
    rint,
    when,
)

from cartilha.functions import as_column

DIGITS_PATTERN = r"\A[0-9]++\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

_LARGEST_EXACT_DOUBLE = 2.0**53


def parse_digits(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse unsigned ASCII digits, returning null if the value overflows ``data_type``."""
    return _cast_if_matches(text, DIGITS_PATTERN, data_type)


def parse_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign, returning null if the value overflows ``data_type``."""
    return _cast_if_matches(text, INTEGER_PATTERN, data_type)


def parse_decimal(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double."""
    return _cast_if_matches(text, DECIMAL_PATTERN, "double")


def parse_local_decimal(text: Column | str) -> Column:
    """Parse a finite number with either a decimal point or a decimal comma, but no thousands separator."""
    number = parse_decimal(replace(as_column(text), lit(","), lit(".")))
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_whole_number(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse a whole number in any notation, such as ``2031``, ``2031.0`` or ``2.031E3``, if it fits ``data_type``."""
    number = parse_decimal(text)
    is_whole = (number == rint(number)) & (F.abs(number) <= _LARGEST_EXACT_DOUBLE)
    return coalesce(
        parse_integer(text, data_type), when(is_whole, number.try_cast(data_type))
    )


def drop_zero_fraction(text: Column | str) -> Column:
    """Strip the trailing ``.0`` left on an integer that was stored in a floating-point column."""
    text = as_column(text)
    return when(text.endswith(".0"), left(text, length(text) - 2)).otherwise(text)


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(pattern), text.try_cast(data_type))
