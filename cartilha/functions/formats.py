"""Locale-independent formatting of numbers and timestamps for reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    current_timestamp,
    date_format,
    format_number,
    lit,
    translate,
)

from cartilha.functions import as_column

ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
PLAIN_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def format_count(count: Column | str) -> Column:
    """Format an integer with dots as thousands separators, like ``2.200.000``."""
    return translate(format_number(count, 0), ",", ".")


def format_percent(value: Column | str, decimals: int = 1) -> Column:
    """Format a percentage like ``74.2%``, rounding the double's exact value half to even."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return concat(
        call_function("format_number", as_column(value), lit(pattern)), lit("%")
    )


def run_timestamp(as_of: datetime | None = None) -> Column:
    """Return one timestamp for all rows of a query or micro-batch: the current time, or ``as_of`` when reprocessing."""
    return current_timestamp() if as_of is None else lit(as_of)


def format_run_timestamp(pattern: str, as_of: datetime | None = None) -> Column:
    """Format ``run_timestamp`` with ``pattern``, in the session time zone."""
    return date_format(run_timestamp(as_of), pattern)
