"""Data quality checks, evaluated together in a single pass over the table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
)

from cartilha.functions.numbers import nan_to_null


@dataclass(frozen=True)
class Check:
    """A named aggregate that counts violations."""

    name: str
    violations: Column


@dataclass(frozen=True)
class ValueRange:
    """Inclusive bounds for a numeric column; ``None`` leaves that side unbounded."""

    column: str
    low: float | None = None
    high: float | None = None
    allow_missing: bool = True


def expect_condition(name: str, condition: Column) -> Check:
    """Check that every row satisfies ``condition``. A null result counts as a violation."""
    return Check(name, count_if(~coalesce(condition, lit(False))))


def expect_not_null(name: str, column: str) -> Check:
    """Check that the column has no nulls."""
    return expect_condition(name, col(column).isNotNull())


def expect_non_negative(name: str, column: str) -> Check:
    """Check that every value is at least 0. Null and NaN count as violations."""
    return expect_condition(name, nan_to_null(column) >= 0)


def expect_values_in(name: str, column: str, values: Iterable[str]) -> Check:
    """Check that every value exactly matches one of ``values``. Nulls count as violations."""
    return expect_condition(name, col(column).isin(list(values)))


def unique(name: str, keys: Sequence[str]) -> Check:
    """Check that ``keys`` are unique. Each duplicate after a key's first row is a violation; nulls compare equal."""
    return Check(name, count("*") - count_distinct(struct(*keys)))


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Run the checks and return ``check_name``, ``violations`` and ``passed`` per check, or per ``by`` group and check.

    Each row also includes the overall quality gate result: ``score`` is the percentage of checks that passed, and
    ``approved`` is true only if all passed. An empty table passes all checks.
    """
    if not checks:
        raise ValueError("Give at least one check.")
    results = [
        struct(lit(c.name).alias("check_name"), c.violations.alias("violations"))
        for c in checks
    ]
    num_passed = size(F.filter("results", lambda result: result["violations"] == 0))
    return (
        df.groupBy(*by)
        .agg(array(*results).alias("results"))
        .select(*by, num_passed.alias("passes"), inline("results"))
        .select(
            *by,
            "check_name",
            "violations",
            (col("violations") == 0).alias("passed"),
            (col("passes") * 100.0 / len(checks)).alias("score"),
            (col("passes") == len(checks)).alias("approved"),
        )
    )


def check_value_ranges(df: DataFrame, value_ranges: Sequence[ValueRange]) -> DataFrame:
    """Return one row per column with its counts of missing, too-low and too-high values and whether it passed."""

    def summarize_range(value_range: ValueRange) -> Column:
        value = nan_to_null(value_range.column)
        missing = count_if(value.isNull())
        too_low = count_if(value < lit(value_range.low))
        too_high = count_if(value > lit(value_range.high))
        violations = too_low + too_high + (0 if value_range.allow_missing else missing)
        return struct(
            lit(value_range.column).alias("column_name"),
            missing.alias("missing"),
            too_low.alias("too_low"),
            too_high.alias("too_high"),
            violations.alias("violations"),
            (violations == 0).alias("passed"),
        )

    return df.agg(array(*map(summarize_range, value_ranges)).alias("tallies")).select(
        inline("tallies")
    )
