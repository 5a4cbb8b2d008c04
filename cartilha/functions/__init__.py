"""Column expressions. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit


def as_column(column: Column | str) -> Column:
    """Return a ``Column`` given a column or its name, as Spark's built-in functions accept."""
    return col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Return the column with exactly this name, quoting it so that dots and backticks are taken literally."""
    return col("`" + name.replace("`", "``") + "`")


def all_not_null(*columns: Column | str) -> Column:
    """Return true when no column is null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    condition = lit(True)
    for column in columns:
        condition &= as_column(column).isNotNull()
    return condition
