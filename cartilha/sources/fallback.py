"""Read a table from the first usable location in a list of fallbacks."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cartilha.errors import MissingTableError
from cartilha.sources.parquet import read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FallbackReadResult:
    """The rows read, the name of their source location, and the reason each earlier location was skipped."""

    rows: DataFrame
    source: str | None
    passed_over: dict[str, str]


def read_first_usable(
    spark: SparkSession,
    locations: Mapping[str, str],
    empty_schema: str | None = None,
    binding: Collection[str] = (),
) -> FallbackReadResult:
    """Try the named URIs in order and return the first table that can be read in full.

    Locations in ``binding`` are authoritative: if one exists but is unreadable, no further fallback is tried.
    If no location is usable, raise ``MissingTableError``, or return an empty table if ``empty_schema`` is set.
    """
    skip_reasons = {}
    for name, uri in locations.items():
        try:
            df = read_table(spark, uri)
            # Spark reads lazily, so force a full scan to detect corrupt files here rather than in the caller's query.
            df.write.format("noop").mode("append").save()
            return FallbackReadResult(df, name, skip_reasons)
        except MissingTableError:
            skip_reasons[name] = "missing"
        except (PySparkException, Py4JJavaError) as error:
            skip_reasons[name] = f"unreadable: {_first_error_line(error)}"
        log.warning("Cannot use %s at %s: %s", name, uri, skip_reasons[name])
        if name in binding and skip_reasons[name] != "missing":
            break
    if empty_schema is None:
        raise MissingTableError(
            ", ".join(
                f"{locations[name]} ({reason})" for name, reason in skip_reasons.items()
            )
        )
    return FallbackReadResult(
        spark.createDataFrame([], empty_schema).limit(0), None, skip_reasons
    )


def _first_error_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.partition("\n")[0]
