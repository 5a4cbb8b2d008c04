"""Expected report schemas, which downstream consumers depend on."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartilha.reports import Report

REPORT_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("report_columns.txt").read_text().splitlines()
)


def run_with_schema_check(
    report: Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Run a report, assert that its column names, order and types match the expected schema, and return the result."""
    result = report(spark, data_dir)
    actual_schema = ", ".join(map(" ".join, result.dtypes))
    assert (
        actual_schema == REPORT_SCHEMAS[report.__name__]
    ), f"{report.__name__} has {actual_schema}"
    return result
