"""Report discovery. A report is a function ``(spark, data_dir) -> DataFrame`` that runs over a data folder."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cartilha import plans, streaming

Report = Callable[[SparkSession, str], DataFrame]


def get_all_reports() -> dict[str, Report]:
    """Return all reports, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_report_sql(report: Report) -> str | None:
    """Return the equivalent DuckDB query stored next to the report's module, or None if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(report)).with_name(f"{report.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
