from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cartilha.session import build_session
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_data_dir

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SESSION_SETTINGS)
    yield session
    session.stop()


class DataDirs(dict):
    """Data directories keyed by name. Only tests that use the sample data require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        pytest.skip(f"TEST_DATA_DIR is not set, so there is no {name} folder")


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the data directories for report tests: sample tables, small edge-case tables and empty tables."""
    data_dirs = DataDirs(
        odd=write_data_dir(tmp_path_factory.mktemp("odd"), generate_edge_case_tables()),
        empty=write_data_dir(tmp_path_factory.mktemp("empty"), {}),
    )
    if "TEST_DATA_DIR" in os.environ:
        data_dirs["sample"] = str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))
    return data_dirs


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest, folders: dict[str, str]) -> str:
    return folders[request.param]
