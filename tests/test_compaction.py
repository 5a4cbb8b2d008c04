"""Tests for small-file compaction: data preservation, idempotency and crash recovery."""

from datetime import date, datetime
from math import nan
from unittest.mock import patch

import pytest
from pyspark.sql.functions import to_date

from cartilha.plans.history.arrivals import ARRIVAL_DAY, compact_arrivals
from cartilha.sinks import compaction
from cartilha.sources.tables import EVENTS
from tests.support.tables import (
    assert_rows_approx_equal,
    snapshot_data_files,
    create_dataframe,
)

ROWS = [
    (
        number,
        number // 2,
        datetime(2026, 3, 1 + number // 8, 1),
        None,
        1,
        2026,
        None,
        1,
        1,
        nan,
    )
    for number in range(24)
]


@pytest.fixture
def table(spark, tmp_path):
    df = (
        create_dataframe(spark, EVENTS.schema, ROWS)
        .withColumn(ARRIVAL_DAY, to_date("ts_chegada"))
        .coalesce(1)
    )
    df.write.option("maxRecordsPerFile", 1).partitionBy(ARRIVAL_DAY).parquet(
        str(tmp_path / "table")
    )
    return tmp_path / "table"


def test_compacts_closed_partitions_and_skips_latest(spark, table):
    latest_files = snapshot_data_files(table / f"{ARRIVAL_DAY}=2026-03-03")
    partition_stats = compact_arrivals(spark, str(table)).collect()
    expected = [
        (date(2026, 3, 1), True, 8, 4, 0, 7, 8, 1),
        (date(2026, 3, 2), True, 8, 4, 8, 15, 8, 1),
        (date(2026, 3, 3), False, 8, 4, 16, 23, 8, 8),
    ]
    files = snapshot_data_files(table)
    assert_rows_approx_equal([stats[:-2] for stats in partition_stats], expected)
    assert sum(stats.bytes_after for stats in partition_stats) == sum(
        map(len, files.values())
    )
    assert len(files) == 10 and latest_files.items() < files.items()
    assert_rows_approx_equal(spark.read.parquet(str(table)).drop(ARRIVAL_DAY), ROWS)


@pytest.mark.parametrize("file_bytes", [compaction.TARGET_FILE_BYTES, 6000])
def test_compaction_is_idempotent(spark, table, file_bytes):
    for stats in (
        compaction.compact_table(spark, str(table), file_bytes)
        .filter("closed")
        .collect()
    ):
        assert (
            stats.files_after
            <= -(-stats.bytes_before // file_bytes)
            < stats.files_before
        )
    files = snapshot_data_files(table)
    compaction.compact_table(spark, str(table), file_bytes)
    assert snapshot_data_files(table) == files


def test_recovers_partition_after_interrupted_overwrite(spark, table):
    def truncate_partition_and_fail(df, path, partition_column):
        df.limit(0).drop(partition_column).write.mode("overwrite").parquet(
            f"{path}/{partition_column}=2026-03-01"
        )
        raise InterruptedError

    with patch.object(
        compaction, "replace_partitions", truncate_partition_and_fail
    ), pytest.raises(InterruptedError):
        compaction.compact_table(spark, str(table))
    assert_rows_approx_equal(
        compaction.compact_table(spark, str(table)).select("files_after"),
        [(1,), (1,), (8,)],
    )
    assert_rows_approx_equal(spark.read.parquet(str(table)).drop(ARRIVAL_DAY), ROWS)
