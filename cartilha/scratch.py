"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate tables written here outlive any executor, so losing one never loses work.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cartilha.storage import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If unset, use the temp folder in local mode and raise otherwise."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder. It is deleted when the application exits."""
    shared_folder = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_folder)
    if cache_key not in _application_folders:
        folder = OwnedFolder(spark, shared_folder, "cartilha")
        folder.remove_on_exit()
        _application_folders[cache_key] = folder.qualified()
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path, which is deleted when the application or the enclosing ``scratch_scope`` exits."""
    return OwnedFolder(spark, _get_parent_folder(spark), label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so it does not accumulate in long-running streams."""
    folder = OwnedFolder(spark, _get_parent_folder(spark), "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, using ``spark`` if given or its own session otherwise.

    This truncates lineage like ``checkpoint()``, but later reads can prune columns and Spark has
    accurate size statistics when deciding whether to broadcast the table.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return (spark or df.sparkSession).read.schema(df.schema).parquet(path)


def _get_parent_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or get_application_folder(spark)
