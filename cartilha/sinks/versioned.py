"""Versioned tables with atomic commits and snapshot reads.

Data folders are immutable. A small commit file in ``_versions`` lists the folders that make up the
table, and creating that file commits the version, so a job that fails at any point leaves the
previous version intact. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartilha.errors import MissingTableError
from cartilha.operators.key_ranges import sort_by_key
from cartilha.storage import Location, OwnedFolder, join_path

# A writer retains this many of its own versions so that in-flight queries on them can finish.
KEPT_VERSIONS = 20

STAGED_NUMBER = "number"


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``progress`` maps each kind of input to the last load or micro-batch applied."""

    number: int
    folders: list[str]
    schema: dict
    progress: dict[str, int]


class VersionedTable:
    """A Parquet table that is updated through atomic commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._data = join_path(path, "data")
        self._own_folders: dict[str, OwnedFolder] = {}
        self._own_versions: deque[Version] = deque()

    @cached_property
    def current(self) -> Version | None:
        """The latest version as of first access, or the version this instance last committed."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing the log.
        upper_bound = 1
        while self._log_file(upper_bound - 1).exists():
            upper_bound *= 2
        count = bisect_left(
            range(upper_bound - 1),
            True,
            key=lambda number: not self._log_file(number).exists(),
        )
        return self._version(count - 1) if count else None

    @property
    def folders(self) -> list[str]:
        """The data folders of the current version, oldest first."""
        return self.current.folders if self.current else []

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current is not None

    def progress(self, kind: str) -> int | None:
        """Return the ID of the last committed batch for this kind of input."""
        return self.current.progress.get(kind) if self.current else None

    def has_applied(self, kind: str, batch_id: int) -> bool:
        """Return whether the batch is already committed. Assumes batches arrive in ascending ID order."""
        last_batch_id = self.progress(kind)
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the current version, or only the given data folders."""
        if self.current is None:
            raise MissingTableError(self.path)
        reader = self.spark.read.schema(StructType.fromJson(self.current.schema))
        selected_folders = self.folders if folders is None else folders
        return reader.parquet(*map(self.folder_path, selected_folders))

    def folder_path(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return join_path(self._data, folder)

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new, uncommitted data folder and return the folder's name."""
        folder = OwnedFolder(self.spark, self._data, "part")
        df.write.partitionBy(*partition_by).parquet(folder.path)
        self._own_folders[folder.name] = folder
        return folder.name

    def stage_each(
        self, df: DataFrame, batch_id_col: Column, keys: Sequence[str] = ()
    ) -> dict[int, str]:
        """Stage many loads or editions in one pass, returning a data folder per non-null batch ID in ascending order.

        Each batch is sorted by ``keys``, if given.
        """
        batches_df = df.withColumn(STAGED_NUMBER, batch_id_col).filter(
            batch_id_col.isNotNull()
        )
        folder = self.stage(
            sort_by_key(batches_df, keys, [STAGED_NUMBER]) if keys else batches_df,
            [STAGED_NUMBER],
        )
        partitions = [
            name
            for name in Location(self.spark, self.folder_path(folder)).names()
            if "=" in name
        ]
        return dict(
            sorted(
                (int(name.partition("=")[2]), join_path(folder, name))
                for name in partitions
            )
        )

    def commit(
        self, folders: Sequence[str], schema: StructType, **progress: int
    ) -> None:
        """Atomically commit ``folders`` as the table's contents, together with ``progress``."""
        number, previous_progress = (
            (self.current.number + 1, self.current.progress)
            if self.current
            else (0, {})
        )
        version = Version(
            number, list(folders), schema.jsonValue(), {**previous_progress, **progress}
        )
        self._log_file(number).create_text(json.dumps(asdict(version)))
        self.current = version
        self._own_versions.append(version)
        if len(self._own_versions) > KEPT_VERSIONS:
            self._expire(self._own_versions.popleft())

    def replace(self, df: DataFrame, **progress: int) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.commit([self.stage(df)], df.schema, **progress)

    def superseded(self) -> list[str]:
        """Return the paths of data folders, from any run, not referenced by the last ``KEPT_VERSIONS`` versions.

        A writer deletes only the folders it wrote. The returned paths can be vacuumed while no writer is running.
        """
        count = self.current.number + 1 if self.current else 0
        retained_versions = map(
            self._version, range(max(0, count - KEPT_VERSIONS), count)
        )
        in_use = {
            folder.partition("/")[0]
            for version in retained_versions
            for folder in version.folders
        }
        return sorted(
            self.folder_path(name)
            for name in Location(self.spark, self._data).names()
            if name not in in_use
        )

    def _version(self, number: int) -> Version:
        metadata = json.loads(self._log_file(number).read_text())
        return Version(
            **{field.name: metadata[field.name] for field in fields(Version)}
        )

    def _log_file(self, number: int) -> Location:
        return Location(self.spark, join_path(self.path, "_versions", str(number)))

    def _expire(self, version: Version) -> None:
        """Delete the folders written by this instance that only ``version`` still references."""
        in_use = {
            folder for retained in self._own_versions for folder in retained.folders
        }
        for folder in set(version.folders) - in_use:
            if folder in self._own_folders:
                self._own_folders.pop(folder).remove()
