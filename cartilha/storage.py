"""File system helpers that use the session's Hadoop configuration, so they support any URI that Spark can read."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([base_path.rstrip("/"), *parts])


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def child(self, name: str) -> Location:
        """Return the location of ``name`` inside this directory."""
        return Location(self._spark, join_path(self.path, name))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, such as ``file:/lake/gold``."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this is a file rather than a directory."""
        return self._fs.isFile(self._path)

    def file_version(self) -> str | None:
        """Return a fingerprint of path, size and mtime; None for a directory, whose contents can change undetected."""
        status = self._fs.getFileStatus(self._path)
        return (
            f"{self.qualified()} {status.getLen()} {status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> Iterator[str]:
        """Yield the names of this directory's direct children. For large listings see ``sources.inventory``."""
        if self.exists():
            entries = self._fs.listStatusIterator(self._path)
            while entries.hasNext():
                yield entries.next().getPath().getName()

    def holds_only(self, pattern: str) -> bool:
        """Return whether every name in this directory matches a Hadoop glob pattern. Matching runs in the JVM."""
        glob_filter = self._spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        return len(self._fs.listStatus(self._path, glob_filter)) == len(
            self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small UTF-8 file with the same guarantees as ``create_bytes``."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small file atomically. An existing file is never overwritten."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._path.getParent().suffix(f"/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.path)


class OwnedFolder(Location):
    """A uniquely named directory that contains only this run's output, so this run can safely delete it."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        super().__init__(spark, join_path(parent_dir, self.name))

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion when the Spark application's JVM exits."""
        self.make_folder()
        self._fs.deleteOnExit(self._path)
