"""Path escaping and filesystem access for Spark tasks that work on individual files."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace

from cartilha.shipping import ship_library
from cartilha.storage import Location

# Marks a directory that was extracted from an archive, with its file paths escaped by ``escape_path``.
ESCAPED_NAMES_MARKER = "_escaped_names"

# Matches what must be escaped: "%", a colon, an empty segment, or a leading "_" or "." that would hide a file.
_UNSAFE_PATH_PATTERN = re.compile(r"[%:]|(?<![^/])[_./]|/\Z")
_ESCAPES = {"/": "%2F", ":": "%3A", "_": "%5F", ".": "%2E", "%": "%25"}


def escape_path(path: str) -> str:
    """Escape an archived file's relative path so that it is visible to Spark and cannot traverse outside its root."""
    return _UNSAFE_PATH_PATTERN.sub(lambda match: _ESCAPES[match.group()], path)


def original_file_name(spark: SparkSession, root: str, path: Column) -> Column:
    """Return ``path``, unescaped if ``root`` was extracted from an archive and unchanged otherwise."""
    if Location(spark, root).child(ESCAPED_NAMES_MARKER).exists():
        for character, escape in _ESCAPES.items():
            path = replace(path, lit(escape), lit(character))
    return path


def get_task_filesystem(spark: SparkSession, root: str) -> tuple[FileSystem, str]:
    """Ship the library to executors and return an Arrow filesystem for tasks, along with the path of ``root`` on it."""
    ship_library(spark)
    uri = re.sub(r"\As3[an]:", "s3:", Location(spark, root).qualified())
    filesystem, path = FileSystem.from_uri(quote(uri, safe=":/@"))
    return filesystem, path.rstrip("/")
