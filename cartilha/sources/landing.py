"""Extract an archive table, which stores one source file per row, to the filesystem."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws

from cartilha.functions import as_column
from cartilha.sources.files import (
    ESCAPED_NAMES_MARKER,
    escape_path,
    get_task_filesystem,
)


def unpack_files(archive: DataFrame, root: str, path: Column | str = "caminho") -> None:
    """Write each row's ``conteudo`` to ``path`` under ``root``, in parallel. Task retries are idempotent."""
    filesystem, base_path = get_task_filesystem(archive.sparkSession, root)
    filesystem.create_dir(base_path)
    filesystem.open_output_stream(f"{base_path}/{ESCAPED_NAMES_MARKER}").close()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["conteudo"]):
                target_path = f"{base_path}/{escape_path(name)}"
                filesystem.create_dir(target_path.rpartition("/")[0])
                with filesystem.open_output_stream(
                    target_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    paths_df = archive.select(as_column(path).alias("path"), "conteudo").mapInArrow(
        write_files, "path string"
    )
    paths_df.write.format("noop").mode("append").save()


def unpack_by_source(archive: DataFrame, raw_root: str) -> None:
    """Extract the archive into the raw data layout, writing each file to ``<raw_root>/<fonte>/<caminho>``."""
    unpack_files(archive, raw_root, concat_ws("/", "fonte", "caminho"))
