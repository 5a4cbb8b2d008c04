"""Store a tokenized corpus as binary files that support random access to individual tokens.

The output directory contains one ``.dac`` file per task and a Parquet ``manifest``. Each file is a sequence of
*blocks*, and each block holds the tokens for a few megabytes of complete documents. Block layout (little-endian):

- the magic bytes ``DAC1`` and the document count (4 bytes);
- for each document, its id (8 bytes), a null flag for the id (1 byte) and its token count (4 bytes);
- the tokens, encoded as directly addressable codes (``addressable_codes``).

The manifest records each block's location and starting token offset. It is written last, and every task attempt
writes to a unique file, so partial output from a lost executor is never read.
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    sequence,
    spark_partition_id,
    xxhash64,
)

from cartilha.llm.addressable_codes import DacReader, encode_values
from cartilha.llm.corpus import select_id_and_text
from cartilha.llm.tasks import Batches, map_batches, stored, split_text_batches
from cartilha.llm.tokenizing import LibraryEncoder, append_end_token
from cartilha.llm.vectors import to_binary_array, lengths_to_offsets
from cartilha.operators.ordering import with_prefix_sums
from cartilha.sources.files import get_task_filesystem
from cartilha.storage import Location, join_path

MANIFEST = "manifest"

_MAGIC = b"DAC1"
_HEADER = struct.Struct("<4sI")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("no_id", "?"), ("n_tokens", "<u4")])

_BLOCKS_PER_TASK = 16
_TOKENS_PER_RANGE = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each document, append ``end_id``, and write the tokens to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ids sort last, and ties on ``doc_id`` are broken by the text
    hash. Duplicate rows are preserved and other columns are ignored. Empty input produces an empty manifest.
    Raises ``FileExistsError`` if the directory is not empty.
    """
    spark = docs.sparkSession
    output_location = Location(spark, path)
    if next(output_location.names(), None) is not None:
        raise FileExistsError(path)
    encoder = LibraryEncoder.broadcast(spark, tokenizer_file)
    output_location.make_folder()
    filesystem, base_dir = get_task_filesystem(spark, path)

    def write_partition(batches: Batches) -> Iterator[Sequence]:
        text_batches = split_text_batches(batches)
        if (first_batch := next(text_batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.dac"
        with filesystem.open_output_stream(join_path(base_dir, file_name)) as file:
            for block_index, batch in enumerate(chain([first_batch], text_batches)):
                token_ids, lengths = append_end_token(
                    *encoder.value.encode(batch["text"]), end_id
                )
                byte_offset = file.tell()
                file.write(_block(batch["doc_id"], lengths, token_ids))
                yield [partition_id << 32 | block_index], [file_name], [byte_offset], [
                    len(token_ids)
                ]

    # Use the input partition id as the last sort key so that heavily duplicated rows are spread across partitions.
    sort_keys = asc_nulls_last("doc_id"), "tag", "origin"
    docs_df = select_id_and_text(docs).withColumns(
        {"tag": xxhash64("text"), "origin": spark_partition_id()}
    )
    docs_df = (
        docs_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    blocks_df = stored(
        map_batches(
            docs_df,
            write_partition,
            "block long, file string, byte_offset long, n_tokens long",
        ),
        "blocks",
    )
    with_prefix_sums(blocks_df, [], "block", {"start": "n_tokens"}).drop(
        "block"
    ).write.parquet(join_path(path, MANIFEST))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` is the document's token offset in the corpus. ``tokens`` holds little-endian unsigned 32-bit ids.
    """
    filesystem, base_dir = get_task_filesystem(spark, path)

    def read_partition(batches: Batches) -> Iterator[Sequence]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(join_path(base_dir, entry["file"])) as file:
                block = TokenBlock(file, entry["byte_offset"])
                documents, token_ids = block.documents(), block.tokens.to_numpy()
            offsets = lengths_to_offsets(documents["n_tokens"])
            doc_ids = pa.array(
                documents["doc_id"].copy(), mask=documents["no_id"].copy()
            )
            yield doc_ids, entry["start"] + offsets[:-1], np.diff(
                offsets
            ), to_binary_array(token_ids, offsets)

    manifest_df = spark.read.parquet(join_path(path, MANIFEST))
    num_blocks = manifest_df.count()
    num_partitions = max(
        1,
        min(num_blocks, spark.sparkContext.defaultParallelism),
        math.ceil(num_blocks / _BLOCKS_PER_TASK),
    )
    return map_batches(
        manifest_df.repartition(num_partitions),
        read_partition,
        "doc_id long, start long, n_tokens long, tokens binary",
    )


def lookup_tokens(positions_df: DataFrame, path: str) -> DataFrame:
    """Look up tokens by corpus position, returning ``position`` and ``token`` for each input row.

    Each lookup reads only a few bytes. The token is null if the position is null or out of range.
    """
    spark = positions_df.sparkSession
    filesystem, base_dir = get_task_filesystem(spark, path)

    def lookup_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in batches:
            tokens = []
            for (file_name, byte_offset), block_rows in groupby(
                batch.to_pylist(), itemgetter("file", "byte_offset")
            ):
                if file_name is None:
                    tokens += [None for _ in block_rows]
                    continue
                with filesystem.open_input_file(join_path(base_dir, file_name)) as file:
                    token_reader = TokenBlock(file, byte_offset).tokens
                    tokens += [
                        token_reader[row["position"] - row["start"]]
                        for row in block_rows
                    ]
            yield batch["position"], tokens

    position = col("position")
    start = col("start")
    end = col("start") + col("n_tokens")
    range_ids = explode(
        sequence(floor(start / _TOKENS_PER_RANGE), floor((end - 1) / _TOKENS_PER_RANGE))
    )
    blocks_df = spark.read.parquet(join_path(path, MANIFEST)).withColumn(
        "range", range_ids
    )
    join_condition = (
        (floor(position / _TOKENS_PER_RANGE) == col("range"))
        & (position >= start)
        & (position < end)
    )
    joined_df = (
        positions_df.select(position.cast("long"))
        .join(blocks_df, join_condition, "left")
        .sortWithinPartitions("position")
    )
    return map_batches(joined_df, lookup_partition, "position long, token long")


class TokenBlock:
    """Reader for one block of an open token file. ``tokens[i]`` reads the block's ``i``-th token."""

    def __init__(self, file: pa.NativeFile, byte_offset: int):
        magic, num_docs = _HEADER.unpack(file.read_at(_HEADER.size, byte_offset))
        if magic != _MAGIC:
            raise ValueError(f"No token block starts at byte {byte_offset}")
        self._file = file
        self._index_at = byte_offset + _HEADER.size
        self._index_size = num_docs * _DOCUMENT_DTYPE.itemsize
        codes_offset = self._index_at + self._index_size
        self.tokens = DacReader(
            lambda offset, size: file.read_at(size, codes_offset + offset)
        )

    def documents(self) -> np.ndarray:
        """Return the block's documents in order, as a structured array of ``doc_id``, ``no_id`` and ``n_tokens``."""
        return np.frombuffer(
            self._file.read_at(self._index_size, self._index_at), _DOCUMENT_DTYPE
        )


def _block(doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray) -> bytes:
    documents = np.empty(len(lengths), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["no_id"] = doc_ids.is_null().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = lengths
    return (
        _HEADER.pack(_MAGIC, len(documents))
        + documents.tobytes()
        + encode_values(token_ids)
    )
