"""Pack tokenized documents into fixed-capacity training sequences using bounded-space online best-fit.

Only documents longer than a sequence are split. The pieces are hash-partitioned into evenly sized shards, so no source
or group of duplicates causes skew, and each shard is streamed through a packer with a fixed number of open bins.
A shard is processed in runs sorted by descending length: long pieces open bins, and short ones then fill them.
The packer only reads lengths; its layout is joined back to the materialized pieces, so tokens never pass through it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cartilha.llm.corpus import select_id_and_text, from_keyed_rows
from cartilha.llm.tasks import Batches, map_batches, stored, split_text_batches
from cartilha.llm.tokenizing import LibraryEncoder, append_end_token
from cartilha.llm.vectors import to_binary_array, lengths_to_offsets, concat_ranges
from cartilha.operators.joins import lookup

SEQUENCE_CAPACITY = 2048
MAX_OPEN_BINS = 1024

# At this size, fewer than one sequence in several thousand is left unfilled at the end of a shard.
SHARD_PIECES = 16_384
# Maximum number of shards a task sorts and packs, regardless of the session's shuffle partition count.
SHARDS_PER_TASK = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``tokens`` (little-endian unsigned 32-bit ids). A null or empty text gives one piece containing only
    ``end_id``. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    encoder = LibraryEncoder.broadcast(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(batches: Batches) -> Iterator[Sequence]:
        for batch in split_text_batches(batches):
            token_ids, document_lengths = append_end_token(
                *encoder.value.encode(batch["text"]), end_id
            )
            piece_counts = -(-document_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            starts = piece_indices * capacity
            lengths = np.minimum(document_lengths[doc_indices] - starts, capacity)
            yield batch["doc_id"].take(
                doc_indices
            ), piece_indices, starts, lengths, to_binary_array(
                token_ids, lengths_to_offsets(lengths)
            )

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, tokens binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, open_bins: int = MAX_OPEN_BINS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. A sequence's pieces are contiguous from offset 0.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. All columns are carried through, so drop ``tokens`` first
    if only the layout is needed; existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows are placed
    separately. Pieces whose length is null, negative or above ``capacity`` get nulls. The layout is independent of row
    order and partitioning, except that identical pieces may swap positions. However, if a piece has enough duplicates
    to double a shard's size, that shard is redistributed across all shards in a way that depends on row order.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be at least 1")
    piece_hash = xxhash64("doc_id", "piece", "length")
    length = col("length").cast("long")
    row_id = monotonically_increasing_id().alias("number")
    indexed_pieces = stored(
        pieces.select(
            struct("*").alias("row"), length, piece_hash.alias("draw"), row_id
        ),
        "pieces",
    )
    num_pieces = indexed_pieces.count()
    num_shards = max(1, math.ceil(num_pieces / SHARD_PIECES))
    num_runs = max(1, math.ceil(num_pieces / num_shards / (2 * open_bins)))
    num_tasks = max(
        min(num_shards, pieces.sparkSession.sparkContext.defaultParallelism),
        math.ceil(num_shards / SHARDS_PER_TASK),
    )
    sorted_pieces = (
        _assign_shards(indexed_pieces, num_shards)
        .select("number", "length", "draw", "shard")
        .repartitionById(num_tasks, pmod("shard", lit(num_tasks)).cast("int"))
        .sortWithinPartitions(
            "shard", pmod(xxhash64("draw"), lit(num_runs)), desc("length"), "draw"
        )
    )

    def pack_partition(batches: Batches) -> Iterator[Sequence]:
        bins, current_shard = None, None
        for batch in batches:
            sequence_ids = [None] * len(batch)
            offsets = [None] * len(batch)
            for row_index, (shard, size) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    bins = OpenBins(capacity, open_bins)
                    current_shard = shard
                if size is not None and 0 <= size <= capacity:
                    bin_id, offsets[row_index] = bins.place(size)
                    sequence_ids[row_index] = bin_id * num_shards + shard
            yield batch["number"], sequence_ids, offsets

    layout = stored(
        map_batches(
            sorted_pieces, pack_partition, "number long, sequence_id long, offset long"
        ),
        "layout",
    )
    packed_pieces = indexed_pieces.join(layout.hint("merge"), "number")
    return from_keyed_rows(
        packed_pieces, {name: col(name) for name in ("sequence_id", "offset")}
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``sequence_id``, ``tokens``, and ``pieces`` for attention masks."""
    contents = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "tokens"))
    )
    tokens = aggregate(
        "contents", lit(b""), lambda acc, piece: concat(acc, piece["tokens"])
    )
    pieces = transform("contents", lambda piece: piece.dropFields("tokens"))
    sequences = (
        packed_pieces.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(contents.alias("contents"))
    )
    return sequences.select(
        "sequence_id", tokens.alias("tokens"), pieces.alias("pieces")
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins. Bit ``s`` of a bitset is set if one has exactly ``s`` free slots."""

    def __init__(self, capacity: int, limit: int):
        self._capacity, self._limit = capacity, limit
        self._free_spaces = 0
        self._bins_with: dict[int, list[int]] = defaultdict(list)
        self._open = self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the fullest bin with enough space, and return the bin id and the piece's offset.

        If no bin has enough space, open a new one, first closing the fullest bin if the limit has been reached.
        """
        if candidate_mask := self._free_spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(self._free_spaces)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if remaining := free_space - length:
            self._bins_with[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bin_id = self._bins_with[free_space].pop()
        if not self._bins_with[free_space]:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def _assign_shards(pieces: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column. Duplicate pieces hash to the same shard, so rows in skewed shards are rehashed by row id."""
    shard = pmod("draw", lit(num_shards))
    pieces = pieces.withColumn("shard", shard)
    skewed_shards = (
        pieces.groupBy("shard").count().filter(col("count") > 2 * SHARD_PIECES)
    )
    if skewed_shards.isEmpty():
        return pieces
    piece_hash = when(isnull("count"), col("draw")).otherwise(xxhash64("number"))
    return (
        lookup(pieces, skewed_shards, "shard")
        .withColumn("draw", piece_hash)
        .withColumn("shard", shard)
    )
