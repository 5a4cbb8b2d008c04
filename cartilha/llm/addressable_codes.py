"""Directly addressable codes (DACs): a variable-length encoding of unsigned 32-bit integers with random access.

Each value is split into chunks, least significant bits first, and level ``n`` stores the ``n``-th chunk of every value
that has one. A level's continuation bitmap marks the values that have another chunk, and a value's rank (the number
of set bits before it) is its index in the next level. A rank directory stores the rank at the start of every block
of the bitmap.

Layout, little-endian: the number of values in each level (8 bytes each); then, for each non-empty level, its
chunks and, unless it is the last non-empty level, its bitmap and its rank directory (4 bytes per block).
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Chunk width per level, a byte or a nibble. Token ids of up to 8, 12 and 16 bits use one, two and three levels.
CHUNK_BITS = (8, 4, 4, 8, 8)
BLOCK_BITS = 512

_HEADER = struct.Struct(f"<{len(CHUNK_BITS)}Q")
_BLOCK_BYTES = BLOCK_BITS // 8
_RANK_DTYPE = np.dtype("<u4")


def encode_values(values: np.ndarray) -> bytes:
    """Encode an array of unsigned 32-bit integers as DAC bytes. The array must have fewer than 2**32 elements."""
    counts, sections = [], []
    for bits in CHUNK_BITS:
        counts.append(len(values))
        chunks = (values & ((1 << bits) - 1)).astype(np.uint8)
        if bits == 4:
            chunks = np.pad(chunks, (0, len(chunks) % 2))
            chunks = chunks[0::2] | (chunks[1::2] << 4)
        sections.append(chunks)
        values = values >> bits
        has_next_chunk = values != 0
        values = values.compress(has_next_chunk)
        if len(values):
            bitmap = np.packbits(
                np.pad(has_next_chunk, (0, -len(has_next_chunk) % BLOCK_BITS)),
                bitorder="little",
            )
            block_popcounts = (
                np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
            )
            sections += bitmap, (np.cumsum(block_popcounts) - block_popcounts).astype(
                _RANK_DTYPE
            )
    return _HEADER.pack(*counts) + b"".join(section.tobytes() for section in sections)


class _LevelLayout(NamedTuple):
    values: int
    bits: int
    shift: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DacReader:
    """Reads DAC-encoded values through a ``read(offset, size)`` callable, such as ranged reads of a file."""

    def __init__(self, read: Callable[[int, int], bytes]):
        self._read = read
        self._levels: list[_LevelLayout] = []
        offset, shift = _HEADER.size, 0
        for count, bits in zip(
            filter(None, _HEADER.unpack(read(0, _HEADER.size))), CHUNK_BITS
        ):
            num_blocks = (count + BLOCK_BITS - 1) // BLOCK_BITS
            bitmap_offset = offset + (count * bits + 7) // 8
            ranks_offset = bitmap_offset + num_blocks * _BLOCK_BYTES
            self._levels.append(
                _LevelLayout(count, bits, shift, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + num_blocks * _RANK_DTYPE.itemsize
            shift = shift + bits

    def __len__(self) -> int:
        return self._levels[0].values if self._levels else 0

    def __getitem__(self, index: int) -> int:
        """Decode only the value at ``index``, reading one chunk, one bitmap block and one rank per level."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = 0
        for level in self._levels:
            byte_offset, bit_offset = divmod(index * level.bits, 8)
            value |= (self._number(level.chunks_at + byte_offset, 1) >> bit_offset) % (
                1 << level.bits
            ) << level.shift
            if level is self._levels[-1]:
                break
            block, index_in_block = divmod(index, BLOCK_BITS)
            flags = self._number(level.bitmap_at + block * _BLOCK_BYTES, _BLOCK_BYTES)
            if not flags >> index_in_block & 1:
                break
            rank = self._number(
                level.ranks_at + block * _RANK_DTYPE.itemsize, _RANK_DTYPE.itemsize
            )
            index = rank + (flags % (1 << index_in_block)).bit_count()
        return value

    def to_numpy(self) -> np.ndarray:
        """Decode all values as little-endian unsigned 32-bit integers."""
        values = np.empty(0, "<u4")
        for level in reversed(self._levels):
            chunks = self._bytes(level.chunks_at, level.bitmap_at)
            if level.bits == 4:
                chunks = np.column_stack((chunks & 0xF, chunks >> 4)).ravel()
            high_bits = values
            values = chunks[: level.values].astype("<u4")
            if len(high_bits):
                has_next_chunk = np.unpackbits(
                    self._bytes(level.bitmap_at, level.ranks_at), bitorder="little"
                ).view(bool)
                values[np.flatnonzero(has_next_chunk)] |= high_bits << level.bits
        return values

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read(start, end - start), np.uint8)
