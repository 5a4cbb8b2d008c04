"""Batch tokenization that encodes each distinct *segment* only once.

A segment is a word with its leading whitespace, or the punctuation that follows a word. Common byte-level tokenizers
never merge across the end of a word, so a text's token ids are the concatenation of its segments' ids, and most
segments can be served from a cache.
"""

from __future__ import annotations

import json
import os
import re
import string
import struct
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cartilha.llm.vectors import to_binary_array, flatten_strings, lengths_to_offsets
from cartilha.storage import Location

# Token ids in binary columns and in checksums are little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")

MAX_TOKENIZER_BYTES = 64 << 20

# Maximum number of short segments cached per Python worker (about 100 MB).
REMEMBERED_SEGMENTS = 550_000
_MAX_CACHED_SEGMENT_BYTES = 48
_SEGMENTS_PER_CALL = 512

# Normalizer and pre-tokenizer steps for which segments are known to encode independently.
_LOWERCASE = {"type": "Lowercase"}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOCAL_NORMALIZERS = ({"type": "NFC"}, _LOWERCASE, _COLLAPSE_WHITESPACE)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BRACKETED_NAME = re.compile(r"[<\[][\w|/]+[>\]]", re.ASCII)

# Byte-level alphabet: printable Latin-1 bytes map to themselves, the rest to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
BYTE_ALPHABET = "".join(
    chr(byte if byte in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(0x100)
)

# Limited to Latin-1 letters, whose normalization, lowercasing and classification are the same in all Unicode versions.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_ALL_BYTES = np.arange(0x100)
_IS_ASCII_LETTER = np.isin(_ALL_BYTES, list(string.ascii_letters.encode()))
_MAY_START_SEGMENT = np.isin(_ALL_BYTES, list(b' \n.,;:!?)"#$%&*')).tobytes()
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(_ALL_BYTES, (0xC2, 0x80, 0x81, 0x9A, 0xA0))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the URI of a tokenizer file in a local directory, which defaults to ``TOKENIZER_DIR``."""
    return "file:" + os.path.abspath(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    )


def append_end_token(
    ids: np.ndarray, lengths: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document and return the updated token ids and lengths."""
    return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1


def tokens_to_bytes(ids: Sequence[int]) -> bytes:
    """Serialize token ids as ``TOKEN_DTYPE`` bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


def get_component_steps(component: Mapping | None) -> list[Mapping]:
    """List the steps of a normalizer or pre-tokenizer, which may be absent, a single step or a sequence."""
    if component is None:
        return []
    return component.get("normalizers", component.get("pretokenizers", [component]))


class Encoder(ABC):
    """Encodes texts using a tokenizer file's definition, without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._definition = definition
        self._segments_are_independent = _segments_are_independent(config)
        self._lowers_case = _LOWERCASE in get_component_steps(config["normalizer"])
        self._space = (
            ""
            if _WORD_SPLIT in get_component_steps(config["pre_tokenizer"])
            else BYTE_ALPHABET[ord(" ")]
        )
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def broadcast(cls, spark: SparkSession, tokenizer_file: str) -> Broadcast:
        """Load and broadcast an encoder. Each worker reuses it, along with its segment cache, across tasks."""
        file = Location(spark, tokenizer_file)
        if file.size() > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{tokenizer_file} is too large for a tokenizer")
        return spark.sparkContext.broadcast(cls(file.read_text()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of token ids and the token count of each text."""
        content, text_offsets = flatten_strings(texts)
        boundaries = (
            _find_segment_starts(content)
            if self._segments_are_independent
            else np.zeros(len(content) + 1, bool)
        )
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = to_binary_array(content, boundaries).dictionary_encode()
        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids, id_offsets = flatten_strings(
            pa.array(self._encodings(distinct_segments), pa.large_binary()).take(
                segments.indices
            )
        )
        return (
            ids.view(TOKEN_DTYPE),
            np.diff(id_offsets[np.searchsorted(boundaries, text_offsets)])
            // TOKEN_DTYPE.itemsize,
        )

    @abstractmethod
    def _encode_segments(self, segments: Sequence[str]) -> Iterator[bytes]:
        """Yield each segment's token ids as ``TOKEN_DTYPE`` bytes."""

    def _plain_word(self, segment: str) -> str | None:
        """Pre-tokenize a segment of plain letters into a single byte-level word; return None for other segments."""
        if not (self._segments_are_independent and _PLAIN_WORD.fullmatch(segment)):
            return None
        letters = segment.lstrip().lower() if self._lowers_case else segment.lstrip()
        word = (
            letters
            if letters.isascii()
            else letters.encode().decode("latin-1").translate(BYTE_ALPHABET)
        )
        return self._space + word if segment[0] == " " else word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encodings(self, segments: list[bytes]) -> list[bytes]:
        cache = self._remembered
        encodings = list(map(cache.get, segments))
        miss_indices = [
            index for index, encoding in enumerate(encodings) if encoding is None
        ]
        if len(cache) + len(miss_indices) > REMEMBERED_SEGMENTS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(len(cache) // 4):
                cache.popitem()
        texts = [segments[index].decode(errors="replace") for index in miss_indices]
        for index, encoding in zip(
            miss_indices, self._encode_segments(texts), strict=True
        ):
            encodings[index] = encoding
            if (
                len(segments[index]) <= _MAX_CACHED_SEGMENT_BYTES
                and len(cache) < REMEMBERED_SEGMENTS
            ):
                cache[segments[index]] = encoding
        return encodings


class LibraryEncoder(Encoder):
    """Delegates encoding to the ``tokenizers`` library, so it supports any tokenizer file."""

    def _encode_segments(self, segments: Sequence[str]) -> Iterator[bytes]:
        """Encode segments. Plain words bypass the normalizer and pre-tokenizer, which would dominate the runtime."""
        words = list(map(self._plain_word, segments))
        tokenize = self._tokenizer.model.tokenize
        fallback_encodings = self._encode_in_full(
            [segment for segment, word in zip(segments, words) if word is None]
        )
        for word in words:
            yield (
                next(fallback_encodings)
                if word is None
                else tokens_to_bytes([token.id for token in tokenize(word)])
            )

    def _encode_in_full(self, segments: Sequence[str]) -> Iterator[bytes]:
        batch_size = _SEGMENTS_PER_CALL if self._segments_are_independent else 1
        for start in range(0, len(segments), batch_size):
            batch = segments[start : start + batch_size]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            )
            yield from to_binary_array(
                np.array(encoding.ids, TOKEN_DTYPE), lengths_to_offsets(lengths)
            ).to_numpy(zero_copy_only=False)


def _find_segment_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines after known non-whitespace, and of common punctuation after a letter."""
    positions = (
        np.flatnonzero(
            np.frombuffer(content[2:].tobytes().translate(_MAY_START_SEGMENT), bool)
        )
        + 2
    )
    prev_byte = content[positions - 1]
    second_prev_byte = content[positions - 2]
    after_non_whitespace = np.where(
        prev_byte < 0x80,
        (prev_byte > 0x20) & (prev_byte < 0x7F),
        ~_IS_UNICODE_SPACE_BYTE.take(second_prev_byte),
    )
    # Characters with UTF-8 lead byte 0xC3 are letters, except for the multiplication and division signs.
    after_letter = _IS_ASCII_LETTER.take(prev_byte) | (
        (second_prev_byte == 0xC3) & (prev_byte != 0x97) & (prev_byte != 0xB7)
    )
    is_start = np.zeros(len(content) + 1, bool)
    is_start[positions] = np.where(
        content[positions] <= 0x20, after_non_whitespace, after_letter
    )
    return is_start


def _segments_are_independent(config: Mapping) -> bool:
    """Return whether the tokenizer is known to encode segments independently. If not, texts are encoded unsplit."""
    pre_tokenizers = get_component_steps(config["pre_tokenizer"])
    if (
        not pre_tokenizers
        or pre_tokenizers[-1]["type"] != "ByteLevel"
        or pre_tokenizers[-1]["add_prefix_space"]
    ):
        return False
    splits_words = pre_tokenizers[:-1] == (
        [] if pre_tokenizers[-1].get("use_regex", True) else [_WORD_SPLIT]
    )
    may_span_segments = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or not _BRACKETED_NAME.fullmatch(token["content"])
        for token in config["added_tokens"]
    )
    normalizes_locally = all(
        step in _LOCAL_NORMALIZERS for step in get_component_steps(config["normalizer"])
    )
    return (
        splits_words
        and normalizes_locally
        and not may_span_segments
        and not config["model"].get("dropout")
    )
