"""Encoding documents with a byte-level BPE tokenizer file, and decoding them, without any shuffle.

The ids and texts equal those of the ``tokenizers`` library. Only its normalizer and word splitter are used, so that
the Unicode tables are the same; the distinct words of each batch are then encoded through a trie (``bpe_trie``).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from cartilha.llm.bpe_trie import MergeTable
from cartilha.llm.corpus import select_id_and_text
from cartilha.llm.tasks import (
    Batches,
    map_batches,
    split_batch,
    split_text_batches,
    iter_utf8_bytes,
)
from cartilha.llm.tokenizing import (
    BYTE_ALPHABET,
    Encoder,
    get_component_steps,
    tokens_to_bytes,
)
from cartilha.llm.vectors import to_list_array, lengths_to_offsets

_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(BYTE_ALPHABET)}

_SEGMENTS_PER_TRIE = 30_000
_TOKENS_PER_BATCH = 1 << 19


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per input row: ``doc_id`` and the token ``ids`` of its whole text.

    Null and empty texts have no ids. The text of a special token becomes that token, and none is added. Null ids
    and repeated rows pass through, and other columns are ignored. A file that is not byte-level BPE is refused.
    """
    codec = BpeCodec.broadcast(docs.sparkSession, tokenizer_file)

    def encode_batches(batches: Batches) -> Iterator[Sequence]:
        return (batch.columns for batch in _encode_batches(batches, codec.value))

    return map_batches(
        select_id_and_text(docs), encode_batches, "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per input row: ``doc_id`` and the ``text`` that its ``ids`` spell, special tokens included.

    Null ids and ids outside the vocabulary are skipped, and a null list is the empty text. Bytes that are not UTF-8
    become U+FFFD. If the tokenizer file names no decoder, the text is the tokens' own spellings joined by spaces.
    """
    codec = BpeCodec.broadcast(encoded.sparkSession, tokenizer_file)

    def decode_batches(batches: Batches) -> Iterator[Sequence]:
        return (
            (batch["doc_id"], codec.value.decode(batch["ids"]))
            for batch in _split_token_batches(batches)
        )

    ids = coalesce(col("ids").cast("array<long>"), array()).alias("ids")
    return map_batches(
        encoded.select(col("doc_id").cast("long"), ids),
        decode_batches,
        "doc_id long, text string",
    )


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encode`` and then ``decode`` in one pass, to show what a tokenizer keeps: ``doc_id``, ``ids``, ``decoded``."""
    codec = BpeCodec.broadcast(docs.sparkSession, tokenizer_file)

    def there_and_back(batches: Batches) -> Iterator[Sequence]:
        for batch in _split_token_batches(_encode_batches(batches, codec.value)):
            yield *batch.columns, codec.value.decode(batch["ids"])

    return map_batches(
        select_id_and_text(docs),
        there_and_back,
        "doc_id long, ids array<int>, decoded string",
    )


class BpeCodec(Encoder):
    """Encodes and decodes batches inside a task. Its tables are built there, when first needed."""

    def __init__(self, definition: str):
        super().__init__(definition)
        parsed = json.loads(definition)
        _check_supported(parsed)
        self._added = {
            token["content"]: token["id"] for token in parsed["added_tokens"]
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._decodes_bytes = parsed["decoder"] is not None

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """The text of each non-null list of ids."""
        ids = encoded.flatten().fill_null(-1).to_numpy()
        spellings = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        lengths = encoded.value_lengths().to_numpy()
        if spellings.null_count:
            known_before = lengths_to_offsets(
                spellings.is_valid().to_numpy(zero_copy_only=False)
            )
            spellings = spellings.drop_null()
            lengths = np.diff(known_before[lengths_to_offsets(lengths)])
        texts = pc.binary_join(
            to_list_array(spellings, lengths), b"" if self._decodes_bytes else b" "
        )
        if self._decodes_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in iter_utf8_bytes(texts)],
                pa.string(),
            )
        return texts.view(pa.string())

    def _encode_segments(self, segments: Sequence[str]) -> Iterator[bytes]:
        for start in range(0, len(segments), _SEGMENTS_PER_TRIE):
            split = list(self._split(segments[start : start + _SEGMENTS_PER_TRIE]))
            ids_of = self._merges.encode_words(
                {part for parts in split for part in parts if isinstance(part, str)}
            )
            ids_of.update({token: [token] for token in self._added.values()})
            for parts in split:
                yield tokens_to_bytes(
                    [token for part in parts for token in ids_of[part]]
                )

    def _split(self, segments: Sequence[str]) -> Iterator[list[str | int]]:
        """Each segment as its words, in the byte-level alphabet, and the ids of the added tokens among them."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer is not None else str
        for segment in segments:
            if word := self._plain_word(segment):
                yield [word]
                continue
            parts: list[str | int] = []
            for text in self._added_pattern.split(segment):
                if text in self._added:
                    parts.append(self._added[text])
                else:
                    parts += [
                        word
                        for word, _ in splitter.pre_tokenize_str(normalize(text))
                        if word
                    ]
            yield parts

    @cached_property
    def _merges(self) -> MergeTable:
        model = json.loads(self._definition)["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return MergeTable(
            model["vocab"], merges, BYTE_ALPHABET, model.get("end_of_word_suffix") or ""
        )

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        """What each id decodes to; null for an id that is not in use."""
        vocabulary = json.loads(self._definition)["model"]["vocab"] | self._added
        spellings: list[bytes | None] = [None] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            as_bytes = self._decodes_bytes and _CHAR_TO_BYTE.keys() >= set(token)
            spellings[number] = (
                bytes(map(_CHAR_TO_BYTE.get, token)) if as_bytes else token.encode()
            )
        return pa.array(spellings, pa.binary())


def _encode_batches(batches: Batches, codec: BpeCodec) -> Batches:
    for batch in split_text_batches(batches):
        ids, lengths = codec.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids.astype(np.int32), lengths),
            }
        )


def _split_token_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield from split_batch(
            batch, batch["ids"].value_lengths().to_numpy(), _TOKENS_PER_BATCH
        )


def _check_supported(definition: Mapping) -> None:
    model = definition["model"]
    splitting = get_component_steps(definition["pre_tokenizer"])
    decoder = definition["decoder"]
    if (
        model.get("type") != "BPE"
        or not splitting
        or splitting[-1]["type"] != "ByteLevel"
    ):
        raise ValueError("The tokenizer is not byte-level BPE")
    token_options = [
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if definition["normalizer"] else []),
    ]
    unsupported = [
        *(
            name
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(name)
        ),
        *(
            name
            for name in token_options
            if any(token[name] for token in definition["added_tokens"])
        ),
        *(
            [f"decoder {decoder['type']}"]
            if decoder and decoder["type"] != "ByteLevel"
            else []
        ),
    ]
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")
