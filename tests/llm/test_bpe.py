"""Tests for BPE encoding and decoding, using the tokenizers library on unsegmented text as the reference."""

import json
from functools import cache
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cartilha.llm import bpe, tokenizing
from cartilha.llm.bpe_trie import MergeTable
from cartilha.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from cartilha.llm.tokenizing import LibraryEncoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    library_ids,
    random_text,
    sha256,
    read_stored_rows,
    table,
    tokenizer,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
parametrize_encoders = pytest.mark.parametrize("kind", [bpe.BpeCodec, LibraryEncoder])

EDGE_CASE_CHARS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000\u0301",
    *"aAséÀßÿ×÷1.!İΣ😀",
]
EDGE_CASE_CHARS += ["'s", "'ll", "<|endoftext|>", "<|", "  "]
TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=14
).map("".join)


@cache
def encoder(kind, name):
    return kind(tokenizer(name).to_str())


def encode_all(text_encoder, texts):
    ids, lengths = text_encoder.encode(pa.array(["left out", *texts])[1:])
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths))[:-1]]


@parametrize_tokenizers
@parametrize_encoders
@settings(deadline=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=6))
def test_segmented_encoding_matches_full_text_encoding(kind, name, texts):
    assert encode_all(encoder(kind, name), texts) == [
        library_ids(name, text) for text in texts
    ]


@parametrize_tokenizers
def test_encodes_repeated_characters_and_vocab_token_pairs(name):
    vocab_tokens = Random(1).sample(sorted(tokenizer(name).get_vocab()), 6000)
    texts = [character * length for character in "a=!.é" for length in range(1, 70)]
    texts += [
        "".join(pair).replace("</w>", "").replace("Ġ", "")
        for pair in zip(vocab_tokens, vocab_tokens[1:])
    ]
    assert encode_all(encoder(bpe.BpeCodec, name), texts) == [
        library_ids(name, text) for text in texts
    ]


@parametrize_tokenizers
@parametrize_encoders
def test_encodes_every_latin_character_at_word_end(kind, name):
    texts = [
        f"a{chr(code)}. B{chr(code)}  {chr(code)}#\nc{chr(code)}'s"
        for code in range(0x180)
    ]
    assert encode_all(encoder(kind, name), texts) == [
        library_ids(name, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_applying_random_merges_in_order(seed):
    rng, tokens, merges = Random(seed), ["a", "b"], []
    while len(merges) < 12:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens and len("".join(pair)) < 6:
            merges.append(pair)
            tokens.append("".join(pair))

    def merge_in_order(word):
        parts = list(word)
        for pair in merges:
            for i in range(len(parts)):
                if parts[i : i + 2] == pair:
                    parts[i : i + 2] = ["".join(pair)]
        return list(map(tokens.index, parts))

    words = [
        "".join(letters)
        for length in range(1, 9)
        for letters in product("ab", repeat=length)
    ]
    encodings = MergeTable(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, "ab", ""
    ).encode_words(words)
    assert encodings == {word: merge_in_order(word) for word in words}


@parametrize_encoders
def test_tokenizer_that_merges_across_spaces_encodes_full_text_without_truncation(kind):
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    texts = ["one two\nthree  four", ""]
    expected = [
        Tokenizer.from_str(json.dumps(config)).encode(text).ids for text in texts
    ]
    config["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    assert encode_all(kind(json.dumps(config)), texts) == expected


def test_full_segment_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_SEGMENTS", 50)
    small_cache_encoder = LibraryEncoder(tokenizer(BYTE_TOKENIZER).to_str())
    for seed in range(5):
        assert encode_all(small_cache_encoder, [random_text(seed, 200)]) == [
            library_ids(BYTE_TOKENIZER, random_text(seed, 200))
        ]
        assert len(small_cache_encoder._remembered) <= 50


def test_rejects_unsupported_tokenizer_options():
    config = json.loads(tokenizer(BYTE_TOKENIZER).to_str())
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BpeCodec(json.dumps(config))


def test_sample_round_trip_matches_library_without_shuffle(spark, sample_dir, plan_of):
    encodings = [
        (doc_id, library_ids(WORD_TOKENIZER, text))
        for doc_id, text in read_stored_rows(sample_dir)
    ]
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer(WORD_TOKENIZER).decode(ids, False)),
        )
        for doc_id, ids in encodings
    ]
    result = bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in plan_of(result)
    assert_rows_equal(result, expected)


@parametrize_tokenizers
@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "no text", "empty"]
)
def test_round_trip_handles_edge_case_rows(spark, name, rows):
    encodings = [(doc_id, library_ids(name, text)) for doc_id, text in rows]
    expected = [
        (doc_id, ids, tokenizer(name).decode(ids, False)) for doc_id, ids in encodings
    ]
    assert_rows_equal(
        bpe.round_trip(documents(spark, rows), tokenizer_path(name)), expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER)
    decoded = bpe.decode(
        bpe.encode(documents(spark, EDGE_CASE_DOCUMENTS), tokenizer_file),
        tokenizer_file,
    )
    assert_rows_equal(
        decoded, [(doc_id, text or "") for doc_id, text in EDGE_CASE_DOCUMENTS]
    )


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    partial_emoji_ids = library_ids(BYTE_TOKENIZER, "😀")[:1]
    rows = [(1, None), (2, [64, None, -1, 10**10, 65]), (3, partial_emoji_ids)]
    decoded = bpe.decode(
        table(spark, "doc_id long, ids array<long>", rows),
        tokenizer_path(BYTE_TOKENIZER),
    )
    assert_rows_equal(
        decoded,
        [(1, ""), (2, "ab"), (3, tokenizer(BYTE_TOKENIZER).decode(partial_emoji_ids))],
    )
