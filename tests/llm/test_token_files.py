"""Tests for token files: lossless round trips and random access to individual tokens."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartilha.llm.addressable_codes import DacReader, encode_values
from cartilha.llm.queries import BYTE_TOKENIZER, token_file_contents
from cartilha.llm.token_files import read_token_files, lookup_tokens, write_token_files
from cartilha.llm.tokenizing import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    library_ids,
    read_stored_rows,
    table,
    pack_token_ids,
)


def encode_with_eos(text):
    return [*library_ids(BYTE_TOKENIZER, text), 0]


def write_token_dataset(spark, output_dir, rows):
    write_token_files(
        documents(spark, rows), str(output_dir), tokenizer_path(BYTE_TOKENIZER)
    )
    return str(output_dir)


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_values_round_trip_in_bulk_and_individually(values):
    content = encode_values(np.array(values, np.uint32))
    reader = DacReader(lambda offset, size: content[offset : offset + size])
    assert reader.to_numpy().tolist() == list(reader) == values


def test_random_access_reads_few_bytes():
    values = (2 ** np.random.default_rng(1).uniform(0, 17, 100_001)).astype(np.uint32)
    content, read_sizes = encode_values(values), []
    reader = DacReader(
        lambda offset, size: read_sizes.append(size) or content[offset : offset + size]
    )
    assert len(content) < 2 * len(values)
    assert np.array_equal(reader.to_numpy(), values)
    for index in (0, 511, 512, 513, *range(1000, 100_001, 250)):
        read_sizes.clear()
        assert reader[index] == values[index]
        assert sum(read_sizes) < 256


def test_sample_documents_match_reference(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in sorted(read_stored_rows(sample_dir)):
        token_ids = encode_with_eos(text)
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(pack_token_ids(token_ids)))
        )
        start += len(token_ids)
    assert_rows_equal(token_file_contents(spark, sample_dir), expected)


def test_edge_cases_are_stored_in_order_and_support_token_lookup(spark, tmp_path):
    token_dir = write_token_dataset(
        spark, tmp_path / "tokens área", EDGE_CASE_DOCUMENTS
    )
    # Simulate a partial file left behind by a failed task.
    (tmp_path / "tokens área" / "tokens-000000-lost.dac").write_bytes(b"DAC1")
    rows = sorted(
        read_token_files(spark, token_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, pack_token_ids(encode_with_eos(text)))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal([(row.doc_id, row.tokens) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        -5,
        1,
        1,
        1,
        2,
        3,
        4,
        6,
        7,
        2**63 - 1,
        None,
        None,
        None,
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]

    token_ids = np.frombuffer(b"".join(row.tokens for row in rows), "<u4").tolist()
    valid_positions = [0, 0, *range(1, len(token_ids), 97), len(token_ids) - 1]
    invalid_positions = [None, -1, len(token_ids)]
    result = lookup_tokens(
        table(spark, "position long", zip(valid_positions + invalid_positions)),
        token_dir,
    )
    assert_rows_equal(
        result,
        [(position, token_ids[position]) for position in valid_positions]
        + [(position, None) for position in invalid_positions],
    )


def test_reads_multi_block_file(spark, tmp_path):
    token_dir = write_token_dataset(
        spark, tmp_path, [(doc_id, " the" * 600_000) for doc_id in range(3)]
    )
    result = read_token_files(spark, token_dir).drop("tokens")
    assert_rows_equal(
        result, [(doc_id, doc_id * 600_001, 600_001) for doc_id in range(3)]
    )


def test_empty_corpus_is_readable_and_overwrite_is_rejected(spark, tmp_path):
    assert_rows_equal(
        read_token_files(spark, write_token_dataset(spark, tmp_path, [])), []
    )
    with pytest.raises(FileExistsError):
        write_token_dataset(spark, tmp_path, [])
