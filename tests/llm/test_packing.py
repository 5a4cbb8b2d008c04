"""Tests for chunking and packing, using the tokenizers library and a linear-scan bin packer as references."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from cartilha.llm import packing
from cartilha.llm.queries import WORD_TOKENIZER, packing_layout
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

PIECE_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(rows, capacity=2048):
    for doc_id, text in rows:
        ids = [*library_ids(WORD_TOKENIZER, text), 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece_index, start, len(
                ids[start : start + capacity]
            ), pack_token_ids(ids[start : start + capacity])


def count_gapless_sequences(packed_rows, capacity=2048):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 12)), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    bins = packing.OpenBins(12, max_open_bins)
    open_fills = []
    fill_by_bin = defaultdict(int)
    for length in lengths:
        best_fill = max((fill for fill in open_fills if fill + length <= 12), default=0)
        if best_fill or (len(open_fills) == max_open_bins and length < 12):
            open_fills.remove(best_fill or max(open_fills))
        if best_fill + length < 12:
            open_fills.append(best_fill + length)
        bin_id, offset = bins.place(length)
        assert offset == best_fill == fill_by_bin[bin_id]
        fill_by_bin[bin_id] += length


def test_sample_documents_pack_into_near_optimal_sequence_count(spark, sample_dir):
    packed_rows = packing_layout(spark, sample_dir).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in reference_pieces(read_stored_rows(sample_dir))
    ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert (
        count_gapless_sequences(packed_rows)
        <= math.ceil(sum(row.length for row in packed_rows) / 2048) + 1
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_assembled_sequences_contain_every_piece_of_edge_case_rows(spark, rows):
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(
            documents(spark, rows), tokenizer_path(WORD_TOKENIZER), 51
        ),
        51,
    )
    actual = [
        (
            span.doc_id,
            span.piece,
            span.piece * 51,
            span.length,
            sequence.tokens[4 * span.offset : 4 * (span.offset + span.length)],
        )
        for sequence in packing.assemble_sequences(packed_df).collect()
        for span in sequence.pieces
    ]
    assert_rows_equal(actual, reference_pieces(rows, 51))
    count_gapless_sequences(packed_df.collect(), 51)


def test_multi_shard_packing_is_dense_and_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "SHARD_PIECES", 2000)
    rng = Random(1)
    rows = [
        (doc_id, 0, min(2048, 1 + int(rng.expovariate(1 / 700))))
        for doc_id in range(6000)
    ]
    packed_rows = packing.pack_pieces(
        table(spark, PIECE_SCHEMA, rows), open_bins=128
    ).collect()
    assert (
        count_gapless_sequences(packed_rows)
        < 1.005 * sum(length for *_, length in rows) / 2048
    )
    assert_rows_equal(
        packing.pack_pieces(table(spark, PIECE_SCHEMA, rows[::-1], 5), open_bins=128),
        packed_rows,
    )


@pytest.mark.parametrize("hot_id", [7, None])
def test_task_size_is_bounded_for_large_skewed_input(spark, monkeypatch, hot_id):
    monkeypatch.setattr(packing, "SHARD_PIECES", 100)
    rows = [(doc_id, 0, 1 + doc_id % 2048) for doc_id in range(4000)] + [
        (hot_id, 0, 1500)
    ] * 2000
    monkeypatch.setattr(
        packing, "map_batches", map_batches_spy := Mock(wraps=packing.map_batches)
    )
    packed_rows = packing.pack_pieces(table(spark, PIECE_SCHEMA, rows)).collect()
    assert_rows_equal([row[:3] for row in packed_rows], rows)
    count_gapless_sequences(packed_rows)
    packer_input_df = map_batches_spy.call_args.args[0]
    assert {dtype for _, dtype in packer_input_df.dtypes} == {"bigint"}
    task_sizes = Counter(packer_input_df.select(spark_partition_id()).collect())
    assert (
        max(task_sizes.values()) < 1.25 * packing.SHARDS_PER_TASK * packing.SHARD_PIECES
    )


def test_pieces_with_invalid_length_are_kept_with_null_offset(spark):
    pieces_df = table(
        spark, PIECE_SCHEMA, [(None, None, 5), (1, 0, None), (2, 0, 2049), (3, 0, -1)]
    )
    packed_df = packing.pack_pieces(
        pieces_df.withColumns({"offset": lit("stale"), "shard": lit("own")})
    )
    expected = [
        (5, 0, "own"),
        (None, None, "own"),
        (2049, None, "own"),
        (-1, None, "own"),
    ]
    assert_rows_equal(packed_df.select("length", "offset", "shard"), expected)
