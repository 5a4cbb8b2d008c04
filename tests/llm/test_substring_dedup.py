"""Tests for substring deduplication against a reference that counts every sliding window of words."""

from collections import Counter
from itertools import groupby
from random import Random

import duckdb
import numpy as np
import pytest

from cartilha.llm import substring_dedup
from cartilha.llm.queries import repeated_passages
from cartilha.llm.substring_dedup import drop_repeated_passages, rolling_hashes
from cartilha.llm.tasks import map_batches
from cartilha.reports import get_report_sql
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    random_text,
    split_words,
)
from tests.support.tables import settings


def reference_dedup(rows, width):
    def sliding_windows(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    counts = Counter(
        window for _, text in rows for window in sliding_windows(split_words(text))
    )
    for doc_id, text in rows:
        words = split_words(text)
        removed = {
            start + offset
            for start, window in enumerate(sliding_windows(words))
            if counts[window] > 1
            for offset in range(width)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        yield doc_id, [
            word for index, word in enumerate(words) if index not in removed
        ], [(span[0], span[-1] + 1) for span in spans]


def test_rolling_hashes_match_polynomial_definition():
    values = np.random.default_rng(1).integers(0, 2**64, 50, np.uint64)
    base = 2**63 + 12_345
    expected = [
        sum(int(values[start + offset]) * base**offset for offset in range(7)) % 2**64
        for start in range(44)
    ]
    assert rolling_hashes(values, np.arange(44), 7, base).tolist() == expected


def test_sample_documents_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create("documents")
    assert_rows_equal(
        repeated_passages(spark, sample_dir),
        connection.execute(get_report_sql(repeated_passages)).fetchall(),
    )


@pytest.mark.parametrize(
    ("width", "passes", "partitions"), [(35, 2, 1), (6, 3, 4), (1, 1, 2)]
)
def test_edge_cases_and_random_duplicates_within_and_across_partitions(
    spark, width, passes, partitions
):
    random = Random(width)
    rows = [
        (doc_id, " ".join(random.choices("aAbc", k=random.randint(0, 50))))
        for doc_id in range(100, 160)
    ]
    rows = random.sample(
        rows + EDGE_CASE_DOCUMENTS, len(rows) + len(EDGE_CASE_DOCUMENTS)
    )
    result = drop_repeated_passages(
        documents(spark, rows, partitions), width, passes
    ).collect()
    assert_rows_equal(
        [(row.doc_id, split_words(row.text), row.removed_words) for row in result],
        reference_dedup(rows, width),
    )


@pytest.mark.parametrize("width", [2, 35])
def test_detects_duplicates_at_any_offset_and_with_self_overlap(spark, width):
    def make_words(prefix, count):
        return [f"{prefix}.{index}" for index in range(count)]

    texts = [
        (make_words(f"loop{period}", period) * 99)[: width + period]
        for period in (1, 2, 5, 17, 18, 19)
    ]
    for offset in range(width + 1):
        for length in (width - 1, width):
            shared = make_words(f"shared{offset}-{length}", length)
            texts += [
                make_words(f"before{len(texts)}", offset) + shared,
                shared + make_words(f"after{len(texts)}", offset),
            ]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_DOCUMENTS]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = drop_repeated_passages(documents(spark, rows), width).collect()
    assert_rows_equal(
        [(row.doc_id, split_words(row.text), row.removed_words) for row in result],
        reference_dedup(rows, width),
    )


def test_unique_and_repetitive_texts_emit_far_fewer_hashes_than_words(
    spark, monkeypatch
):
    emitted_dfs = []

    def spy_map_batches(*args):
        emitted_dfs.append(map_batches(*args))
        return emitted_dfs[-1]

    monkeypatch.setattr(substring_dedup, "map_batches", spy_map_batches)
    rows = [(doc_id, random_text(doc_id, 1000)) for doc_id in range(20)] + [
        (20, random_text(0, 50)),
        (21, "la " * 5000),
    ]
    result = drop_repeated_passages(documents(spark, rows)).filter(
        "size(removed_words) > 0"
    )
    assert_rows_equal(
        result.select("doc_id", "removed_words"),
        [(0, [(0, 50)]), (20, [(0, 50)]), (21, [(0, 5000)])],
    )
    assert 0 < sum(hashes_df.count() for hashes_df in emitted_dfs) < 4000


def test_preserves_remaining_text_and_other_columns(spark):
    cases = [
        (
            1,
            " keep\tthis\n\none two\nthree  and this\n",
            " keep\tthis\n\nand this\n",
            [(2, 5)],
        ),
        (2, "one two three", "", [(0, 3)]),
        (3, "one two", "one two", []),
        (4, None, None, []),
    ]
    docs_df = documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'stale' AS removed_words"
    )
    assert_rows_equal(
        drop_repeated_passages(docs_df, 3),
        [
            (doc_id, text, *COLLIDING_COLUMN_NAMES, spans)
            for doc_id, _, text, spans in cases
        ],
    )


def test_empty_input_preserves_columns(spark):
    result = drop_repeated_passages(documents(spark, []), report=None)
    assert (result.columns, result.count()) == (
        ["doc_id", "text", *COLLIDING_COLUMN_NAMES],
        0,
    )
