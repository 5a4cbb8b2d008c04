"""Tests for line deduplication, using a brute-force comparison with all earlier lines as the reference."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartilha.llm.line_dedup import (
    drop_repeated_lines,
    generate_variant_keys,
    is_within_edit_distance,
)
from cartilha.llm.queries import repeated_lines
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    assert_rows_equal,
    documents,
    random_text,
    sha256,
    read_stored_rows,
    split_words,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def reference_dedup(rows, max_edits):
    seen_lines, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), []
        for index, line in enumerate(lines):
            if split_words(line):
                if any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen_lines
                ):
                    removed.append(index)
                seen_lines.add(line)
        results.append(
            (
                doc_id,
                "\n".join(
                    line for index, line in enumerate(lines) if index not in removed
                ),
                removed,
            )
        )
    return results


@settings(deadline=None, max_examples=400)
@given(
    st.text("ab😀", min_size=1, max_size=7),
    st.text("ab😀", min_size=1, max_size=7),
    st.integers(1, 3),
)
def test_distinct_lines_share_variant_key_iff_within_edit_distance(
    left, right, max_edits
):
    is_near_duplicate = edit_distance(left, right) <= max_edits
    (index_keys, _), (_, probe_keys) = (
        np.hstack(list(generate_variant_keys(line, max_edits)))
        for line in (left, right)
    )
    assert is_within_edit_distance(left, right, max_edits) == is_near_duplicate
    assert left == right or bool(set(index_keys) & set(probe_keys)) == is_near_duplicate


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_matches_reference_for_random_edits_and_line_lengths(spark, max_edits):
    rng = Random(max_edits)

    def apply_random_edits(line):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "a", "😀", " "])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    base_lines = ["".join(rng.choices("abcé", k=length)) for length in range(70)]
    doc_ids = rng.sample(range(-50, 50), 100)
    rows = [
        (doc_id, "\n".join(map(apply_random_edits, rng.choices(base_lines, k=5))))
        for doc_id in doc_ids
    ]
    result = drop_repeated_lines(documents(spark, rows), max_edits)
    assert_rows_equal(
        result.select("doc_id", "text", "removed_lines"),
        reference_dedup(rows, max_edits),
    )


def test_matches_reference_on_sample_documents(spark, sample_dir):
    expected = [
        (doc_id, len(removed), ",".join(map(str, removed)), len(text), sha256(text))
        for doc_id, text, removed in reference_dedup(read_stored_rows(sample_dir), 1)
    ]
    assert_rows_equal(repeated_lines(spark, sample_dir), expected)


def test_handles_edge_case_rows(spark):
    long_line = random_text(1, 8000)
    cases = [
        (None, "first line\nonly here", "only here", [0]),
        (1, "first line\n\n \nfirst line\n\nfirst lime", "first line\n\n \n", [3, 5]),
        (2, "first time\nsecond", "second", [0]),
        (2, "first time\nsecond", "second", [0]),
        (2, "another text", "another text", []),
        (3, None, None, []),
        (4, "", "", []),
        (5, long_line, long_line, []),
        (6, f"{long_line[:30_000]}!{long_line[30_000:]}", "", [0]),
        (7, f"?{long_line}?", f"?{long_line}?", []),
    ]
    docs = documents(spark, [case[:2] for case in cases]).selectExpr(
        "*", "'stale' AS removed_lines"
    )
    assert_rows_equal(
        drop_repeated_lines(docs),
        [
            (doc_id, deduped_text, *COLLIDING_COLUMN_NAMES, removed)
            for doc_id, _, deduped_text, removed in cases
        ],
    )


def test_empty_input_preserves_columns(spark):
    result = drop_repeated_lines(documents(spark, []), report=None)
    assert (result.columns, result.count()) == (
        ["doc_id", "text", *COLLIDING_COLUMN_NAMES],
        0,
    )
