"""Tests for quality metrics and rules, using a pure-Python implementation and labelled documents as references."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartilha.llm import quality
from cartilha.llm.queries import quality_verdicts
from tests.llm.support import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    random_text,
    read_stored_rows,
    table,
    split_words,
)

MAIN_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a ", "a a a a ", "b ", "\n", "\r", "\x1c", "\xa0", "é😀", "<#"]
        ),
        max_size=50,
    )
)
def test_metrics_match_reference(parts):
    metrics = quality.measure("".join(parts).encode())
    assert tuple(
        getattr(metrics, name) for name in MAIN_METRIC_COLUMNS
    ) == reference_metrics("".join(parts))


def test_sample_verdicts_match_labels(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir))
    labels = dict(read_stored_rows(sample_dir, "labels", ("doc_id", "quality")))
    for row in quality_verdicts(spark, sample_dir).collect():
        assert row[1:6] == reference_metrics(texts.pop(row.doc_id))
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(row.doc_id, row.kept))
    assert not texts


def test_each_rule_sets_its_own_bit(spark):
    words = random_text(1, 40).split()
    # Synthetic texts, each built to fail exactly one rule.
    failing_texts = {
        "too_few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:10]),
        "too_many_symbols": " | ".join(words),
        "odd_word_length": " ".join(word * 5 for word in words),
        "too_few_letters": " ".join(map(str, range(100, 140))),
        "shouting": " ".join(words).upper(),
        "repeated_lines": "\n".join([" ".join(words), *["again"] * 7]),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    rows = [
        (-1, " ".join(words[:20])),
        *[(rule.bit, failing_texts[rule.name]) for rule in quality.RULES],
    ]
    failures_df = quality.quality_ledger(documents(spark, rows)).select(
        "doc_id", "failures"
    )
    assert_rows_equal(
        failures_df, [(-1, 0), *[(rule.bit, 1 << rule.bit) for rule in quality.RULES]]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_computes_metrics_for_edge_case_rows(spark, rows):
    metrics_df = quality.quality_ledger(documents(spark, rows))
    assert_rows_equal(
        metrics_df.select("doc_id", *MAIN_METRIC_COLUMNS),
        [(doc_id, *reference_metrics(text)) for doc_id, text in rows],
    )


def test_filter_computes_metrics_once_and_preserves_columns(spark, plan_of):
    filtered_df = quality.keep_passing(documents(spark, EDGE_CASE_DOCUMENTS))
    plan = plan_of(filtered_df)
    assert (plan.count("_measure_all"), plan.count("Exchange")) == (1, 0)
    assert_rows_equal(
        filtered_df,
        [
            (*EDGE_CASE_DOCUMENTS[index], *COLLIDING_COLUMN_NAMES)
            for index in (0, 1, 2, 3, 4, 10)
        ],
    )


def test_rule_ablations_are_computed_from_failure_bitmask(spark):
    failures_df = table(
        spark,
        "failures long, n_words long",
        [(0, 50), (1, 5), (1, 7), (3, 18), (2, 90), (5, 9), (4, 30)],
    )
    assert_rows_equal(
        quality.rule_ablations(
            failures_df,
            [quality.BASE_POLICY, quality.QualityPolicy(7, quality.RULES[:3])],
        ),
        [
            (1, "too_few_words", 2, 4, 3, 21),
            (1, "repeated_passages", 2, 2, 1, 90),
            (7, "too_few_words", 1, 4, 2, 12),
            (7, "repeated_passages", 1, 2, 1, 90),
            (7, "too_many_symbols", 1, 2, 1, 30),
        ],
    )


def test_rejects_rules_with_duplicate_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        quality.quality_ledger(
            documents(spark, []),
            [*quality.RULES, quality.QualityRule(0, "long", "n_words > 9")],
        )
