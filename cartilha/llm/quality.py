"""Document quality filtering. Each rule is evaluated once, and failures are recorded as a bitmask in a ledger table.

Scanning the texts is the expensive step, while the ledger holds only a few metrics per document. Once it is stored, a
policy is just a mask over the failure bits, so policies can be changed, compared and ablated without rescanning.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    getbit,
    inline,
    lit,
    struct,
    when,
)

from cartilha.llm.corpus import WHITESPACE_CHARS, text_or_empty
from cartilha.llm.tasks import make_arrow_udf, iter_utf8_bytes

REPEAT_WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"

# One row of 256 flags per class, marking the UTF-8 bytes that start any character, whitespace, a symbol, a letter
# and an uppercase letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_BYTE_CLASSES = np.array(
    [
        np.bincount(list(class_bytes), minlength=256)
        for class_bytes in (
            bytes(range(0x80)) + _UTF8_LEAD_BYTES,
            WHITESPACE_CHARS.encode(),
            SYMBOLS.encode(),
            string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
            string.ascii_uppercase.encode(),
        )
    ]
)


class TextMetrics(NamedTuple):
    """Quality metrics for a text. Characters are counted as code points, and blank lines are ignored."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_letters: int  # ASCII letters and all non-ASCII characters
    n_capitals: int
    n_lines: int
    n_dup_lines: int  # lines that duplicate an earlier line
    n_repeat_words: (
        int  # words covered by a repeated n-gram, including its first occurrence
    )
    n_stutter_words: int  # words equal to the previous word


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document fails when the SQL condition on its metrics is true. Never reuse a bit for another rule."""

    bit: int
    name: str
    fails_when: str


RULES = (
    QualityRule(0, "too_few_words", "n_words < 20"),
    QualityRule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "too_many_symbols", "100 * n_symbols > 20 * n_words"),
    QualityRule(
        3, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
    ),
    QualityRule(4, "too_few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(5, "shouting", "100 * n_capitals > 40 * n_letters"),
    QualityRule(6, "repeated_lines", "100 * n_dup_lines > 70 * n_lines"),
    QualityRule(7, "stuttering", "100 * n_stutter_words > 30 * n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules; a document is rejected if it fails any of them."""

    version: int
    rules: Sequence[QualityRule]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    def broken(self) -> Column:
        """Return a ledger row's ``failures`` masked to this policy's rules."""
        return col("failures").bitwiseAND(self.mask)

    def keeps(self) -> Column:
        """Return whether a ledger row passes this policy."""
        return self.broken() == 0


BASE_POLICY = QualityPolicy(1, RULES[:2])
CURRENT_POLICY = QualityPolicy(2, RULES)


def quality_ledger(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return one row per input row: ``doc_id``, the ``TextMetrics`` of its full text, and a ``failures`` bitmask.

    All metrics are 0 for null and empty texts. Null ids and duplicate rows are preserved, and other columns are
    ignored. A condition that evaluates to null does not count as a failure.
    """
    return _with_quality_metrics(docs, col("doc_id"), rules)


def keep_passing(docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, unchanged. Metrics are computed inline, so no text is shuffled."""
    return (
        _with_quality_metrics(docs, struct("*").alias("row"), policy.rules)
        .filter(policy.keeps())
        .select("row.*")
    )


def rule_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the impact of each rule of each policy in one pass over a ledger. An empty ledger gives no rows.

    Per ``policy`` and ``rule``, count the documents ``kept`` by the policy, those ``failing`` the rule, and the
    documents and words rejected by this rule alone (``regained``, ``regained_words``), which removing it would recover.
    """
    counts_by_bitmask = ledger.groupBy("failures").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rule_outcomes = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            policy.keeps().alias("passes"),
            (getbit("failures", lit(rule.bit)) == 1).alias("fails"),
            (policy.broken() == 1 << rule.bit).alias("decides"),
        )
        for policy in policies
        for rule in policy.rules
    ]

    def sum_if(value_col: str, condition_col: str) -> Column:
        return F.sum(col(value_col) * col(condition_col).cast("long"))

    return (
        counts_by_bitmask.select("documents", "words", inline(array(*rule_outcomes)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", "passes").alias("kept"),
            sum_if("documents", "fails").alias("failing"),
            sum_if("documents", "decides").alias("regained"),
            sum_if("words", "decides").alias("regained_words"),
        )
    )


def measure(text: bytes) -> TextMetrics:
    """Compute the quality metrics of one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    n_chars, n_spaces, n_symbols, n_letters, n_capitals = (
        _BYTE_CLASSES @ byte_counts
    ).tolist()
    return TextMetrics(
        n_words=len(words),
        word_chars=n_chars - n_spaces,
        n_symbols=n_symbols,
        n_letters=n_letters,
        n_capitals=n_capitals,
        n_lines=len(lines),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_window_words(words),
        n_stutter_words=sum(map(eq, words, islice(words, 1, None))),
    )


def _count_repeated_window_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact comparison."""
    window_size = REPEAT_WINDOW_WORDS
    hashes = list(
        map(hash, zip(*[islice(words, offset, None) for offset in range(window_size)]))
    )
    if len(set(hashes)) == len(hashes):
        return 0
    hash_counts = Counter(hashes)
    starts = [
        start for start, ngram_hash in enumerate(hashes) if hash_counts[ngram_hash] > 1
    ]
    ngram_counts = Counter(
        tuple(words[start : start + window_size]) for start in starts
    )
    starts = [
        start
        for start in starts
        if ngram_counts[tuple(words[start : start + window_size])] > 1
    ]
    return sum(
        min(window_size, next_start - start)
        for start, next_start in zip(starts, [*starts[1:], len(words)])
    )


def _measure_all(texts: pa.Array) -> pa.Array:
    metrics_type = pa.struct([(name, pa.int64()) for name in TextMetrics._fields])
    return pa.array(
        [tuple(measure(text)) for text in iter_utf8_bytes(texts)], metrics_type
    )


def _with_quality_metrics(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[QualityRule]
) -> DataFrame:
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    fields = ", ".join(f"{name}: long" for name in TextMetrics._fields)
    metrics = make_arrow_udf(docs.sparkSession, _measure_all, f"struct<{fields}>")(
        text_or_empty()
    )
    metrics_df = docs.select(passthrough_col, metrics.alias("measured"))
    failure_bits = (
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return metrics_df.select(metrics_df.columns[0], "measured.*").withColumn(
        "failures", sum(failure_bits, lit(0).cast("long"))
    )
