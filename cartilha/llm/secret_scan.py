"""Detect and redact credentials in text, using only built-in Spark functions and no shuffle.

Three regexes match the common formats. In addition, every long run of a character class is a candidate. It is flagged
as a secret if any of its windows has the Shannon entropy of random text, unless it matches the allow-list.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    least,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from cartilha.llm.corpus import text_or_empty
from cartilha.llm.spans import (
    find_all,
    gaps_between,
    bind_once,
    merged,
    make_span,
    substrings,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = r"[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")

REDACTION_PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags runs of the ASCII ``alphabet`` as secrets of this ``kind``.

    A run is flagged if any ``window`` consecutive characters have an entropy of at least ``min_bits`` per character.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float


# About 95% of random windows drawn from each alphabet reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base36", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# High-entropy false positives: words, identifiers and paths; UUIDs; example values; and alphabet or digit sequences.
ALLOW_LIST = (
    r"\A(?:[A-Z]?[a-z]{2,}+|[+/_-]|(?<![A-Za-z0-9])(?:[0-9]++|[A-Z]++|[a-z][0-9]?)(?![A-Za-z0-9]))++[0-9]{0,4}\z",
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij|123456789",
)

_MIN_KEY_LENGTH = 20
_WINDOWS_PER_CHUNK = 256
# Sums of count * log2(count) use fixed-point integers at this scale to avoid floating-point drift over long runs.
_UNITS_PER_BIT = 1 << 32


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` that ``find_secret_spans`` detects in the full text of each input row.

    Null and empty texts have no secrets. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    return docs.select(
        "doc_id",
        find_secret_spans(text_or_empty(), classes, allow_list).alias("secrets"),
    )


def redact_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    placeholder: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns. Null texts stay null.

    Overlapping or adjacent secrets are replaced by a single placeholder.
    """
    text = col("text")

    def redact(secrets: Column) -> Column:
        safe_spans = bind_once(
            merged(secrets), lambda spans: gaps_between(spans, length(text))
        )
        return when(
            size(secrets) > 0, array_join(substrings(text, safe_spans), placeholder)
        ).otherwise(text)

    return docs.withColumn(
        "text",
        bind_once(find_secret_spans(text_or_empty(), classes, allow_list), redact),
    )


def find_secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a non-null text as ``(start, end, kind)`` spans, in code points with an exclusive end.

    Spans are sorted by start, then by kind: ``PATTERN_KINDS`` first, then ``classes``. A pattern's span covers the
    full match, and a class's span covers the full run. Runs containing a match for ``allow_list`` are exempt from the
    entropy check; matches of the three patterns are always reported.
    """
    kinds = [*PATTERN_KINDS, *[character_class.kind for character_class in classes]]

    def tag_with_order(matches: Column, order: int) -> Column:
        order_col = lit(order).alias("order")
        return transform(
            matches,
            lambda m: struct(
                m["start"].alias("start"), order_col, m["end"].alias("end")
            ),
        )

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def scan_run(run: Column) -> Column:
        hits = [
            find_all(run["value"], pattern, run["start"])
            for pattern in (ACCESS_KEY_PATTERN, LONG_HEX_PATTERN)
        ]
        hits += [
            _find_high_entropy_runs(run, character_class, allow_list)
            for character_class in classes
        ]
        return concat(
            *[tag_with_order(matches, order) for order, matches in enumerate(hits, 1)]
        )

    # Every kind except assignments occurs within a long run of key characters, so the full text is searched only twice.
    key_chars = (
        string.ascii_uppercase + string.hexdigits + "".join(c.alphabet for c in classes)
    )
    runs = find_all(
        text,
        _build_run_pattern(
            key_chars, min([_MIN_KEY_LENGTH, *[c.window for c in classes]])
        ),
    )
    assignments = tag_with_order(
        F.filter(find_all(text, ASSIGNMENT_PATTERN), has_min_value_length), 0
    )
    sorted_hits = sort_array(concat(assignments, flatten(transform(runs, scan_run))))
    return transform(
        sorted_hits,
        lambda hit: make_span(hit["start"], hit["end"], kind=lit(kinds)[hit["order"]]),
    )


def max_window_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all sliding windows of a run of ``alphabet``.

    A window's entropy is ``log2(window) - weight / window``, where the weight is the sum of ``count * log2(count)``
    over its characters. Each step increments one count and decrements another, so the weight is updated incrementally.
    """
    weights = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 2)
    ]
    weight_deltas = array(
        *[
            lit(higher - lower).cast("long")
            for lower, higher in zip(weights, weights[1:])
        ]
    )

    def make_state(counts: Column, weight: Column, min_weight: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), min_weight.alias("lightest")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = acc["counts"]
        incoming = step["enters"]
        outgoing = step["leaves"]

        def update_count(count: Column, symbol: Column) -> Column:
            return (
                when(symbol == incoming, count + 1)
                .when(symbol == outgoing, count - 1)
                .otherwise(count)
            )

        outgoing_delta = coalesce(get(weight_deltas, get(counts, outgoing) - 1), lit(0))
        weight = (
            acc["weight"] + get(weight_deltas, get(counts, incoming)) - outgoing_delta
        )
        # Only full windows count towards the minimum, and outgoing is null until the window is full.
        min_weight = least(acc["lightest"], when(outgoing.isNotNull(), acc["weight"]))
        return when(incoming == outgoing, acc).otherwise(
            make_state(transform(counts, update_count), weight, min_weight)
        )

    def build_steps(symbols: Column) -> Column:
        return transform(
            symbols,
            lambda symbol, i: struct(
                symbol.alias("enters"), get(symbols, i - window).alias("leaves")
            ),
        )

    def to_entropy(acc: Column) -> Column:
        return math.log2(window) - least(acc["lightest"], acc["weight"]) / (
            window * _UNITS_PER_BIT
        )

    all_symbols = transform(
        split(candidate, ""), lambda character: position(character, lit(alphabet)) - 1
    )
    initial = make_state(
        array_repeat(lit(0), len(alphabet)), lit(0).cast("long"), lit(None).cast("long")
    )
    return aggregate(
        bind_once(all_symbols, build_steps), initial, slide_window, to_entropy
    )


def _find_high_entropy_runs(
    span: Column, character_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    alphabet = character_class.alphabet
    window = character_class.window
    min_bits = character_class.min_bits
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    # Overlapping chunks cover each window once. This bounds memory on long runs and short-circuits on the first hit.
    chunk_pattern = f"(?=(.{{{window},{window + _WINDOWS_PER_CHUNK - 1}}})).{{1,{_WINDOWS_PER_CHUNK}}}"

    def is_secret(run: Column) -> Column:
        chunks = regexp_extract_all(run["value"], lit(chunk_pattern), 1)
        has_high_entropy = exists(
            chunks,
            lambda chunk: max_window_entropy(chunk, alphabet, window) >= min_bits,
        )
        return ~run["value"].rlike(allow_pattern) & has_high_entropy

    return F.filter(
        find_all(span["value"], _build_run_pattern(alphabet, window), span["start"]),
        is_secret,
    )


def _build_run_pattern(characters: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(characters))))}]{{{min_length},}}"
