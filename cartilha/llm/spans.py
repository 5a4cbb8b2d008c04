"""Column expressions for spans, which are structs with a ``start`` and an exclusive ``end``. All run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

# Indexing into a string is linear in the offset, so long texts are split into chunks of this length before slicing.
_CHUNK_CHARS = 2048


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it at every use."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_span(start: Column, end: Column, **fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    return struct(
        start.alias("start"),
        end.alias("end"),
        *[value.alias(name) for name, value in fields.items()],
    )


def find_all(text: Column, pattern: str, offset: Column | int = 0) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value``, in code points shifted by ``offset``.

    Spark only reports the position of the first match, so positions are prefix sums of the match and gap lengths.
    """

    def to_span(value: Column, end: Column) -> Column:
        return make_span(offset + end - F.length(value), offset + end, value=value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return zip_with(matches, bind_once(lengths, _prefix_sums), to_span)

    all_matches = regexp_extract_all(text, lit(pattern), 0)
    return bind_once(
        all_matches,
        lambda arr: when(size(arr) > 0, locate_matches(arr)).otherwise(array()),
    )


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return the result in ascending order.

    With starts and ends sorted independently, a new span begins exactly where a start exceeds the previous end.
    """

    def merge_bounds(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts, merged_ends, lambda start, end: make_span(start, end)
        )

    sorted_bounds = bind_once(
        spans, lambda arr: make_span(sort_array(arr["start"]), sort_array(arr["end"]))
    )
    return bind_once(
        sorted_bounds, lambda bounds: merge_bounds(bounds["start"], bounds["end"])
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint ``spans`` in a sequence of the given length."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: make_span(start, end))


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span, at a cost independent of the span's offset in the text."""

    def extract_span(chunks: Column, span: Column) -> Column:
        first, last = (
            floor(span[bound] / _CHUNK_CHARS).cast("int") for bound in ("start", "end")
        )
        enclosing_text = array_join(F.slice(chunks, first + 1, last - first + 1), "")
        return substr(
            enclosing_text,
            span["start"] % _CHUNK_CHARS + 1,
            span["end"] - span["start"],
        )

    all_chunks = regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    return bind_once(
        all_chunks,
        lambda chunks: transform(spans, lambda span: extract_span(chunks, span)),
    )


def _prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Uses stride doubling (a Hillis-Steele scan), because appending would copy the array for every element.
    """

    def add_stride(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), log2(size(values)).cast("int")), values, add_stride
    )
