"""Remove exact and near-duplicate lines across a corpus using a deletion-neighbourhood join.

Two lines are within ``k`` edits if and only if deleting ``a`` characters from one and ``b`` from the other gives the
same *variant*, and at least ``a + b - k`` of those deletions leave a gap at the same position, as a substitution
does. Each variant is hashed with those gaps into an index key (``offers``) and a probe key (``seeks``). Every line
indexed under a key is a near duplicate of every line that probes it, so each line only needs to be joined to the
earliest one, which avoids enumerating all pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, combinations, islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    floor,
    inline,
    lit,
    ltrim,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cartilha.llm.corpus import (
    WHITESPACE_CHARS,
    document_key,
    to_keyed_rows,
    from_keyed_rows,
)
from cartilha.llm.spans import bind_once
from cartilha.llm.tasks import Batches, make_arrow_udf, map_batches, stored
from cartilha.llm.vectors import splitmix64

MAX_EDITS = 1

# Candidate lines are prefiltered with two blocks, then again with this many; see ``_blocking_keys``.
_FINE_BLOCKS = 16
_KEYS_PER_BATCH = 1 << 17
_LINE_POSITION_TYPE = "struct<key: struct<id: long, tag: long>, number: int>"


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, report: str | None = "removed_lines"
) -> DataFrame:
    """Remove from ``text`` each line that is within ``max_edits`` edits of an earlier line in the corpus.

    Lines are delimited by ``\\n``. An edit inserts, deletes or replaces one code point. Lines are ordered by document
    id (nulls last, ties broken by text hash) and then by line number. Matching runs against the original input, so a
    removed line still causes its own later near duplicates to be removed. Blank lines are always kept.

    All rows and columns are preserved. The 0-based numbers of the removed lines are written to the column named by
    ``report``, replacing any existing column of that name. A null text stays null. Rows with the same id and text
    are treated as one document and get the same result. Lines are never truncated for comparison; a line of ``n``
    characters has about ``n ** max_edits`` variants.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = docs.select(document_key().alias("key"), "text")
    first_occurrences = stored(_find_first_occurrences(texts), "lines")
    line_flags = first_occurrences.select("place", lit(False).alias("near"))
    if max_edits:
        near_duplicates = _find_near_duplicate_lines(
            _select_candidate_lines(texts, first_occurrences, max_edits), max_edits
        )
        line_flags = line_flags.union(near_duplicates.select("place", lit(True)))
    line_number_sets = [
        collect_set(when(col("near") == is_near, col("place.number")))
        for is_near in (False, True)
    ]
    retained = stored(
        line_flags.groupBy("place.key").agg(
            array_except(*line_number_sets).alias("staying")
        ),
        "staying",
    )

    lines = split("row.text", "\n")
    retained_numbers = coalesce("staying", array())

    def get_removed_numbers(all_lines: Column) -> Column:
        non_blank_numbers = array_compact(
            transform(all_lines, lambda line, number: when(_has_words(line), number))
        )
        return array_except(non_blank_numbers, retained_numbers)

    def build_deduplicated_text(all_lines: Column) -> Column:
        output_numbers = array_except(
            transform(all_lines, lambda _, number: number),
            get_removed_numbers(all_lines),
        )
        return array_join(
            transform(output_numbers, lambda number: all_lines[number]), "\n"
        )

    updates = (
        {report: coalesce(bind_once(lines, get_removed_numbers), array())}
        if report
        else {}
    )
    return from_keyed_rows(
        to_keyed_rows(docs).join(retained, "key", "left"),
        {**updates, "text": bind_once(lines, build_deduplicated_text)},
    )


def generate_variant_keys(line: str, max_edits: int) -> Iterator[np.ndarray]:
    """Yield the keys of all the line's deletion variants as two-row arrays: index keys, then probe keys.

    The hash is a sum over (character, position) pairs, so each variant's hash is derived cheaply from prefix sums.
    """
    code_points = np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.int64)
    # prefix_sums[d, i] is the hash of the first i characters, each shifted left by d positions.
    positions = np.arange(len(line)) - np.arange(max_edits + 1)[:, None]
    prefix_sums = np.pad(
        splitmix64((code_points << 32) + positions).cumsum(axis=1), ((0, 0), (1, 0))
    )
    for deletions in range(min(max_edits, len(line)) + 1):
        shifts = np.arange(deletions + 1)
        for deleted_positions in _iter_combinations(len(line), deletions):
            bounds = np.pad(
                deleted_positions, ((0, 0), (1, 1)), constant_values=(-1, len(line))
            )
            variant_hashes = (
                prefix_sums[shifts, bounds[:, 1:]]
                - prefix_sums[shifts, bounds[:, :-1] + 1]
            ).sum(axis=1)
            gap_hashes = splitmix64(~(deleted_positions - shifts[:-1]))
            for other_deletions in range(0 if deletions else 1, max_edits + 1):
                salts = np.array(
                    [
                        [deletions << 32 | other_deletions],
                        [other_deletions << 32 | deletions],
                    ],
                    np.uint64,
                )
                for shared_gaps in combinations(
                    range(deletions), max(0, deletions + other_deletions - max_edits)
                ):
                    yield splitmix64(
                        splitmix64(
                            variant_hashes
                            + gap_hashes[:, list(shared_gaps)].sum(axis=1)
                        )
                        + salts
                    ).view(np.int64)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``, in time linear in the string length."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix((left, right)))
    if prefix_len in (len(left), len(right)):
        return True
    skips = ((1, 1), (1, 0), (0, 1)) if max_edits else ()
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in skips
    )


def _has_words(line: Column) -> Column:
    return ltrim(line, lit(WHITESPACE_CHARS)) != ""


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct line's first position (``place``). Only hashes are shuffled, one row per line and task."""
    line = col("line")
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    ).filter(_has_words(line))
    hashed_lines = lines.select(
        xxhash64(line).alias("high"),
        xxhash64(lit(1), line).alias("low"),
        struct(
            struct("key", "number").alias("place"),
            _blocking_keys(line, 2).alias("blocks"),
        ).alias("first"),
    )
    return (
        hashed_lines.groupBy("high", "low")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _blocking_keys(line: Column, num_blocks: int) -> Column:
    """Return blocking keys such that any two lines within one edit share at least one.

    The edit falls in one of the longer line's equal-sized blocks, so the prefix and suffix around that block match.
    """

    def hash_excluding_block(longer_len: Column, block: Column) -> Column:
        prefix_len = floor(longer_len * block / num_blocks)
        suffix_len = longer_len - floor(longer_len * (block + 1) / num_blocks)
        return xxhash64(
            longer_len,
            block,
            F.left(line, prefix_len.cast("int")),
            F.right(line, suffix_len.cast("int")),
        )

    def build_keys(longer_len: Column) -> Column:
        return transform(
            lit(list(range(num_blocks))),
            lambda block: hash_excluding_block(longer_len, block),
        )

    return bind_once(
        F.length(line).cast("long"),
        lambda length: concat(build_keys(length), build_keys(length + 1)),
    )


def _find_blocking_key_matches(lines: DataFrame) -> DataFrame:
    """Return the positions of distinct lines that share a ``blocks`` key with another line. May contain duplicates."""
    keys = lines.select("place", explode("blocks").alias("block"))
    shared_keys = stored(
        keys.groupBy("block").count().filter(col("count") > 1).select("block"), "blocks"
    )
    return keys.join(shared_keys, "block", "left_semi").select("place")


def _select_candidate_lines(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the distinct lines with their text. If ``max_edits`` is 1, prune those that cannot have a near duplicate."""
    positions = (
        _find_blocking_key_matches(first_occurrences)
        if max_edits == 1
        else first_occurrences
    )
    candidate_numbers = stored(
        positions.groupBy("place.key").agg(
            collect_set("place.number").alias("numbers")
        ),
        "wanted",
    )

    def extract_candidates(all_lines: Column) -> Column:
        return transform(
            "numbers",
            lambda number: struct(
                number.alias("number"), all_lines[number].alias("line")
            ),
        )

    lines = (
        texts.join(candidate_numbers.hint("merge"), "key")
        .select("key", inline(bind_once(split("text", "\n"), extract_candidates)))
        .select(struct("key", "number").alias("place"), "line")
    )
    lines = stored(lines.dropDuplicates(["place"]), "suspects")
    if max_edits > 1:
        return lines
    fine_matches = _find_blocking_key_matches(
        lines.select("place", _blocking_keys(col("line"), _FINE_BLOCKS).alias("blocks"))
    )
    return stored(lines.join(fine_matches, "place", "left_semi"), "suspects")


def _find_near_duplicate_lines(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of distinct lines within ``max_edits`` of an earlier line. May contain duplicates."""
    spark = lines.sparkSession
    # Each line fans out into many variants, so repartition even a small input to use all tasks.
    repartitioned = lines.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "place"
    )
    variants = map_batches(
        repartitioned,
        partial(_generate_variant_batches, max_edits=max_edits),
        f"place {_LINE_POSITION_TYPE}, offers long, seeks long",
    )
    variants = stored(variants, "variants")
    # Lines sharing a key differ in only a few characters at fixed positions, so the alphabet size bounds key skew.
    earliest_by_key = variants.groupBy(col("offers").alias("seeks")).agg(
        F.min("place").alias("earlier")
    )
    candidate_pairs = (
        variants.join(earliest_by_key, "seeks")
        .filter(col("earlier") < col("place"))
        .select("place", "earlier")
    )

    def verify_pairs(later_lines: pa.Array, earlier_lines: pa.Array) -> pa.Array:
        return pa.array(
            [
                is_within_edit_distance(left.as_py(), right.as_py(), max_edits)
                for left, right in zip(later_lines, earlier_lines)
            ]
        )

    return (
        stored(candidate_pairs.distinct(), "pairs")
        .join(lines.toDF("earlier", "earlier_line").hint("merge"), "earlier")
        .join(lines.hint("merge"), "place")
        .filter(make_arrow_udf(spark, verify_pairs, "boolean")("line", "earlier_line"))
    )


def _generate_variant_batches(batches: Batches, max_edits: int) -> Iterator[Sequence]:
    def build_columns(
        positions: pa.Array, row_indices: list[int], key_chunks: list[np.ndarray]
    ) -> Sequence:
        return positions.take(
            np.repeat(row_indices, [chunk.shape[1] for chunk in key_chunks])
        ), *np.hstack(key_chunks)

    for batch in batches:
        row_indices, key_chunks, num_keys = [], [], 0
        for row_index, line in enumerate(batch["line"]):
            for chunk in generate_variant_keys(line.as_py(), max_edits):
                row_indices.append(row_index)
                key_chunks.append(chunk)
                num_keys += chunk.shape[1]
                if num_keys >= _KEYS_PER_BATCH:
                    yield build_columns(batch["place"], row_indices, key_chunks)
                    row_indices, key_chunks, num_keys = [], [], 0
        if row_indices:
            yield build_columns(batch["place"], row_indices, key_chunks)


def _iter_combinations(length: int, count: int) -> Iterator[np.ndarray]:
    """Yield all sorted combinations of ``count`` positions below ``length``, one per row, in chunks of bounded size."""
    all_combinations = combinations(range(length), count)
    while chunk := list(islice(all_combinations, _KEYS_PER_BATCH)):
        yield np.fromiter(chain.from_iterable(chunk), np.int64).reshape(
            len(chunk), count
        )
