"""Similarity join that finds all name pairs within Levenshtein distance 2, without a cross join.

Each reference name is split into ``NUM_SEGMENTS`` segments. Two edits affect at most two segments, so for some
pair of segments the remaining text appears unchanged in the query name, shifted by at most one character
per edit. Both sides hash that remaining text into a signature for every segment pair. An equi-join on the
signature yields candidate pairs, and the edit distance is computed only for those.

Each signature covers three quarters of a name. Names that share a signature can differ only in the two excluded
segments, so oversized buckets are split recursively on the text of those segments.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    inline,
    left,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    substr,
    when,
    xxhash64,
)

from cartilha.concurrency import run_concurrently
from cartilha.operators.layout import union_tables
from cartilha.scratch import materialize

MAX_EDITS = 2
NUM_SEGMENTS = 8

# Buckets with more reference names than this are split recursively.
CROWDED = 64

# Change in segment length per edit: deletion (-1), substitution or no edit (0), insertion (+1).
_LENGTH_DELTAS = (-1, 0, 1)


def fuzzy_join(
    query_df: DataFrame,
    query_col: str,
    reference_df: DataFrame,
    reference_col: str,
    same: Sequence[str] = (),
) -> DataFrame:
    """Return all distinct pairs of query and reference names within two edits that match on the ``same`` columns.

    The result has the ``same`` columns, both names and their Levenshtein ``distance``: the minimum number of
    single-character insertions, deletions and substitutions that turn one name into the other.
    """

    def deduplicate_with_ids(df: DataFrame) -> DataFrame:
        return materialize(
            df.dropna().distinct().withColumn("_id", monotonically_increasing_id()),
            "names",
        )

    def to_bucketed_texts(df: DataFrame, name_col: str) -> DataFrame:
        return df.select("_id", xxhash64(lit(0), *same), name_col).toDF(
            "id", "bucket", "text"
        )

    input_dfs = [
        query_df.select(*same, query_col),
        reference_df.select(*same, reference_col),
    ]
    query_df, reference_df = run_concurrently(
        query_df.sparkSession, deduplicate_with_ids, input_dfs
    )
    return (
        find_candidate_pairs(
            to_bucketed_texts(query_df, query_col),
            to_bucketed_texts(reference_df, reference_col),
        )
        .distinct()
        .join(query_df.withColumnRenamed("_id", "typed_id").hint("merge"), "typed_id")
        .join(
            reference_df.withColumnRenamed("_id", "known_id").hint("merge"),
            ["known_id", *same],
        )
        .select(
            *same,
            query_col,
            reference_col,
            levenshtein(query_col, reference_col, MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def find_candidate_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return candidate ``(typed_id, known_id)`` pairs covering all texts within two edits that share a bucket.

    The result may contain duplicates and false positives. Both inputs must have ``id``, ``bucket`` and ``text``
    columns. The candidate join shuffles only IDs and hashes.
    """
    repartitioned_df = query_df.repartition(
        int(query_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    probe_df = _generate_signatures(repartitioned_df, _LENGTH_DELTAS)
    index_df = _generate_signatures(reference_df, growth=(0,))
    bucket_stats_df = index_df.groupBy("bucket").agg(
        count("*").alias("names"), F.max(length("text")).alias("length")
    )
    oversized_df = bucket_stats_df.filter(
        (col("names") > CROWDED) & (col("length") > MAX_EDITS)
    ).select("bucket")
    oversized_df = materialize(oversized_df, "buckets")

    def join_on_bucket(signatures_df: DataFrame) -> DataFrame:
        # Force a sort-merge join: Spark's size estimate ignores the row explosion per name and could pick a broadcast.
        reference_ids_df = signatures_df.select(
            "bucket", col("id").alias("known_id")
        ).hint("merge")
        return (
            probe_df.select("bucket", col("id").alias("typed_id"))
            .join(reference_ids_df, "bucket")
            .drop("bucket")
        )

    if oversized_df.isEmpty():
        return join_on_bucket(index_df)
    remaining_dfs = [
        materialize(df.join(oversized_df, "bucket", "left_semi"), "rests")
        for df in (probe_df, index_df)
    ]
    return union_tables(
        [
            join_on_bucket(index_df.join(oversized_df, "bucket", "left_anti")),
            find_candidate_pairs(*remaining_dfs),
        ]
    )


def _generate_signatures(texts: DataFrame, growth: Sequence[int]) -> DataFrame:
    """Generate a signature for each pair of edited segments and each combination of length deltas in ``growth``.

    In the result, ``bucket`` is the signature and ``text`` is the text of the two excluded segments.
    """
    edit_patterns = [
        f"named_struct('first', {first}, 'second', {second}, 'first_growth', {first_delta}, 'second_growth', {second_delta})"
        for (first, second), first_delta, second_delta in product(
            combinations(range(NUM_SEGMENTS), 2), growth, growth
        )
        # Adjacent segments form one contiguous span, so only their total length delta matters.
        if second > first + 1 or first_delta == second_delta or second_delta == 0
    ]
    text = col("text")
    first = col("first")
    second = col("second")
    middle_shift = col("first_growth")
    tail_shift = middle_shift + col("second_growth")
    reference_length = col("length") - tail_shift

    def segment_start(segment: Column) -> Column:
        return (segment * reference_length / NUM_SEGMENTS).cast("int")

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    first_start = segment_start(first)
    first_end = segment_start(first + 1) + middle_shift
    second_start = segment_start(second) + middle_shift
    second_end = segment_start(second + 1) + tail_shift
    unedited_spans = (
        left(text, first_start),
        slice_text(first_end, second_start),
        substr(text, second_end + 1),
    )
    return (
        texts.withColumn("length", length(text))
        .select("*", inline(expr(f"array({', '.join(edit_patterns)})")))
        .select(
            "id",
            xxhash64("bucket", reference_length, first, second, *unedited_spans).alias(
                "bucket"
            ),
            when(second == first + 1, slice_text(first_start, second_end))
            .otherwise(
                concat(
                    slice_text(first_start, first_end),
                    slice_text(second_start, second_end),
                )
            )
            .alias("text"),
        )
    )
