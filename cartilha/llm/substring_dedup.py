"""Exact substring deduplication of a corpus using Rabin-Karp hashes of word windows.

Each fixed-length window of words gets a rolling hash, Spark counts the hashes, and each document's duplicate windows
are merged into maximal intervals. Hashes are 128 bits, so the probability of a collision is below one in 10**10 even
with 10**14 windows.

A prefilter keeps provably unique windows out of that shuffle. A window's *anchor* is its minimizer: the n-gram of half
the window length with the lowest hash. Equal windows have equal anchors, so a window with a unique anchor is itself
unique. Adjacent windows usually share an anchor, so there are far fewer anchors to count than windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    greatest,
    isnotnull,
    lit,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from cartilha.llm.corpus import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    document_key,
    to_keyed_rows,
    text_or_empty,
    from_keyed_rows,
)
from cartilha.llm.spans import gaps_between, bind_once, merged, make_span
from cartilha.llm.tasks import (
    Batches,
    freeing_shuffles,
    map_batches,
    stored,
    split_text_batches,
)
from cartilha.llm.vectors import splitmix64, lengths_to_offsets, concat_ranges
from cartilha.scratch import new_scratch_path

WINDOW_WORDS = 35
NUM_PASSES = 2

# Odd bases for the two polynomial hashes, which are computed modulo 2**64.
_HASH_BASES = (0x9E3779B185EBCA83, 0xC2B2AE3D27D4EB4D)
_WINDOW_SCHEMA = "high long, low long, start int, known_run int, id long, tag long"
_ANCHOR_SCHEMA = "anchor long, start int, windows int, known boolean, id long, tag long"


def drop_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    passes: int = NUM_PASSES,
    report: str | None = "removed_words",
) -> DataFrame:
    """Remove from ``text`` every word covered by a window whose word sequence occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document, and duplicates are detected on the original input.
    Each word is removed with its trailing whitespace; the rest of the text is unchanged. Texts are never truncated, and
    null texts or texts shorter than a window are left as is. Duplicate rows count as repeats regardless of their ids.

    All rows and columns are preserved. The maximal removed intervals ``(start, end)``, in word offsets, are returned in
    the column named by ``report``, which replaces any existing column of that name.

    The rows are written once to scratch storage. Hashes are split into ``passes`` buckets and counted sequentially.
    Each pass rereads the texts that have a duplicate anchor and uses its fraction of the total shuffle space, which is
    about 27 bytes per window with such an anchor. The number of passes does not affect the result.
    """
    if window_words < 1 or passes < 1:
        raise ValueError("window_words and passes must be at least 1")
    flagged_docs = _with_candidate_spans(docs, window_words)
    candidate_docs = flagged_docs.filter("is_suspect")
    unique_docs = flagged_docs.filter(~col("is_suspect"))
    texts = _sort_deterministically(
        candidate_docs.select("key.*", col("row.text").alias("text"), "candidates")
    )
    pass_dfs = [
        stored(_find_repeated_intervals(texts, window_words, i, passes), "intervals")
        for i in range(passes)
    ]
    all_intervals = merged(flatten(collect_list("intervals"))).alias("intervals")
    intervals_df = stored(
        reduce(DataFrame.union, pass_dfs).groupBy("key").agg(all_intervals), "intervals"
    )

    text = col("row.text")
    intervals = col("intervals")

    def remove_intervals(words: Column) -> Column:
        gaps = gaps_between(intervals, size(words))
        segments = transform(
            gaps,
            lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return array_join(flatten(segments), "")

    spaced_words = regexp_extract_all(
        text, lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    updates = {
        "text": when(intervals.isNull(), text).otherwise(
            bind_once(spaced_words, remove_intervals)
        )
    }
    if report:
        updates[report] = coalesce(intervals, array())
    return from_keyed_rows(
        candidate_docs.join(intervals_df, "key", "left").unionByName(
            unique_docs, allowMissingColumns=True
        ),
        updates,
    )


def rolling_hashes(
    values: np.ndarray, starts: np.ndarray, width: int, base: int
) -> np.ndarray:
    """Return the polynomial hash, modulo 2**64, of the ``width`` values at each start, in time independent of width.

    Each hash is the difference of two prefix sums of ``value * base ** position``, normalized to position 0.
    """
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.full(len(values), base, np.uint64).cumprod(), out=prefix_sums[1:]
    )
    inverse_powers = np.full(len(values), pow(base, -1, 2**64), np.uint64).cumprod()
    return (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[starts]


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task forms the same batches and emits identical rows."""
    return texts.sortWithinPartitions("id", "tag")


def _with_candidate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return the keyed documents with ``candidates``: the spans of start offsets of windows with a duplicate anchor.

    The output is partitioned on disk by ``is_suspect``, which is true for documents with candidates, so that later
    steps can prune the rest.
    """
    texts = docs.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", "text")
    anchors = map_batches(
        _sort_deterministically(texts),
        partial(_generate_anchors, width=width),
        _ANCHOR_SCHEMA,
    )
    anchor_counts = anchors.withColumn(
        "copies", count("*").over(Window.partitionBy("anchor"))
    )
    duplicates = anchor_counts.filter((col("copies") > 1) | col("known"))
    candidates = stored(
        _merge_spans_by_document(
            duplicates, col("start") + col("windows"), "candidates"
        ),
        "candidates",
    )
    # The spans are much smaller than the texts. With a shuffle hash join, tasks sort the texts only once, on write.
    joined = to_keyed_rows(docs).join(candidates.hint("shuffle_hash"), "key", "left")
    flagged_docs = joined.withColumn("is_suspect", isnotnull("candidates"))
    spark = docs.sparkSession
    path = new_scratch_path(spark, "documents")
    with freeing_shuffles(spark):
        flagged_docs.write.partitionBy("is_suspect").parquet(path)
    return spark.read.schema(flagged_docs.schema).parquet(path)


def _find_repeated_intervals(
    texts: DataFrame, width: int, share: int, passes: int
) -> DataFrame:
    """Return the ``intervals`` covered by duplicate windows in hash bucket ``share``, per document ``key``."""
    windows = map_batches(
        texts,
        partial(_generate_windows, width=width, share=share, passes=passes),
        _WINDOW_SCHEMA,
    )
    window_counts = windows.withColumn(
        "copies", count("*").over(Window.partitionBy("high", "low"))
    )
    duplicates = window_counts.filter((col("copies") > 1) | (col("known_run") > 0))
    end = col("start") + greatest("known_run", lit(1)) + (width - 1)
    return _merge_spans_by_document(duplicates, end, "intervals")


def _merge_spans_by_document(df: DataFrame, end: Column, name: str) -> DataFrame:
    """Merge the spans from ``start`` to ``end`` for each document ``key`` into the column ``name``."""
    # Pack both bounds into one long, which is much cheaper to collect than a struct.
    packed_bounds = collect_set(shiftleft(col("start").cast("long"), 32) + end)
    spans = transform(
        packed_bounds,
        lambda x: make_span(shiftright(x, 32).cast("int"), (x % 2**32).cast("int")),
    )
    by_document = df.groupBy("id", "tag").agg(merged(spans).alias(name))
    return by_document.select(struct("id", "tag").alias("key"), name)


def _generate_anchors(batches: Batches, width: int) -> Iterator[Sequence]:
    """Yield the anchors to count, each with the ``start`` and number of consecutive ``windows`` that share it.

    An anchor that repeats within a batch is marked ``known`` and counted once, so that frequent n-grams do not cause
    skew. Its other occurrences are emitted under salted hashes, with consecutive ones collapsed into a single run.
    A collision on the 64-bit anchor hash only causes a few extra windows to be counted.
    """
    ngram_size = (width + 1) // 2
    for batch in split_text_batches(batches):
        word_hashes, word_offsets, window_counts = _hash_words(batch["text"], width)
        doc_idx = np.repeat(np.arange(len(batch)), window_counts)
        positions = concat_ranges(word_offsets, window_counts)
        if not len(positions):
            continue
        ngram_starts = np.arange(len(word_hashes[0]) - ngram_size + 1)
        ngram_hashes = rolling_hashes(
            word_hashes[0], ngram_starts, ngram_size, _HASH_BASES[0]
        ).view(np.int64)
        # Group runs by anchor position rather than hash; otherwise a repetitive text would produce only one row.
        anchor_positions = _sliding_argmin(ngram_hashes, width - ngram_size + 1)[
            positions
        ]
        run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
        anchors = ngram_hashes[anchor_positions[run_starts]]
        run_doc_idx = doc_idx[run_starts]
        starts = positions[run_starts] - word_offsets[run_doc_idx]
        ids = batch["id"].to_numpy()[run_doc_idx]
        tags = batch["tag"].to_numpy()[run_doc_idx]

        _, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        is_first = first_idx[inverse] == np.arange(len(anchors))
        hashes = np.where(
            is_first, anchors, splitmix64(tags + run_starts).view(np.int64)
        )
        rows = np.flatnonzero(is_first | np.roll(is_first, 1) | (starts == 0))
        run_lengths = np.diff(run_starts[rows], append=len(anchor_positions))
        yield hashes[rows], starts[rows], run_lengths, counts[inverse[rows]] > 1, ids[
            rows
        ], tags[rows]


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values, by doubling the window size."""
    indices, current_width = np.arange(len(values)), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        indices = np.where(
            values[step:] < values[:-step], indices[step:], indices[:-step]
        )
        values = np.minimum(values[step:], values[:-step])
        current_width = current_width + step
    return indices


def _generate_windows(
    batches: Batches, width: int, share: int, passes: int
) -> Iterator[Sequence]:
    """Yield the windows to count, deduplicated by hash within each batch so that frequent passages do not cause skew.

    Windows that repeat within a batch are already known duplicates. They are emitted as runs of ``known_run``
    consecutive windows, under salted hashes that distribute them evenly. One occurrence is still counted so that it
    can match windows in other batches.
    """
    for batch in split_text_batches(batches):
        doc_idx, starts, high, low = _hash_windows(
            batch["text"], batch["candidates"], width
        )
        ids = batch["id"].to_numpy()
        tags = batch["tag"].to_numpy()

        order = np.argsort(high)
        ties = np.flatnonzero(np.diff(high[order]) == 0)
        ties = ties[low[order[ties]] == low[order[ties + 1]]]
        should_count = (high >> 32) % passes == share
        should_count[order[ties + 1]] = False
        rows = np.flatnonzero(should_count)
        yield high[rows], low[rows], starts[rows], np.zeros_like(rows), ids[
            doc_idx[rows]
        ], tags[doc_idx[rows]]

        duplicates = np.zeros(len(starts), bool)
        duplicates[order[ties]] = duplicates[order[ties + 1]] = True
        duplicates = np.flatnonzero(duplicates)
        continues_run = (np.diff(doc_idx[duplicates], prepend=-1) == 0) & (
            np.diff(starts[duplicates], prepend=0) == 1
        )
        run_starts = np.flatnonzero(~continues_run)
        rows = duplicates[run_starts]
        run_lengths = np.diff(run_starts, append=len(duplicates))
        salt = splitmix64(tags[doc_idx[rows]] + rows).view(np.int64)
        yield salt, salt, starts[rows], run_lengths, ids[doc_idx[rows]], tags[
            doc_idx[rows]
        ]


def _hash_windows(
    texts: pa.Array, candidates: pa.Array, width: int
) -> tuple[np.ndarray, ...]:
    """Return each candidate window's document index, starting word offset in that document, and two hashes."""
    word_hashes, word_offsets, _ = _hash_words(texts, width)
    begins, ends = (
        bound.to_numpy().astype(np.int64) for bound in candidates.flatten().flatten()
    )
    span_doc_idx = np.repeat(
        np.arange(len(texts)), candidates.value_lengths().to_numpy()
    )
    doc_idx = np.repeat(span_doc_idx, ends - begins)
    starts = concat_ranges(begins, ends - begins)
    positions = word_offsets[doc_idx] + starts
    high, low = (
        rolling_hashes(hashes, positions, width, base)
        for hashes, base in zip(word_hashes, _HASH_BASES)
    )
    return doc_idx, starts, high.view(np.int64), low.view(np.int64)


def _hash_words(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Return two hashes per word, the offset of each text's first word, and each text's window count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(trimmed)
    lengths = words.value_lengths().to_numpy()
    # An empty text splits into one empty word, which must not count as a window.
    window_counts = np.maximum(lengths - width + 1, 0) * (
        pc.binary_length(trimmed).to_numpy() > 0
    )
    encoded = words.flatten().dictionary_encode()
    digests = b"".join(
        map(
            xxh3_128_digest,
            encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    indices = encoded.indices.to_numpy()
    return (
        word_hashes.take(indices, axis=1),
        lengths_to_offsets(lengths)[:-1],
        window_counts,
    )
