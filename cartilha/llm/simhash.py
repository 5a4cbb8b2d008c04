"""Near-duplicate document detection using SimHash fingerprints and BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. They are sharded so that every search
is local to one shard: with the 64 bits split into blocks, two fingerprints within Hamming distance ``r`` differ in at
most ``r`` blocks, so they share a shard keyed by some combination of all but ``r`` blocks. No matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cartilha.llm.bk_trees import BITS, BkForest, build_trees
from cartilha.llm.components import contract_to_stars, find_component_roots
from cartilha.llm.corpus import (
    document_key,
    to_keyed_rows,
    text_or_empty,
    from_keyed_rows,
)
from cartilha.llm.tasks import (
    Batches,
    make_arrow_udf,
    map_batches,
    split_batch,
    stored,
    iter_utf8_bytes,
)
from cartilha.llm.vectors import to_list_array, flatten_lists

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42

# The number of blocks is increased until the expected shard size is at most this.
FINGERPRINTS_PER_SHARD = 128
# Skewed shards are split into several trees of about this size, so that different tasks can search them.
TREE_NODES = 512
# Trees are broadcast if their estimated total size is at most this; otherwise they use a sort-merge join.
MAX_BROADCAST_BYTES = 32 << 20

_NODE_BYTES, _TREE_BYTES = 13, 96
_VISITS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id`` for each input row.

    Documents are connected when their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest id in the connected component. Null, empty and blank texts have fingerprint 0 and are matched like any
    other. Texts are never truncated. Duplicate rows are preserved; sharing an id does not connect documents.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by text hash, and an arbitrary row is kept
    among those with the same id and text.
    """
    groups = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = stored(
        groups.filter(col("key") == col("first.key")).select("key").distinct(), "firsts"
    )
    return from_keyed_rows(
        to_keyed_rows(docs)
        .dropDuplicates(["key"])
        .join(canonical_keys.hint("merge"), "key")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of UTF-8 text as a signed long: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, with A-Z lowercased, joined by single spaces. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(width)])
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64
    ).astype(">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges that form the same connected components as all pairs of fingerprints within ``max_distance``.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    trees = stored(
        _build_shard_trees(
            fingerprints, build_shard_masks(fingerprints.count(), max_distance)
        ),
        "trees",
    )
    # Each tree's fingerprints probe that tree and all earlier trees in the same shard.
    target_tree = explode(sequence(lit(0), "tree"))
    probes = trees.select(
        "shard", target_tree.alias("tree"), col("fingerprints").alias("probes")
    )
    (size_bytes,) = trees.agg(
        F.sum(_NODE_BYTES * size("fingerprints") + _TREE_BYTES)
    ).first()
    hinted_trees = (
        broadcast(trees)
        if (size_bytes or 0) <= MAX_BROADCAST_BYTES
        else trees.hint("merge")
    )
    searches = probes.join(hinted_trees, ["shard", "tree"])
    return map_batches(
        searches,
        partial(_search_trees, radius=max_distance),
        "fingerprint long, other long",
    )


def build_shard_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return bit masks, as signed longs, such that any two fingerprints within the distance match under at least one.

    A larger ``num_fingerprints`` gives more and wider masks, which keeps shards small without changing the pairs found.
    """
    for num_blocks in range(max_distance + 1, BITS + 1):
        if num_fingerprints <= FINGERPRINTS_PER_SHARD << (
            BITS * (num_blocks - max_distance) // num_blocks
        ):
            break
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and ``fingerprint``, with its group's canonical key and id in ``first``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    simhash_col = make_arrow_udf(docs.sparkSession, simhash, "long")(text_or_empty())
    rows = docs.select(
        document_key().alias("key"),
        col("doc_id").cast("long"),
        simhash_col.alias("fingerprint"),
    )
    rows = stored(rows, "fingerprints")
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.min(struct("key", "doc_id")).alias("first")),
        "distinct",
    )
    roots = find_component_roots(
        find_near_duplicate_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    members = stored(members, "members")
    canonical_docs = stored(
        members.groupBy("root").agg(F.min("first").alias("first")), "components"
    )
    labels = stored(
        members.drop("first").join(canonical_docs, "root").drop("root"), "labels"
    )
    return rows.join(labels, "fingerprint", "left")


def _build_shard_trees(fingerprints: DataFrame, masks: Sequence[int]) -> DataFrame:
    shard_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    members = fingerprints.select(
        "fingerprint", explode(array(*shard_keys)).alias("shard")
    )
    tree_counts = members.groupBy("shard").agg(
        ceil(count("*") / TREE_NODES).alias("trees")
    )
    skewed_shards = stored(tree_counts.filter(col("trees") > 1), "crowded")
    tree_index = pmod(xxhash64("fingerprint"), coalesce("trees", lit(1)))
    nodes = sort_array(collect_set("fingerprint")).alias("fingerprints")
    groups = (
        members.join(skewed_shards, "shard", "left")
        .groupBy("shard", tree_index.alias("tree"))
        .agg(nodes)
    )
    return map_batches(
        groups,
        _build_tree_batches,
        "shard long, tree long, fingerprints array<long>, parents array<int>",
    )


def _build_tree_batches(batches: Batches) -> Iterator[Sequence]:
    for batch in batches:
        fingerprints, sizes = flatten_lists(batch["fingerprints"])
        yield *batch.columns, to_list_array(build_trees(fingerprints, sizes), sizes)


def _search_trees(batches: Batches, radius: int) -> Iterator[Sequence]:
    for batch in batches:
        max_visits = (
            flatten_lists(batch["probes"])[1] * flatten_lists(batch["fingerprints"])[1]
        )
        for sub_batch in split_batch(batch, max_visits, _VISITS_PER_BATCH):
            fingerprints, sizes = flatten_lists(sub_batch["fingerprints"])
            forest = BkForest(
                fingerprints, flatten_lists(sub_batch["parents"])[0], sizes
            )
            yield contract_to_stars(
                *np.hstack(
                    list(forest.search(*flatten_lists(sub_batch["probes"]), radius))
                )
            )
