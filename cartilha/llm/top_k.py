"""Exact top-k inner product search using tiled matrix multiplication.

Queries are partitioned into blocks and candidates into shards, both of bounded size. Each task multiplies a block
by a shard one tile at a time and keeps only the top k per query, so the full score matrix is never shuffled. The
per-shard results are then merged with a tree aggregation. Nothing is broadcast, since both sides may be large.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from cartilha.llm.tasks import ship_library, stored
from cartilha.llm.vectors import to_list_array, flatten_lists

# Target number of vector components per query block or candidate shard.
BLOCK_COMPONENTS = 1 << 21
TILE_QUERIES = 256
TILE_CANDIDATES = 4096
# Number of partial top-k lists combined per query in each merge step.
MERGE_FAN_IN = 32

# The minimum long is the sentinel for excluded candidates, so valid scores stay above it.
_NO_SCORE, _MAX_SCORE = -(2**63), 2**63 - 1
_MAX_EXACT_DOUBLE = 2**53
_MAX_COMPONENT = float(2**62)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``, clamped to +/-2**62.

    Returns null if any component is null, NaN or infinite.
    """

    def quantize_component(x: Column) -> Column:
        return floor(
            greatest(
                lit(-_MAX_COMPONENT),
                least(scale * x.cast("double"), lit(_MAX_COMPONENT)),
            )
        )

    return when(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf),
        transform(vector, quantize_component),
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector`` (see ``quantize``); other columns are ignored. Ranks
    start at 1 and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned; if there are
    none, the result is empty. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded.
    Neither queries nor candidates are deduplicated. Scores are exact and saturate at +/-(2**63 - 1).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries, num_blocks = _partition_evenly(queries, "block", at_least=1)
    candidates, num_shards = _partition_evenly(
        candidates,
        "shard",
        at_least=math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, skip_own_id)

    ship_library(spark)
    query_groups = queries.withColumn("shard", _explode_range(num_shards)).groupBy(
        "block", "shard"
    )
    candidate_groups = candidates.withColumn(
        "block", _explode_range(num_blocks)
    ).groupBy("block", "shard")
    top_k_df = query_groups.cogroup(candidate_groups).applyInArrow(
        search,
        "query long, query_id long, shard long, best array<struct<loss: long, vec_id: long>>",
    )
    while num_shards > 1:
        merged_hits = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = floor(col("shard") / MERGE_FAN_IN)
        top_k_df = top_k_df.groupBy(
            "query", "query_id", parent_shard.alias("shard")
        ).agg(merged_hits.alias("best"))
        num_shards = math.ceil(num_shards / MERGE_FAN_IN)
    rank = col("index") + 1
    score = -col("hit.loss")
    hits_df = top_k_df.select("query_id", posexplode("best").alias("index", "hit"))
    return hits_df.select(
        "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _partition_evenly(
    vectors_df: DataFrame, partition_col: str, at_least: int
) -> tuple[DataFrame, int]:
    """Partition the valid rows evenly, regardless of id or value skew, and return them with the partition count.

    Rows are first materialized with a row id so that the assignment is deterministic across task retries.
    """
    valid_df = vectors_df.filter(
        isnotnull("vec_id") & forall("vector", lambda x: x.isNotNull())
    )
    columns = col("vec_id").cast("long"), col("vector").cast("array<long>")
    indexed_df = stored(
        valid_df.select(monotonically_increasing_id().alias("row"), *columns), "vectors"
    )
    num_rows, max_dim = indexed_df.agg(F.count("*"), F.max(size("vector"))).first()
    num_partitions = max(
        at_least, math.ceil(num_rows * (max_dim or 1) / BLOCK_COMPONENTS)
    )
    return (
        indexed_df.withColumn(
            partition_col, pmod(xxhash64("row"), lit(num_partitions))
        ),
        num_partitions,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's top ``k`` in one shard as ascending ``(loss, vec_id)`` pairs, where loss is ``-score``."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _to_matrices(
        block["vector"].combine_chunks(), shard["vector"].combine_chunks()
    )
    best_scores = np.full((len(block), min(k, len(shard))), _NO_SCORE)
    best_ids = np.zeros_like(best_scores)
    for query_start in range(0, len(block), TILE_QUERIES):
        rows = slice(query_start, query_start + TILE_QUERIES)
        for candidate_start in range(0, len(shard), TILE_CANDIDATES):
            columns = slice(candidate_start, candidate_start + TILE_CANDIDATES)
            scores = _to_int64(queries[rows] @ candidates[columns].T)
            if skip_own_id:
                scores[query_ids[rows, None] == candidate_ids[columns]] = _NO_SCORE
            top_indices = _top_k_indices(scores, k)
            merged_scores = np.hstack(
                (best_scores[rows], np.take_along_axis(scores, top_indices, axis=1))
            )
            merged_ids = np.hstack(
                (best_ids[rows], candidate_ids[columns][top_indices])
            )
            order = np.lexsort((merged_ids, ~merged_scores))[:, : best_scores.shape[1]]
            best_scores[rows] = np.take_along_axis(merged_scores, order, axis=1)
            best_ids[rows] = np.take_along_axis(merged_ids, order, axis=1)
    valid_mask = best_scores != _NO_SCORE
    hits = pa.StructArray.from_arrays(
        [-best_scores[valid_mask], best_ids[valid_mask]], ["loss", "vec_id"]
    )
    hits_per_query = to_list_array(hits, valid_mask.sum(axis=1))
    return pa.table(
        {
            "query": block["row"],
            "query_id": block["vec_id"],
            "shard": block["shard"],
            "best": hits_per_query,
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's top ``k`` scores without a full sort. Ties go to the lower index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    tied = scores == kth_score
    tied &= tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | tied)[1].reshape(-1, k)


def _to_matrices(*vector_arrays: pa.ListArray) -> list[np.ndarray]:
    """Convert the inputs to matrices of equal width, using the fastest dtype that keeps their product exact."""
    flattened = [flatten_lists(vectors) for vectors in vector_arrays]
    width = min(int(lengths.max(initial=0)) for _, lengths in flattened)
    score_bound = width * math.prod(
        max(int(values.max(initial=1)), -int(values.min(initial=0)))
        for values, _ in flattened
    )
    dtype = (
        np.float64
        if score_bound <= _MAX_EXACT_DOUBLE
        else np.int64 if score_bound <= _MAX_SCORE else object
    )
    matrices = []
    for values, lengths in flattened:
        mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
        matrix = np.zeros(mask.shape, dtype)
        matrix[mask] = values
        matrices.append(matrix[:, :width])
    return matrices


def _to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-_MAX_SCORE, _MAX_SCORE) if scores.dtype == object else scores
    ).astype(np.int64)
