"""Tests for top-k search against a brute-force reference that scores and sorts every pair."""

from math import inf, nan
from random import Random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cartilha.llm import top_k
from cartilha.llm.queries import nearest_embeddings
from cartilha.reports import get_report_sql
from tests.llm.support import assert_rows_equal, table

VECTOR_SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = 2**63 - 1


def reference_top_k(queries, candidates, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        ranked = sorted(
            (-max(-INT64_MAX, min(score, INT64_MAX)), vec_id)
            for score, vec_id in scores
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return hits


def tied_vectors(count):
    random = Random(count)
    return [
        (vec_id, random.choices([-1, 0, 1], k=3))
        for vec_id in random.sample(range(-count, count), count)
    ]


def test_sample_embeddings_match_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/embeddings.parquet").create("embeddings")
    assert_rows_equal(
        nearest_embeddings(spark, sample_dir),
        connection.execute(get_report_sql(nearest_embeddings)).fetchall(),
    )


def test_tie_breaking_is_consistent_across_blocks_and_merge_levels(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(top_k, "BLOCK_COMPONENTS", 60)
    monkeypatch.setattr(top_k, "MERGE_FAN_IN", 2)
    rows = tied_vectors(150)
    hits_df = top_k.top_k_search(
        table(spark, VECTOR_SCHEMA, rows[:40]), table(spark, VECTOR_SCHEMA, rows), 7
    )
    assert "Join" not in plan_of(hits_df)
    assert_rows_equal(hits_df, reference_top_k(rows[:40], rows, 7))


@pytest.mark.parametrize("k", [1, 5, 200])
def test_tiled_shard_search_matches_reference(monkeypatch, k):
    monkeypatch.setattr(top_k, "TILE_QUERIES", 7)
    monkeypatch.setattr(top_k, "TILE_CANDIDATES", 9)
    rows = tied_vectors(60)
    shard = pa.Table.from_pylist(
        [
            {"row": 0, "shard": 0, "vec_id": vec_id, "vector": vector}
            for vec_id, vector in rows
        ]
    )
    hits = [
        (query["query_id"], rank, hit["vec_id"], -hit["loss"])
        for query in top_k._search_shard(shard, shard, k, True).to_pylist()
        for rank, hit in enumerate(query["best"], 1)
    ]
    assert_rows_equal(hits, reference_top_k(rows, rows, k))


def test_handles_edge_case_vectors(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, []), (3, [5])]
    valid_rows += [(4, [2**30 + 1, 1, 9]), (5, [2**30 + 1]), (6, [-(2**62)] * 3)]
    vectors_df = table(
        spark, VECTOR_SCHEMA, [*valid_rows, (None, [9, 9]), (7, None), (8, [1, None])]
    )
    vectors_df = vectors_df.withColumns(
        {name: lit("x") for name in ("row", "shard", "block", "score", "rank")}
    )
    assert_rows_equal(
        top_k.top_k_search(vectors_df, vectors_df, 10),
        reference_top_k(valid_rows, valid_rows, 10),
    )


def test_returns_no_hits_without_queries_or_other_candidates(spark):
    empty_df = table(spark, VECTOR_SCHEMA, [])
    single_df = table(spark, VECTOR_SCHEMA, [(1, [3])])
    for queries_df, candidates_df in (
        (empty_df, empty_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert_rows_equal(top_k.top_k_search(queries_df, candidates_df, 5), [])
    assert_rows_equal(
        top_k.top_k_search(single_df, single_df, 5, skip_own_id=False), [(1, 1, 1, 9)]
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [[0.5, -0.001, 0.999], [3e38], [], None, [1.0, None], [nan], [inf], [-inf]]
    quantized_df = table(spark, "embedding array<float>", zip(rows)).select(
        top_k.quantize(col("embedding"), 256)
    )
    assert_rows_equal(quantized_df, zip([[128, -1, 255], [2**62], [], *[None] * 5]))
