"""Connected components of a graph with long node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, isnull, least, when

from cartilha.llm.tasks import stored


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``input_edges`` has two non-null columns; edges are undirected and may be duplicated. In each iteration, a node's
    parent is its smallest neighbour with a lower id. The edge to the parent is redirected to the grandparent (pointer
    jumping), and every other edge is replaced by one between its endpoints' parents, until only stars remain. Path
    lengths halve in each iteration. Parents are computed with partial aggregation, and joins read materialized tables
    so that adaptive query execution can split skewed keys. No single task has to process an entire star.
    """
    edges = stored(
        _to_directed_edges(input_edges, *map(col, input_edges.columns)), "edges"
    )
    while True:
        parents = stored(
            edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
        )
        edges_with_parents = edges.join(
            parents.toDF("low", "above_low"), "low", "left"
        ).join(parents, "high")
        is_parent_edge = col("low") == col("parent")
        rewired_edges = _to_directed_edges(
            edges_with_parents,
            when(is_parent_edge, col("high")).otherwise(col("parent")),
            coalesce("above_low", "low"),
            (is_parent_edge & isnull("above_low")).alias("settled"),
        )
        edges = stored(
            rewired_edges.groupBy("high", "low").agg(
                bool_or("settled").alias("settled")
            ),
            "edges",
        )
        if edges.filter(~col("settled")).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = edges.drop("settled")


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch of edges to at most one per node before the shuffle, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate((left, right)), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _to_directed_edges(
    df: DataFrame, left: Column, right: Column, *extra_columns: Column
) -> DataFrame:
    high = greatest(left, right).alias("high")
    low = least(left, right).alias("low")
    return df.filter(left != right).select(high, low, *extra_columns)
