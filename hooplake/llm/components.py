"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.storage import materialize_table
from hooplake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component `label` for each `node` that `edges` (`a`, `b`) connects to another node.

    Nodes share a label if and only if they are connected. Each iteration contracts the graph by relabelling every
    node with the lowest-hash id among itself and its neighbours, then dropping self-loops. The hash changes each
    iteration, so even a long chain shrinks by a constant factor. An iteration costs one aggregation, with a
    map-side combine, and two joins, whose skewed keys Spark splits.
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        rank_a, rank_b = (
            F.xxhash64(endpoint, F.lit(len(mappings))) for endpoint in "ab"
        )
        ranked = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("label"),
            F.least(rank_a, rank_b).alias("rank"),
        )
        # A table has accurate size statistics. A checkpoint keeps Spark's estimate, which the joins cube each iteration.
        mapping = materialize_table(
            ranked.groupBy("node").agg(F.min_by("label", "rank").alias("label")),
            "names",
        ).rows
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "label", labels)
    return labels


def find_local_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, for ids in `range(num_nodes)`. Edges must fit in one task."""
    roots = np.arange(num_nodes)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[a] != roots[b]
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
    return roots


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "new_name"), column, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
