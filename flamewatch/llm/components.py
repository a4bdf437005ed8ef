"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flamewatch.sources.storage import materialize, release


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in its component.

    ``input_edges`` has the columns ``a`` and ``b``. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until every component is a star, and never increase the edge count. Neighbours are only aggregated or used in
    joins where Spark can split skewed keys, so node degree is not limited. Each iteration is materialized and the
    previous one released.
    """
    edges = input_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = materialize(
        edges.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _has_converged(edges):
        old_edges = edges
        edges = materialize(
            partial(_run_star_round, edges), "links", input_edges.sparkSession
        )
        release(old_edges)
    return edges


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each ``a``, ``b`` pair in place within a task. ``roots`` maps items to their set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's smallest neighbour.

    The result is materialized because Spark only splits a skewed join key, such as a giant component's root,
    if neither side of the join is an aggregate.
    """
    return materialize(
        edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest"),
        "lowest-neighbours",
    )


def _run_star_round(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    return (
        endpoints.groupBy("id")
        .agg(((F.min("side") == 0) & (F.count("*") > 1)).alias("inner"))
        .filter("inner")
        .isEmpty()
    )
