"""Connected components of a graph whose nodes are 64-bit integers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    stack,
    when,
)

from tidemark.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    Each iteration sets a node's parent to its smallest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge to the parents of its endpoints (Liu and Tarjan, "Simple Concurrent Connected
    Components Algorithms", 2019). Path lengths halve per iteration, the edge count never grows, and adjacency lists
    are never collected. Every iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    edges = _canonicalize_edges(edge_list, *map(col, edge_list.columns))
    while True:
        endpoints = edges.select(
            stack(lit(2), "high", "low", "low", lit(None)).alias("node", "lower")
        )
        # In a converged component, a node has either only larger neighbours or a single edge to a smaller one.
        not_converged = count("lower") + F.max(isnull("lower").cast("int")) > 1
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("parent"), not_converged.alias("unsettled")
        )
        nodes = materialize(nodes.filter(col("parent").isNotNull()), "parents")
        if not nodes.filter("unsettled").count():
            return nodes.select("node", col("parent").alias("root"))

        parents = nodes.select("node", "parent")
        edges = edges.join(parents.toDF("high", "of_high"), "high").join(
            parents.toDF("low", "of_low"), "low", "left"
        )
        new_src = when(col("low") == col("of_high"), col("high")).otherwise(
            col("of_high")
        )
        edges = _canonicalize_edges(edges, new_src, coalesce("of_low", "low"))


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, edge_indices = np.unique(np.stack((left, right)), return_inverse=True)
    roots = np.arange(len(nodes))
    while ((endpoint_roots := roots[edge_indices])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _canonicalize_edges(edge_list: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = edge_list.filter(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return materialize(edges.distinct(), "links")
