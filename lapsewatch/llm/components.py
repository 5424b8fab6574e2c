"""Connected components: in-memory union-find and a distributed DataFrame implementation."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from lapsewatch.operators.joins import MAX_BROADCAST_ROWS, Lookup
from lapsewatch.session import materialize


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place; ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted from the output. In each iteration, a node takes its smallest neighbour
    as its parent. The edge to the parent is redirected to the grandparent (pointer jumping), which
    halves long chains, and every other edge is moved to the parents of its endpoints. The edge
    count never grows and no task collects a node's neighbours, so a giant component does not cause
    partition skew.
    """
    edges = _stored(edges, *map(col, edges.columns), moved=lit(True))
    while not edges.filter("moved").isEmpty():
        parents = Lookup.of(edges.groupBy("high").agg(F.min("low")), max_broadcast_rows)
        edges = parents.renamed("high", "above_high").join(edges, ["high"], "low")
        edges = parents.renamed("low", "above_low").join(edges, ["low"], "high", "left")
        is_parent_edge = col("low") == col("above_high")
        edges = _stored(
            edges,
            when(is_parent_edge, col("high")).otherwise(col("above_high")),
            coalesce("above_low", "low"),
            moved=~is_parent_edge | col("above_low").isNotNull(),
        )
    return edges.selectExpr("high AS node", "low AS root")


def _stored(edges: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return materialize(
        edges.filter(src != dst).groupBy(*endpoints).agg(F.max(moved).alias("moved"))
    )
