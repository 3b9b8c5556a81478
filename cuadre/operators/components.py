"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration
halves the length of long paths, and the number of edges never grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.operators.skew import with_group_aggregates
from cuadre.sources.scratch import materialize


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` contains the ``scope`` columns, ``node`` and ``neighbour``. Each scope is treated as a
    separate graph. Root nodes and isolated nodes are omitted from the output.
    """
    oriented_edges = edges.filter("node <> neighbour").select(
        *scope,
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    )
    oriented_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(oriented_edges, scope):
        oriented_edges = materialize(
            _small_star(materialize(_large_star(oriented_edges, scope)), scope)
        )
    return oriented_edges.withColumnRenamed("neighbour", "root")


def _large_star(oriented_edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(oriented_edges, scope), scope)
        .filter("neighbour > node")
        .selectExpr(*scope, "neighbour AS node", "least(node, lowest) AS neighbour")
    )


def _small_star(oriented_edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    source_node_expr = "if(neighbour = lowest, node, neighbour)"
    return (
        _with_min_neighbour(oriented_edges, scope)
        .selectExpr(*scope, f"{source_node_expr} AS node", "lowest AS neighbour")
        .distinct()
    )


def _is_star_forest(oriented_edges: DataFrame, scope: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return (
        _symmetrize_edges(oriented_edges, scope)
        .groupBy(*scope, "node")
        .agg(
            F.count("*").alias("degree"),
            F.expr("bool_or(neighbour < node)").alias("is_child"),
        )
        .filter("is_child AND degree > 1")
        .isEmpty()
    )


def _symmetrize_edges(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.unionByName(
        edges.selectExpr(*scope, "neighbour AS node", "node AS neighbour")
    )


def _with_min_neighbour(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    aggregates = {"lowest": (F.min, "neighbour")}
    return with_group_aggregates(edges, [*scope, "node"], ["neighbour"], aggregates)
