"""Exact Hamming-distance self-join of 64-bit fingerprints using vantage-point trees.

Each node computes every fingerprint's distance to its vantage point. By the triangle inequality,
if two fingerprints are within ``reach`` of each other, so are those distances. The inner branch
takes distances up to ``threshold + reach`` and the outer branch those above ``threshold``, so both
points of a close pair always share a branch and no cross-branch comparisons are needed.

The top levels partition the data into overlapping shards, and each task builds its own subtree.

The overlap determines the cost. Over all 64 bits, a reach of 3 replicates 29% of the fingerprints
at every level. However, a pair within 3 bits is within 1 bit on one of its 32-bit halves, where the
overlap is 14%. Using one tree per half therefore reduces the work from O(n^1.58) to O(n^1.23).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.batches import broadcast_by_value

LEAF_POINTS = 256
MAX_SHARD_POINTS = 1 << 20
SAMPLE_PER_SHARD = 16

_NUM_VANTAGE_CANDIDATES = 4
_BLOCK_COMPARISONS = 1 << 21


class HammingMetric(NamedTuple):
    """Hamming distance on the bits of ``mask``, where close pairs differ by at most ``reach``."""

    mask: np.uint64
    reach: int


class Split(NamedTuple):
    metric: HammingMetric
    vantage: np.uint64
    threshold: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks for the inner and outer branches. Boundary points are in both."""
        distance = np.bitwise_count((points ^ self.vantage) & self.metric.mask)
        return distance <= self.threshold + self.metric.reach, distance > self.threshold


class Node(NamedTuple):
    """An internal node of the partitioning tree. An integer child is a shard id."""

    split: Split
    inner: Node | int
    outer: Node | int


def find_close_pairs(
    points: DataFrame, radius: int, max_sample: int = 1 << 17
) -> DataFrame:
    """Return all id pairs, as ``node < neighbour``, whose fingerprints are within ``radius`` bits.

    ``points`` must have ``id`` and a distinct, non-null ``fingerprint``, and is scanned three
    times. Shard boundaries come from a sample of at most ``max_sample`` points; the result does not
    depend on the sample.
    """
    return _search_shards(points, radius, max_sample, _find_shard_pairs).distinct()


def spanning_links(
    points: DataFrame, radius: int, max_sample: int = 1 << 17
) -> DataFrame:
    """Return edges that form the same connected components as ``find_close_pairs``.

    Each shard emits at most one edge per point.
    """
    return _search_shards(points, radius, max_sample, _spanning_forest)


def _search_shards(
    points: DataFrame, radius: int, max_sample: int, search: Callable
) -> DataFrame:
    if not 0 <= radius <= 64:
        raise ValueError("the radius must be from 0 to 64 bits")
    full_metric = HammingMetric(np.uint64(2**64 - 1), radius)
    # Fall back to all 64 bits when a cluster is too similar to split on the tree's 32-bit half.
    metrics = [
        (HammingMetric(np.uint64(0xFFFFFFFF << shift), radius // 2), full_metric)
        for shift in (0, 32)
    ]
    sample = _sample(points, max_sample)
    trees = broadcast_by_value(
        points.sparkSession,
        [_build_tree(sample, tree_metrics, count()) for tree_metrics in metrics],
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for tree_index, tree in enumerate(trees.value):
                shards, shard_rows = zip(
                    *_route_to_shards(
                        tree, _unsigned_fingerprints(batch), np.arange(len(batch))
                    )
                )
                shard_ids = (
                    np.repeat(shards, [len(rows) for rows in shard_rows]) * 2
                    + tree_index
                )
                yield batch.take(np.concatenate(shard_rows)).append_column(
                    "shard", pa.array(shard_ids)
                )

    def search_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("id")
        edges = list(
            search(_unsigned_fingerprints(shard), metrics[key[0].as_py() % 2], radius)
        )
        node, neighbour = shard["id"].to_numpy()[np.concatenate(edges, axis=1)]
        return pa.table({"node": node, "neighbour": neighbour})

    return (
        points.select("id", "fingerprint")
        .mapInArrow(assign_shards, "id bigint, fingerprint bigint, shard bigint")
        .groupBy("shard")
        .applyInArrow(search_shard, "node bigint, neighbour bigint")
    )


def _sample(points: DataFrame, max_sample: int) -> np.ndarray:
    """Sample about ``SAMPLE_PER_SHARD`` points per shard, up to ``max_sample`` in total.

    The target shard size is chosen to use all tasks while keeping each one small.
    """
    n_points = points.count()
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = min(max(n_points // (2 * n_partitions), LEAF_POINTS), MAX_SHARD_POINTS)
    step = max(shard_size // SAMPLE_PER_SHARD, n_points // max_sample + 1)
    sample = points.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(step)) == 0).limit(
        max_sample
    )
    return np.sort(_unsigned_fingerprints(sample.select("fingerprint").toArrow()))


def _unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _choose_split(
    points: np.ndarray, metrics: tuple[HammingMetric, ...]
) -> Split | None:
    """Return the best split for the first metric to save at least 10% of comparisons, or None."""
    candidates = points[:: len(points) // _NUM_VANTAGE_CANDIDATES + 1]
    for metric in metrics:
        distances = np.bitwise_count((candidates[:, None] ^ points) & metric.mask)
        cum_counts = np.cumsum(
            [np.bincount(row, minlength=129) for row in distances], axis=1
        )
        n_inner = cum_counts[:, metric.reach :][:, :65]
        n_outer = len(points) - cum_counts[:, :65]
        cost = (n_inner / len(points)) ** 2 + (n_outer / len(points)) ** 2
        if cost.min() <= 0.9:
            best, threshold = np.unravel_index(cost.argmin(), cost.shape)
            return Split(metric, candidates[best], int(threshold))
    return None


def _build_tree(
    sample: np.ndarray, metrics: tuple[HammingMetric, ...], shard_ids: Iterator[int]
) -> Node | int:
    split = _choose_split(sample, metrics) if len(sample) > SAMPLE_PER_SHARD else None
    if split is None:
        return next(shard_ids)
    return Node(
        split,
        *(
            _build_tree(sample[mask], metrics, shard_ids)
            for mask in split.sides(sample)
        ),
    )


def _route_to_shards(
    tree: Node | int, points: np.ndarray, indices: np.ndarray
) -> Iterator[tuple]:
    """Yield (shard id, row indices) for each shard that receives any of ``indices``."""
    if isinstance(tree, int):
        yield tree, indices
        return
    for branch, mask in zip(
        (tree.inner, tree.outer), tree.split.sides(points[indices])
    ):
        if mask.any():
            yield from _route_to_shards(branch, points, indices[mask])


def _find_shard_pairs(
    points: np.ndarray, metrics: tuple[HammingMetric, ...], radius: int
) -> Iterator[np.ndarray]:
    """Yield a shard's close pairs in blocks, as (2, n) index arrays with the lower index first."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        subset = points[indices]
        split = _choose_split(subset, metrics) if len(indices) > LEAF_POINTS else None
        if split is not None:
            stack += [indices[mask] for mask in split.sides(subset)]
            continue
        step = max(1, _BLOCK_COMPARISONS // len(indices))
        for start in range(0, len(indices), step):
            is_close = (
                np.bitwise_count(subset[start : start + step, None] ^ subset[start:])
                <= radius
            )
            pairs = np.array(np.nonzero(is_close)) + start
            yield indices[pairs[:, pairs[0] < pairs[1]]]


def _spanning_forest(
    points: np.ndarray, metrics: tuple[HammingMetric, ...], radius: int
) -> Iterator[np.ndarray]:
    """Run union-find over a shard's close pairs, block by block, and yield (root, point) edges.

    The root is the lowest index in the point's connected component.
    """
    parent = np.arange(len(points))

    def find_roots(indices: np.ndarray) -> np.ndarray:
        while not np.array_equal(
            roots := parent[indices], grandparents := parent[roots]
        ):
            parent[indices] = grandparents
        return roots

    for pairs in _find_shard_pairs(points, metrics, radius):
        while pairs.size:
            pairs = np.sort(find_roots(pairs), axis=0)
            pairs = pairs[:, pairs[0] < pairs[1]]
            np.minimum.at(parent, pairs[1], pairs[0])
    all_indices = np.arange(len(points))
    edges = np.array([find_roots(all_indices), all_indices])
    yield edges[:, edges[0] < edges[1]]
