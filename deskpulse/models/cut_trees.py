"""Executor-side random cut tree operations: building a tree from a sample and scoring batches of points.

Trees follow Guha, Mishra, Roy and Schrijvers, "Robust Random Cut Forest Based Anomaly Detection on Streams" (2016):
each cut picks a feature with probability proportional to its range, then a value uniformly within that range. A point's
raw score is the expected value of 1 / (depth + 1), where depth is the level at which a cut would isolate it from the
tree's sample. Unlike a displacement-based score, it does not increase near a heavily duplicated value.
"""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sensor readings have low cardinality, so each task caches this many scores (about 50 MB) to avoid recomputing them.
MAX_CACHED_POINTS = 2**18
# Cap ranges and distances so that their sums stay finite for any sensor reading.
_MAX_EXTENT = 1e300
# Filter out points that have reached a leaf only every few levels, since filtering costs more than a traversal step.
_LEVELS_PER_CHECK = 4


def grow_tree(
    counts: Counter, features: Sequence[str], rng: random.Random
) -> list[tuple]:
    """Build a random cut tree from distinct points and their ``counts``.

    Returns one tuple per node: id, parent id, point count, bounds, cut feature and cut value. Nodes are numbered
    breadth-first, so a left child has an odd id and its right sibling has the next id.
    """
    nodes, queue = [], [(None, list(counts))]
    for node_id, (parent_id, points) in enumerate(queue):
        bounds = [(min(values), max(values)) for values in zip(*points)]
        feature = cut = None
        if len(points) > 1:
            ranges = {
                axis: min(high - low, _MAX_EXTENT)
                for axis, (low, high) in enumerate(bounds)
                if low < high
            }
            (axis,) = rng.choices(list(ranges), list(ranges.values()))
            (low, high), frac = bounds[axis], rng.random()
            feature, cut = features[axis], max(
                low, min(low * (1 - frac) + high * frac, math.nextafter(high, low))
            )
            queue.append((node_id, [point for point in points if point[axis] <= cut]))
            queue.append((node_id, [point for point in points if point[axis] > cut]))
        nodes.append(
            (
                node_id,
                parent_id,
                sum(map(counts.get, points)),
                *sum(bounds, ()),
                feature,
                cut,
            )
        )
    return nodes


class FlatTrees(NamedTuple):
    """A forest stored as arrays indexed by node. A leaf is its own child, and a root's parent is -1."""

    roots: np.ndarray
    parent: np.ndarray
    first_child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray
    span: np.ndarray
    score_if_parted: np.ndarray
    score_if_equal: np.ndarray


def flatten(nodes: pa.Table, features: Sequence[str]) -> FlatTrees:
    """Convert ``nodes``, which must be sorted by tree id and node id, to flat arrays for scoring."""

    def get_column(name: str, fill_value: object = 0) -> np.ndarray:
        return nodes[name].fill_null(fill_value).to_numpy()

    index = np.arange(len(nodes))
    node_id = get_column("node_id")
    parent = np.where(node_id > 0, index - node_id + get_column("parent_id"), -1)
    first_child = index.copy()
    first_child[parent[node_id % 2 == 1]] = index[node_id % 2 == 1]
    level, ancestor = np.zeros(len(index)), index
    while (ancestor >= 0).any():
        level = level + (ancestor >= 0)
        ancestor = np.where(ancestor >= 0, parent[ancestor], -1)
    low, high = (
        np.array([get_column(f"{name}_{bound}") for name in features])
        for bound in ("min", "max")
    )
    with np.errstate(over="ignore"):
        span = np.minimum((high - low).sum(axis=0), _MAX_EXTENT)
    return FlatTrees(
        roots=index[node_id == 0],
        parent=parent,
        first_child=first_child,
        axis=np.argmax(
            [get_column("cut_feature", "") == name for name in features], axis=0
        ),
        cut=get_column("cut_value", math.inf),
        low=low,
        high=high,
        span=span,
        score_if_parted=1 / level,
        # Duplicate points cannot be separated by a cut, so use the depth they would have in a balanced subtree.
        score_if_equal=1 / (level + np.log2(1 + get_column("point_count"))),
    )


def score_batches(
    trees: FlatTrees, batches: Iterator[pa.StructArray]
) -> Iterator[np.ndarray]:
    """Yield the raw scores for each batch of points. Scores for non-finite points are not meaningful."""
    cache: dict[tuple, float] = {}
    for batch in batches:
        points = list(
            zip(
                *np.nan_to_num(
                    [field.to_numpy(zero_copy_only=False) for field in batch.flatten()]
                ).tolist()
            )
        )
        if len(cache) > MAX_CACHED_POINTS:
            cache.clear()
        if uncached := list(set(points).difference(cache)):
            with np.errstate(over="ignore"):
                cache.update(
                    zip(
                        uncached,
                        _compute_raw_scores(
                            trees, np.array(uncached).T.copy()
                        ).tolist(),
                    )
                )
        yield np.fromiter(map(cache.get, points), float)


def _compute_raw_scores(trees: FlatTrees, points: np.ndarray) -> np.ndarray:
    """Compute raw scores for ``points``, an array of shape (n_features, n_points).

    Each point traverses down to its leaf, then back up while it lies outside the node's bounding box. If the box is
    expanded to include the point, a random cut isolates it with probability distance to the box / expanded span.
    """
    n_points = points.shape[1]
    offset = trees.axis * n_points
    total = np.zeros(n_points)
    for root in trees.roots:
        leaf, active = np.full(n_points, root), np.arange(n_points)
        while len(active):
            node = leaf[active]
            for _ in range(_LEVELS_PER_CHECK):
                node = trees.first_child[node] + (
                    points.take(offset[node] + active) > trees.cut[node]
                )
            leaf[active] = node
            active = active[trees.first_child[node] != node]

        score, node, active = trees.score_if_equal[leaf], leaf, np.arange(n_points)
        while len(active):
            distance = sum(
                np.maximum(
                    low[node] - values[active], values[active] - high[node]
                ).clip(0, _MAX_EXTENT)
                for values, low, high in zip(points, trees.low, trees.high)
            )
            outside = np.flatnonzero((distance > 0) & (node >= 0))
            active, node, distance = active[outside], node[outside], distance[outside]
            score[active] += (trees.score_if_parted[node] - score[active]) * (
                distance / (distance + trees.span[node])
            )
            node = trees.parent[node]
        total += score
    return total / max(len(trees.roots), 1)
