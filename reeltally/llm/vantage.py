"""Vantage-point trees for grouping all 64-bit fingerprints within a given Hamming distance.

Each node partitions its points by their distance to a vantage point. By the triangle inequality,
these distances differ by at most ``overlap`` for two points at most ``overlap`` apart. Extending
the inner branch ``overlap`` past the boundary therefore guarantees that every such pair shares a
branch, so all cross-branch comparisons can be pruned.

Over all 64 bits, a three-bit overlap would replicate 29% of the points at every level. However,
points within ``d`` bits are within ``d // 2`` on at least one 32-bit half, so one tree is built
per half. These replicate 14% per level: a replication factor of ``k ** 0.2`` for ``k`` leaves.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np

HALF_MASKS = (2**32 - 1, (2**32 - 1) << 32)

# ``inner`` is the inner child's index (``_NO_BRANCH`` for a leaf); the outer child is next to it.
NODE_DTYPE = np.dtype(
    [
        ("mask", "u8"),
        ("vantage", "u8"),
        ("radius", "i4"),
        ("inner", "i4"),
        ("size", "i8"),
    ]
)
_NO_BRANCH = -1

# Up to this size, brute-force comparison is faster than splitting the node again.
_LEAF_POINTS = 192
_NUM_VANTAGE_CANDIDATES = 3
# Minimum fraction of a node's pairs that a split must prune to justify the replication.
_MIN_SPLIT_GAIN = 0.1
_COMPARISONS_PER_BATCH = 2**20


def build_vp_trees(
    points: np.ndarray, max_distance: int, leaf_points: int
) -> np.ndarray:
    """Build both trees as a single ``NODE_DTYPE`` array, with the two roots first."""
    nodes = _split_breadth_first(points, HALF_MASKS, max_distance // 2, leaf_points)
    return np.array([node for node, _ in nodes], NODE_DTYPE)


def route_to_leaves(
    nodes: np.ndarray, points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Route arbitrary points through the trees, yielding batches of points and their leaf IDs."""
    node_ids = np.tile(np.arange(len(HALF_MASKS), dtype=np.int32), len(points))
    points = np.repeat(points, len(HALF_MASKS))
    while len(points):
        is_leaf = nodes["inner"][node_ids] == _NO_BRANCH
        yield points[is_leaf], node_ids[is_leaf]
        points = points[~is_leaf]
        node = nodes[node_ids[~is_leaf]]
        distance = np.bitwise_count((points ^ node["vantage"]) & node["mask"])
        inner, outer = _branch_masks(distance, node["radius"], max_distance // 2)
        points = np.concatenate([points[inner], points[outer]])
        node_ids = np.concatenate([node["inner"][inner], node["inner"][outer] + 1])


def find_component_roots(
    points: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Map each point to the first point of its connected component, using the tree for ``mask``.

    Edges are verified by exact Hamming distance over all 64 bits. They are merged with union-find
    as they are found, so memory stays linear in the number of points even for dense clusters.
    """
    parent = np.arange(len(points))
    for node, indices in _split_breadth_first(
        points, [mask], max_distance // 2, _LEAF_POINTS
    ):
        if node["inner"] == _NO_BRANCH:
            for left, right in _find_close_pairs(points[indices], max_distance):
                _union(parent, indices[left], indices[right])
    return points[_find_roots(parent, np.arange(len(points)))]


def _split_breadth_first(
    points: np.ndarray, masks: Sequence[int], overlap: int, leaf_points: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each node and the indices of its points in breadth-first order."""
    queue = deque((mask, np.arange(len(points), dtype=np.int32)) for mask in masks)
    next_node_id = len(queue)
    while queue:
        mask, indices = queue.popleft()
        split = len(indices) > leaf_points and _find_best_split(
            points[indices], mask, overlap
        )
        if split:
            vantage, radius, distance = split
            queue.extend(
                (mask, indices[branch])
                for branch in _branch_masks(distance, radius, overlap)
            )
            yield np.array(
                (mask, vantage, radius, next_node_id, len(indices)), NODE_DTYPE
            ), indices
            next_node_id += 2
        else:
            yield np.array((mask, 0, 0, _NO_BRANCH, len(indices)), NODE_DTYPE), indices


def _branch_masks(
    distance: np.ndarray, radius, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    return distance <= radius + overlap, distance > radius


def _find_best_split(points: np.ndarray, mask: int, overlap: int) -> tuple | None:
    """Return the (vantage, radius, distances) pruning the most pairs, or None if it is too few."""
    best_split, best_cost = None, 1 - _MIN_SPLIT_GAIN
    for vantage in points[:: -(-len(points) // _NUM_VANTAGE_CANDIDATES)]:
        distance = np.bitwise_count((points ^ vantage) & np.uint64(mask))
        cdf = np.cumsum(np.bincount(distance, minlength=33 + overlap)) / len(points)
        costs = cdf[overlap:] ** 2 + (1 - cdf[:33]) ** 2
        if costs.min() < best_cost:
            best_split = (vantage, int(costs.argmin()), distance)
            best_cost = costs.min()
    return best_split


def _find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    batch_size = max(1, _COMPARISONS_PER_BATCH // max(len(points), 1))
    for start in range(0, len(points), batch_size):
        distances = np.bitwise_count(
            points[start : start + batch_size, None] ^ points[start:]
        )
        left, right = np.divmod(
            np.flatnonzero(distances <= max_distance), len(points) - start
        )
        if (is_ordered := left < right).any():
            yield start + left[is_ordered], start + right[is_ordered]


def _union(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parent, left)
        right = _find_roots(parent, right)
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        np.minimum.at(parent, left, right)


def _find_roots(parent: np.ndarray, indices: np.ndarray) -> np.ndarray:
    while (parent[indices] != indices).any():
        parent[indices] = parent[parent[indices]]
        indices = parent[indices]
    return indices
