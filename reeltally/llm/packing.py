"""Best-fit-decreasing bin packing, computed on a size histogram rather than individual items."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

# (size, item count) pairs in descending order of size.
Histogram = Sequence[tuple[int, int]]


class BinAssignment(NamedTuple):
    """Assigns the next ``items`` items, in descending order of size, to one ``bin``."""

    bin: int
    items: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[BinAssignment]:
    """Assign each item to the open bin with the least free space that fits it, or to a new bin.

    Ties go to the first bin, and an oversized item gets its own bin. The best bin for an item
    remains the best for items of the same size until it is full, so they are assigned in one step.
    Each step exhausts a size or at least halves a bin's free space, so there is no per-item cost.
    """
    assignments, open_bins, num_bins = [], None, 0
    for size, count in histogram:
        while count:
            open_bins, best_fit = _pop_ceiling(open_bins, (size, 0))
            free_space, bin_id = best_fit or (capacity, num_bins)
            num_bins += best_fit is None
            num_items = min(count, max(free_space // size, 1))
            assignments.append(BinAssignment(bin_id, num_items))
            count -= num_items
            if free_space > num_items * size:
                open_bins = _insert(open_bins, (free_space - num_items * size, bin_id))
    return assignments


def find_tight_capacity(histogram: Histogram, num_bins: int) -> int:
    """Search upward from the average load for a capacity just large enough for ``num_bins`` bins."""

    def is_feasible(capacity: int) -> bool:
        return all(
            assignment.bin < num_bins
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    # Items larger than the average load each fill a bin, lowering the average for the other bins.
    load = sum(size * count for size, count in histogram)
    remaining_bins = num_bins
    for size, count in histogram:
        if size * remaining_bins <= load:
            break
        load = load - size * count
        remaining_bins = remaining_bins - count
    lower_bound = max(-(-load // remaining_bins) - 1, 0) if remaining_bins else 0
    step = 1
    while not is_feasible(lower_bound + step):
        lower_bound, step = lower_bound + step, step * 2
    while step > 1:
        step //= 2
        if not is_feasible(lower_bound + step):
            lower_bound += step
    return lower_bound + 1


class _AvlNode(NamedTuple):
    """An AVL tree of open bins, keyed by (free space, bin id); None is the empty tree."""

    left: _AvlNode | None
    key: tuple[int, int]
    right: _AvlNode | None
    height: int


def _insert(tree: _AvlNode | None, key: tuple[int, int]) -> _AvlNode:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(tree: _AvlNode | None, min_key: tuple[int, int]) -> tuple:
    """Remove the smallest key >= ``min_key``; return the new tree and that key (None if absent)."""
    if tree is None:
        return None, None
    if tree.key < min_key:
        right, popped_key = _pop_ceiling(tree.right, min_key)
        return _rebalance(tree.left, tree.key, right), popped_key
    left, popped_key = _pop_ceiling(tree.left, min_key)
    if popped_key:
        return _rebalance(left, tree.key, tree.right), popped_key
    right, successor = _pop_ceiling(tree.right, min_key)
    return _rebalance(left, successor, right) if successor else left, tree.key


def _rebalance(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    """Join two trees whose heights differ by at most two, rotating if they differ by two."""
    if _height(left) > _height(right) + 1:
        outer, pivot, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot, outer),
        )
    return _make_node(left, key, right)


def _make_node(
    left: _AvlNode | None, key: tuple[int, int], right: _AvlNode | None
) -> _AvlNode:
    return _AvlNode(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _AvlNode | None) -> int:
    return tree.height if tree else 0
