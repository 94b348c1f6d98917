"""Best-fit-decreasing bin packing."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

# Relative tolerance of the capacity search for a given number of bins.
_CAPACITY_PRECISION = 1e-4


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """Return the zero-based bin index of each item.

    Items are placed largest first, each in the fullest bin it fits, or else in a new bin. Ties go
    to the earlier item and the earlier bin. An item that exceeds the capacity gets its own bin.
    """
    bins = [0] * len(sizes)
    num_bins = 0
    open_bins = _OpenBinTreap()
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        free_space, bins[item] = open_bins.take_tightest(sizes[item]) or (
            capacity,
            num_bins,
        )
        num_bins = max(num_bins, bins[item] + 1)
        open_bins.add(free_space - sizes[item], bins[item])
    return bins


def fit_into(sizes: Sequence[int], bins: int) -> list[int]:
    """Pack the items into at most ``bins`` bins, using approximately the smallest capacity."""
    # Items larger than the average load get a bin each; the rest share the remaining bins.
    total, shared_bins = sum(sizes), bins
    for size in sorted(sizes, reverse=True)[: bins - 1]:
        if size * shared_bins > total:
            total, shared_bins = total - size, shared_bins - 1
    lower_bound = -(-total // shared_bins) - 1
    precision = step = max(1, int(_CAPACITY_PRECISION * lower_bound))

    while (
        max(best := best_fit_decreasing(sizes, lower_bound + step), default=0) >= bins
    ):
        lower_bound, step = lower_bound + step, 2 * step
    while step > precision:
        step //= 2
        candidate = best_fit_decreasing(sizes, lower_bound + step)
        if max(candidate) < bins:
            best = candidate
        else:
            lower_bound += step
    return best


@dataclass(slots=True)
class _TreapNode:
    key: tuple[int, int]
    priority: float
    left: _TreapNode | None = None
    right: _TreapNode | None = None


class _OpenBinTreap:
    """A treap (randomised binary search tree) of open bins, ordered by free space."""

    def __init__(self) -> None:
        self._root: _TreapNode | None = None
        self._random = random.Random(0)

    def add(self, free_space: int, bin_index: int) -> None:
        node = _TreapNode((free_space, bin_index), self._random.random())
        left, right = _split_treap(self._root, node.key)
        self._root = _merge_treaps(_merge_treaps(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the fullest bin that fits ``size``, if any, and return its free space and index."""
        node, parent, best = self._root, None, None
        while node:
            fits = node.key[0] >= size
            best = (node, parent) if fits else best
            node, parent = node.left if fits else node.right, node
        if not best:
            return None
        node, parent = best
        subtree = _merge_treaps(node.left, node.right)
        if not parent:
            self._root = subtree
        elif parent.left is node:
            parent.left = subtree
        else:
            parent.right = subtree
        return node.key


def _split_treap(
    node: _TreapNode | None, key: tuple[int, int]
) -> tuple[_TreapNode | None, _TreapNode | None]:
    if not node:
        return None, None
    if node.key < key:
        node.right, right = _split_treap(node.right, key)
        return node, right
    left, node.left = _split_treap(node.left, key)
    return left, node


def _merge_treaps(
    left: _TreapNode | None, right: _TreapNode | None
) -> _TreapNode | None:
    if not left or not right:
        return left or right
    if left.priority > right.priority:
        left.right = _merge_treaps(left.right, right)
        return left
    right.left = _merge_treaps(left, right.left)
    return right
