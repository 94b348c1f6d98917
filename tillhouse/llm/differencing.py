"""Balanced window packing using the Karmarkar-Karp largest differencing method."""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence
from operator import itemgetter

# A window is a (total size, item indices) pair. A partial partition lists its non-empty windows in
# ascending order of total size.
Window = tuple[int, list[int]]

_MIN_GROWTH = 0.005
_window_total = itemgetter(0)


def partition(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition the items into at most ``num_windows`` windows of near-equal total size.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged,
    pairing the largest window of one with the smallest of the other, until only one remains.
    """
    heap = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreak, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = _merge_partitions(*sorted([first, second], key=len), num_windows)
        min_total = _window_total(merged[0]) if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_total - _window_total(merged[-1]), tiebreak, merged))
    return heap[0][2] if heap else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[Window]:
    """Pack the items, raising the window count from a lower bound until none exceeds capacity."""
    if max(sizes, default=0) > capacity:
        raise ValueError(f"An item is larger than the capacity of {capacity}")
    num_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes), 1
    )
    while True:
        windows = partition(sizes, num_windows)
        excess = sum(max(total - capacity, 0) for total, _ in windows)
        if not excess:
            return windows
        num_windows += max(-(-excess // capacity), int(_MIN_GROWTH * num_windows))


def _merge_partitions(
    shorter: list[Window], longer: list[Window], num_windows: int
) -> list[Window]:
    # Empty windows are the smallest, so they pair with the other side's largest. Merge the rest.
    num_pairs = max(len(shorter) + len(longer) - num_windows, 0)
    for index, (total, items) in enumerate(reversed(longer[:num_pairs])):
        items += shorter[index][1]
        shorter[index] = total + _window_total(shorter[index]), items
    del longer[:num_pairs]
    for window in shorter:
        insort(longer, window, key=_window_total)
    return longer
