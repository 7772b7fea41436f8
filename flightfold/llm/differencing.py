"""Karmarkar-Karp multiway differencing: splits lengths into windows of nearly equal totals."""

import heapq
from collections.abc import Sequence
from math import ceil

Window = tuple[int, list[int]]
"""A window as ``(total length, item indices)``."""

ItemSlice = tuple[int, int, int]
"""A slice of an item as ``(item index, start, length)``."""


def partition_balanced(lengths: Sequence[int], num_windows: int) -> list[Window]:
    """Partition the items into at most ``num_windows`` windows with balanced totals.

    Each item starts as its own partial partition. The two partitions with the greatest difference
    between their largest and smallest window are merged repeatedly until one remains. Each merge
    pairs the largest windows with the smallest so that the imbalances cancel out. A partition is
    stored as a heap of its non-empty windows.
    """
    heap = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, max_total, windows = heapq.heappop(heap)
        _, _, other_max_total, other_windows = heapq.heappop(heap)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        num_empty = min(num_windows - len(windows), len(other_windows))
        smallest = [(0, [])] * num_empty + [
            heapq.heappop(windows) for _ in other_windows[num_empty:]
        ]
        max_total = max(max_total, other_max_total)
        for (total, items), (other_total, other_items) in zip(
            smallest, sorted(other_windows, reverse=True)
        ):
            heapq.heappush(windows, (total + other_total, items + other_items))
            max_total = max(max_total, total + other_total)
        min_total = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(heap, (min_total - max_total, tiebreaker, max_total, windows))
    return heap[0][3] if heap else []


def _window_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of windows needed.

    A window fits at most one item over half its capacity, two over a third, and so on.
    """
    bounds = (
        -(-sum(size * (n + 1) > capacity for size in lengths) // n) for n in range(1, 9)
    )
    return max(-(-sum(lengths) // capacity), *bounds)


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack items into windows of at most ``capacity`` and return each window's item indices.

    Items are first balanced across the fewest windows that could hold them. Windows within capacity
    are kept, and the items of overflowing windows are rebalanced across more windows than before.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(f"an item of length {max(lengths)} cannot fit in {capacity}")
    packed = [[item] for item, length in enumerate(lengths) if length == capacity]
    pending = [item for item, length in enumerate(lengths) if length < capacity]
    overflowing = []
    while pending:
        sizes = [lengths[item] for item in pending]
        min_windows = len(overflowing) + 1 + len(overflowing) // 64
        windows = partition_balanced(
            sizes, max(_window_count_lower_bound(sizes, capacity), min_windows)
        )
        overflowing = []
        for total, indices in windows:
            items = sorted(pending[index] for index in indices)
            (packed if total <= capacity else overflowing).append(items)
        pending = [item for items in overflowing for item in items]
    return packed


def reduce_padding(
    windows: Sequence[Sequence[int]],
    lengths: Sequence[int],
    capacity: int,
    max_padding: float,
) -> list[list[ItemSlice]]:
    """Redistribute the smallest windows into the others' free space, splitting items to fit.

    Removes only enough windows to bring the padding fraction down to ``max_padding``, or the total
    padding below one window.
    """
    sorted_windows = sorted(
        (sum(lengths[item] for item in items), items) for items in windows
    )
    min_windows = sum(lengths) / capacity
    num_excess = max(
        len(sorted_windows)
        - max(ceil(min_windows), int(min_windows / (1 - max_padding))),
        0,
    )
    window_slices = [
        [(item, 0, lengths[item]) for item in items] for _, items in sorted_windows
    ]
    pending = [
        item_slice for slices in window_slices[:num_excess] for item_slice in slices
    ]
    for (total, _), slices in zip(
        sorted_windows[num_excess:], window_slices[num_excess:]
    ):
        while pending and total < capacity:
            item, start, length = pending.pop()
            slice_length = min(length, capacity - total)
            slices.append((item, start, slice_length))
            total += slice_length
            if slice_length < length:
                pending.append((item, start + slice_length, length - slice_length))
    return window_slices[num_excess:]
