"""Bin packing over a length histogram using bin completion (Korf, AAAI 2002 and IJCAI 2003).

``counts[n]`` is the number of items of length ``n``, and the bin capacity is ``len(counts) - 1``. Items of equal length
are interchangeable, so the problem size scales with the capacity rather than the number of items.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BinPattern = tuple[tuple[int, int], ...]
"""The content of one bin: pairs of a length and how many items of it."""

Layout = list[tuple[BinPattern, int]]
"""Fillings, each with the number of bins that are filled so."""

# Number of search nodes between attempts to complete the partial layout with best fit.
_NODES_PER_INCUMBENT = 16


def bins_used(layout: Layout) -> int:
    return sum(n_bins for _, n_bins in layout)


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Compute a lower bound on the bin count from wasted space that large items leave and small items cannot fill."""
    capacity = len(counts) - 1
    cumulative_volume = np.cumsum(counts * np.arange(capacity + 1))
    residuals = np.arange((capacity + 1) // 2)
    waste = max(
        0,
        (
            np.cumsum(counts[capacity - residuals] * residuals)
            - cumulative_volume[residuals]
        ).max(),
    )
    return -(-int(cumulative_volume[-1] + waste) // capacity)


def best_fit_decreasing(counts: np.ndarray) -> Layout:
    """Place each item, longest first, in the fullest bin that fits it. Identical bins are updated as a batch."""
    capacity = len(counts) - 1
    bins_by_residual: defaultdict[int, Layout] = defaultdict(
        list, {capacity: [((), int(counts.sum()))]}
    )
    residual_mask = 1 << capacity
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            feasible_mask = residual_mask >> length
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            pattern, n_bins = bins_by_residual[residual].pop()
            items_per_bin = min(residual // length, remaining)
            n_updated = min(n_bins, remaining // items_per_bin)
            if n_updated < n_bins:
                bins_by_residual[residual].append((pattern, n_bins - n_updated))
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
            bins_by_residual[residual - items_per_bin * length].append(
                ((*pattern, (length, items_per_bin)), n_updated)
            )
            residual_mask |= 1 << (residual - items_per_bin * length)
            remaining -= n_updated * items_per_bin
    return [
        (pattern, n_bins)
        for layout in bins_by_residual.values()
        for pattern, n_bins in layout
        if pattern
    ]


@dataclass(frozen=True)
class _Node:
    step: Layout
    bins: int
    left: np.ndarray
    bound: int
    branches: Iterator[tuple[BinPattern, int] | None]


def complete_bins(counts: np.ndarray, max_nodes: int) -> Layout:
    """Return the layout with the fewest bins found by depth-first branch and bound within ``max_nodes``.

    Each node completes the bin containing the longest remaining item. Incumbents come from running best fit on the
    full input and on partial layouts, so the result includes every item and is never worse than best fit decreasing.
    The result is optimal if the search finishes before exhausting the node budget.
    """
    best_layout = best_fit_decreasing(counts)
    incumbent = bins_used(best_layout)
    stack = [
        _Node([], 0, counts, bin_count_lower_bound(counts), _generate_branches(counts))
    ]
    for n_visited in range(max_nodes):
        while stack and stack[-1].bound >= incumbent:
            stack.pop()
        if not stack:
            break
        try:
            branch = next(stack[-1].branches)
        except StopIteration:
            stack.pop()
            continue
        if branch is None:
            continue
        node = _make_child_node(stack[-1], *branch)
        stack.append(node)
        if node.bound < incumbent and (
            n_visited % _NODES_PER_INCUMBENT == 0 or not node.left.any()
        ):
            remaining_layout = best_fit_decreasing(node.left)
            if node.bins + bins_used(remaining_layout) < incumbent:
                best_layout = [
                    step for ancestor in stack for step in ancestor.step
                ] + remaining_layout
                incumbent = bins_used(best_layout)
    return best_layout


def _make_child_node(parent: _Node, pattern: BinPattern, n_bins: int) -> _Node:
    remaining = parent.left.copy()
    for length, count in pattern:
        remaining[length] -= count * n_bins
    bound = max(parent.bound, parent.bins + n_bins + bin_count_lower_bound(remaining))
    return _Node(
        [(pattern, n_bins)],
        parent.bins + n_bins,
        remaining,
        bound,
        _generate_branches(remaining),
    )


def _generate_branches(counts: np.ndarray) -> Iterator[tuple[BinPattern, int] | None]:
    """Yield the undominated bin patterns containing the longest item, fullest first.

    Each pattern is yielded for as many bins as possible, then for a single bin. A dominated pattern yields ``None``
    so that the cost of rejecting it counts against the search budget.
    """
    longest = int(np.flatnonzero(counts)[-1])
    remaining = counts.copy()
    remaining[longest] -= 1
    for completion, waste in _generate_completions(
        remaining, len(counts) - 1 - longest
    ):
        if _is_dominated(completion, waste, remaining):
            yield None
            continue
        pattern = tuple((Counter({longest: 1}) + Counter(dict(completion))).items())
        max_bins = min(int(counts[length]) // count for length, count in pattern)
        yield pattern, max_bins
        if max_bins > 1:
            yield pattern, 1


def _generate_completions(
    counts: np.ndarray, residual: int
) -> Iterator[tuple[BinPattern, int]]:
    """Yield all item combinations that fit the ``residual`` capacity, pruning with subset-sum bitsets.

    Results are ordered by increasing waste, with longer items first.
    """
    lengths = np.flatnonzero(counts[: residual + 1]).tolist()
    sum_mask = (2 << residual) - 1
    reachable_sums = [1]
    for length in lengths:
        sums = reachable_sums[-1]
        for _ in range(min(counts[length], residual // length)):
            if (next_sums := (sums | sums << length) & sum_mask) == sums:
                break
            sums = next_sums
        reachable_sums.append(sums)

    def generate_subsets(target: int, end: int) -> Iterator[BinPattern]:
        if target == 0:
            yield ()
            return
        for index in reversed(range(end)):
            length = lengths[index]
            for count in range(min(counts[length], target // length), 0, -1):
                if reachable_sums[index] >> (target - count * length) & 1:
                    yield from (
                        ((length, count), *rest)
                        for rest in generate_subsets(target - count * length, index)
                    )

    for target in range(residual, -1, -1):
        if reachable_sums[-1] >> target & 1:
            yield from (
                (completion, residual - target)
                for completion in generate_subsets(target, len(lengths))
            )


def _is_dominated(completion: BinPattern, waste: int, counts: np.ndarray) -> bool:
    """Check whether an excluded item would fit if added, or if swapped for several items or one shorter item."""
    excluded = counts.copy()
    nonempty_sums = multi_item_sums = 0
    for length, count in completion:
        excluded[length] -= count
        for _ in range(count):
            multi_item_sums |= nonempty_sums << length
            nonempty_sums |= (nonempty_sums | 1) << length
    replacement_mask = multi_item_sums
    for extra_length in range(1, waste + 1):
        replacement_mask |= (nonempty_sums | 1) << extra_length
    return bool(
        replacement_mask
        & int.from_bytes(
            np.packbits(excluded > 0, bitorder="little").tobytes(), "little"
        )
    )
