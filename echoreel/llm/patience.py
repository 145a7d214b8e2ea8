"""Patience diff: align two sequences on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import groupby


class IndexedSequence:
    """A sequence with an index of item positions, so that alignment avoids a full scan."""

    def __init__(self, items: Sequence[Hashable]):
        self.items = items
        self._places: dict[Hashable, list[int]] = {}
        for position, item in enumerate(items):
            self._places.setdefault(item, []).append(position)

    def count_shared(self, other: IndexedSequence) -> int:
        """Count positions whose item also occurs in ``other``. Scans only the smaller index."""
        return sum(
            len(self._places[item])
            for item in self._places.keys() & other._places.keys()
        )

    def only_place(self, item: Hashable, search_range: range) -> int | None:
        """Return the item's position if it occurs exactly once in ``search_range``, else None."""
        positions = self._places.get(item, ())
        first = bisect_left(positions, search_range.start)
        return (
            positions[first]
            if bisect_left(positions, search_range.stop) == first + 1
            else None
        )


def common_blocks(earlier: IndexedSequence, later: IndexedSequence) -> list[range]:
    """Return the ranges of ``later`` aligned with an identical contiguous range of ``earlier``."""
    blocks = []
    matches = enumerate(aligned_pairs(earlier, later))
    for _, run in groupby(
        matches, lambda match: (match[1][0] - match[0], match[1][1] - match[0])
    ):
        positions = [position for _, (_, position) in run]
        blocks.append(range(positions[0], positions[-1] + 1))
    return blocks


def aligned_pairs(a: IndexedSequence, b: IndexedSequence) -> list[tuple[int, int]]:
    """Return index pairs of matching items in ``a`` and ``b``, increasing on both sides.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    items that are unique on both sides is matched, and the remaining gaps are aligned the same way.
    Running time scales with the length of the shorter sequence.
    """
    pairs = []
    gaps = [(range(len(a.items)), range(len(b.items)))]
    while gaps:
        left, right = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while left and right and a.items[left[end]] == b.items[right[end]]:
                pairs.append((left[end], right[end]))
                left, right = left[rest], right[rest]
        if anchors := _longest_increasing_subsequence(
            _find_unique_matches(a, left, b, right)
        ):
            pairs += anchors
            boundaries = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
                gaps.append((range(i + 1, next_i), range(j + 1, next_j)))
    return sorted(pairs)


def _find_unique_matches(
    a: IndexedSequence, left: range, b: IndexedSequence, right: range
) -> list[tuple[int, int]]:
    """Return index pairs of items that occur exactly once in each range, sorted by left index."""
    shorter, positions = (a, left) if len(left) < len(right) else (b, right)
    items = shorter.items[positions.start : positions.stop]
    candidates = (
        (a.only_place(item, left), b.only_place(item, right)) for item in items
    )
    return sorted(pair for pair in candidates if None not in pair)


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple | None] = [None]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, node = [], chains[-1]
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]
