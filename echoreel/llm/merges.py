"""Byte-pair encoding (BPE) merges with seeded dropout, vectorized over many short segments.

Every adjacent pair that forms a piece goes into a priority queue, ordered by rank with ties broken
leftmost first. A hash of the pair's position and piece decides whether the merge is dropped; if
not, the pair is merged and the new symbol's pairs with its neighbours are enqueued.
"""

from __future__ import annotations

import heapq

import numpy as np

from echoreel.llm.arrays import GOLDEN_RATIO_64, IntegerMap, mix

# A queue entry packs rank, position and piece id into one integer that sorts in that order.
_PLACE_SHIFT, _RANK_SHIFT = 20, 41
_POSITION_MASK = 2 ** (_RANK_SHIFT - _PLACE_SHIFT) - 1
_NO_MERGE = 2**62
# Sentinel for a position whose symbol was merged into its left neighbour. Exceeds all piece ids.
EMPTY_SLOT = 2**_PLACE_SHIFT - 1

# Length buckets for padding: each segment uses the smallest width that fits it.
_WIDTHS = np.array([1, 3, 5, 7, 9, 12, 16, 24, 40, 64, 128])
_CELLS_PER_BATCH = 2**17


class Merges:
    """BPE merge table that maps pairs of pieces to their merged piece and its rank."""

    def __init__(self, merge_rules: dict[tuple[int, int], int], ranks: list[int]):
        self._entries = {
            left << _PLACE_SHIFT | right: ranks[piece] << _RANK_SHIFT | piece
            for (left, right), piece in merge_rules.items()
        }
        self._table = IntegerMap(self._entries, _NO_MERGE)

    def apply(
        self, symbols: np.ndarray, keys: np.ndarray, starts: np.ndarray, dropout: float
    ) -> None:
        """Merge ``symbols`` in place, within the segments that begin at ``starts``.

        ``keys`` holds a random number per position. Slots freed by a merge become ``EMPTY_SLOT``.
        """
        lengths = np.diff(starts, append=len(symbols))
        buckets = _WIDTHS.searchsorted(lengths)
        for bucket, width in enumerate(_WIDTHS[1:], 1):
            segments = np.flatnonzero(buckets == bucket)
            for offset in range(0, len(segments), _CELLS_PER_BATCH // width):
                batch = segments[offset : offset + _CELLS_PER_BATCH // width]
                self._in_step(symbols, keys, starts[batch], lengths[batch], dropout)
        for segment in np.flatnonzero(buckets == len(_WIDTHS)):
            span = slice(starts[segment], starts[segment] + lengths[segment])
            symbols[span] = self._by_heap(symbols[span].tolist(), keys[span], dropout)

    def _in_step(
        self,
        symbols: np.ndarray,
        keys: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        dropout: float,
    ) -> None:
        """Merge a batch of segments at once. Each is a matrix column ending in ``EMPTY_SLOT``."""
        n = len(starts)
        offsets = np.arange(lengths.max() + 1)[:, None]
        positions = (starts + offsets).ravel()
        in_bounds = (offsets < lengths).ravel()
        tokens = np.where(in_bounds, symbols.take(positions, mode="clip"), EMPTY_SLOT)
        indices = np.arange(len(tokens))
        next_index = indices + n
        prev_index = np.roll(indices, n)
        queue = np.full(len(tokens), _NO_MERGE)
        queue[:-n] = self._offers(tokens[:-n], tokens[n:], indices[:-n])

        while len(
            best := (minima := queue.reshape(-1, n).min(axis=0))[minima < _NO_MERGE]
        ):
            left = best >> _PLACE_SHIFT & _POSITION_MASK
            pieces = best & EMPTY_SLOT
            queue[left] = _NO_MERGE
            should_merge = _hash_to_uniform(keys[positions[left]], pieces) >= dropout
            left = left[should_merge]
            pieces = pieces[should_merge]
            right, before = next_index[left], prev_index[left]
            after = next_index[right]
            tokens[left], tokens[right], queue[right] = pieces, EMPTY_SLOT, _NO_MERGE
            next_index[left], prev_index[after] = after, left
            queue[before] = self._offers(tokens[before], pieces, before)
            queue[left] = self._offers(pieces, tokens[after], left)
        symbols[positions[in_bounds]] = tokens[in_bounds]

    def _offers(
        self, left: np.ndarray, right: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        return self._table[left << _PLACE_SHIFT | right] | indices << _PLACE_SHIFT

    def _by_heap(
        self, tokens: list[int], keys: np.ndarray, dropout: float
    ) -> list[int]:
        """Merge one long segment using a heap, in ``O(n log n)`` time."""
        tokens.append(EMPTY_SLOT)
        next_index = list(range(1, len(tokens) + 1))
        prev_index = list(range(-1, len(tokens)))
        queue: list[tuple[int, int, int, int]] = []

        def pair_at(left: int) -> int:
            return tokens[left] << _PLACE_SHIFT | tokens[next_index[left]]

        def enqueue_pair(left: int) -> None:
            if (
                left >= 0
                and (entry := self._entries.get(pair := pair_at(left))) is not None
            ):
                heapq.heappush(
                    queue, (entry >> _RANK_SHIFT, left, pair, entry & EMPTY_SLOT)
                )

        for position in range(len(tokens) - 1):
            enqueue_pair(position)
        while queue:
            _, left, pair, piece = heapq.heappop(queue)
            if (
                pair == pair_at(left)
                and _hash_to_uniform(keys[[left]], np.array([piece]))[0] >= dropout
            ):
                right = next_index[left]
                tokens[left], tokens[right] = piece, EMPTY_SLOT
                next_index[left], prev_index[next_index[right]] = (
                    next_index[right],
                    left,
                )
                enqueue_pair(prev_index[left])
                enqueue_pair(left)
        return tokens[:-1]


def _hash_to_uniform(keys: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Hash each (position key, piece) pair to a uniform value in [0, 1)."""
    return (mix(keys ^ pieces.view(np.uint64) * GOLDEN_RATIO_64) >> np.uint64(11)).view(
        np.int64
    ) / 2**53
