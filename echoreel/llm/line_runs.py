"""Rolling hashes over runs of consecutive lines.

A *seed* is the shortest run that reaches a minimum byte size, extending forward or backward from a
given line. A long line is a seed by itself. Any block of at least that size is covered by the
seeds within it, so documents share such a block exactly where they share seeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from echoreel.llm.arrays import counts_to_offsets, ragged_indices

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class LineRuns:
    """Concatenated line ``hashes`` and byte ``sizes`` of documents with ``lengths`` lines each."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray, lengths: np.ndarray):
        self.owners, _ = ragged_indices(lengths)
        self._bounds = counts_to_offsets(lengths)
        self._offsets = counts_to_offsets(sizes)
        powers = np.full(len(hashes), _BASE, np.uint64).cumprod()
        self._sums = np.insert((hashes.view(np.uint64) * powers).cumsum(), 0, 0)
        self._inverses = np.full(len(hashes), _INVERSE, np.uint64).cumprod()

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the polynomial hash of each run, in constant time per run."""
        return ((self._sums[stops] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )

    def seeds(self, block_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of all seeds. There are at most two seeds per line."""
        lines = np.arange(len(self.owners))
        min_bytes = max(block_bytes, 1)
        stops = self._offsets.searchsorted(self._offsets[:-1] + min_bytes)
        starts = self._offsets.searchsorted(self._offsets[1:] - min_bytes, "right") - 1
        forward_mask = stops <= self._bounds[self.owners + 1]
        backward_mask = (starts >= self._bounds[self.owners]) & (
            stops[starts] != lines + 1
        )
        return (
            np.r_[lines[forward_mask], starts[backward_mask]],
            np.r_[stops[forward_mask], lines[backward_mask] + 1],
        )

    def short_runs(
        self, block_bytes: int, lengths: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length in lines, yield the non-blank runs too short to contain a seed."""
        starts = np.arange(len(self.owners))
        for length in sorted(lengths):
            starts = starts[starts + length <= self._bounds[self.owners[starts] + 1]]
            sizes = self._offsets[starts + length] - self._offsets[starts]
            nonblank_starts = starts[(sizes > 0) & (sizes < block_bytes)]
            yield nonblank_starts, nonblank_starts + length
            starts = starts[sizes < block_bytes]
