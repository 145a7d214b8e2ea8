"""Geometry for the subspace pigeonhole join: coordinate blocks, grids and distance budgets.

Unit vectors with cosine similarity of at least ``t`` are within a squared distance of ``2 - 2t``.
That distance is a sum over equal-width coordinate blocks, so at least one block contributes no more
than an equal share (the budget). A random rotation first spreads variance evenly across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from echoreel.llm.vectors import norms_and_unit_vectors, random_rotation
from echoreel.operators.matrices import squared_norms

# Scale factor for quantising rotated coordinates to integers. Integer distances are exact, so all
# tasks agree on the first block in which a pair is within the budget.
_SCALE = 2**14
_LEAF_ROWS = 256
_COLUMNS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Subspaces:
    """A projection of fixed-length vectors into blocks, with a squared distance limit per block."""

    rotation: np.ndarray
    block_width: int
    budget: float

    @classmethod
    def of(cls, width: int, block_width: int, threshold: float, seed: int) -> Subspaces:
        """Build subspaces for a cosine threshold, padding the budget for worst-case rounding."""
        num_blocks = -(-width // block_width)
        radius = _SCALE * math.sqrt(2 - 2 * threshold) + math.sqrt(
            num_blocks * block_width
        )
        rotation = random_rotation(width, num_blocks * block_width, seed)
        return cls(rotation, block_width, math.ceil(radius**2 / num_blocks))

    def coordinates(self, matrix: np.ndarray) -> np.ndarray:
        """Normalise, rotate and quantise vectors."""
        return np.rint(
            norms_and_unit_vectors(matrix)[1] @ self.rotation * _SCALE
        ).astype(np.int16)

    def blocks(self, coordinates: np.ndarray) -> np.ndarray:
        """Rearrange coordinates into an array indexed by (block, vector, axis)."""
        return (
            coordinates.reshape(len(coordinates), -1, self.block_width)
            .swapaxes(0, 1)
            .copy()
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the point pairs in one block that are within the distance budget."""
        slack = (self.budget - squared_norms(left)) / 2
        return left @ right.T + slack[:, None] >= squared_norms(right) / 2

    def nearby(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield small batches of left and right row indices covering each close pair exactly once.

        As in a k-d tree, the left points are repeatedly bisected along their widest axis. Each half
        keeps only the right points within the distance budget of its bounding box.
        """
        stack = [(np.arange(len(left)), np.arange(len(right)))] if len(left) else []
        while stack:
            left_rows, right_rows = stack.pop()
            points = left[left_rows]
            others = right[right_rows]
            low, high = points.min(axis=0), points.max(axis=0)
            right_rows = right_rows[
                squared_norms(others - others.clip(low, high)) <= self.budget
            ]
            if len(left_rows) > _LEAF_ROWS and len(right_rows):
                sorted_rows = left_rows[points[:, (high - low).argmax()].argsort()]
                stack += [(half, right_rows) for half in np.array_split(sorted_rows, 2)]
            else:
                for start in range(0, len(right_rows), _COLUMNS_PER_BATCH):
                    yield left_rows, right_rows[start : start + _COLUMNS_PER_BATCH]


@dataclass(frozen=True)
class Grid:
    """A grid over one block's subspace, defined by the split points on each axis."""

    cuts: list[np.ndarray]

    @classmethod
    def of(cls, means: np.ndarray, stddevs: np.ndarray, min_cells: float) -> Grid:
        """Build a grid of at least ``min_cells`` cells, balanced for normally distributed axes."""
        num_bisections = max(math.ceil(math.log2(min_cells)), 0)
        splits = []
        for axis, (mean, stddev) in enumerate(zip(means, stddevs)):
            num_bins = 2 ** len(range(axis, num_bisections, len(means)))
            splits.append(mean + stddev * np.array(NormalDist().quantiles(num_bins)))
        return cls(splits)

    def places(self, points: np.ndarray, budget: float) -> tuple[np.ndarray, ...]:
        """Assign points to cells, returning row indices, cell ids and a home-cell mask.

        Each point is assigned to its home cell (the one containing it) and replicated to
        higher-numbered cells within the distance budget, so each close pair is compared only once.
        """
        rows = np.arange(len(points))
        cells = np.zeros_like(rows)
        home_cells = np.zeros_like(rows)
        sq_dists = np.zeros(len(rows))
        for values, splits in zip(points.T, self.cuts):
            home_cells = home_cells * (len(splits) + 1) + splits.searchsorted(values)
            coords = values[rows, None]
            gaps = coords - coords.clip(
                np.append(-np.inf, splits), np.append(splits, np.inf)
            )
            bin_sq_dists = sq_dists[:, None] + gaps**2
            indices, bins = np.nonzero(bin_sq_dists <= budget + 1)
            rows = rows[indices]
            sq_dists = bin_sq_dists[indices, bins]
            cells = cells[indices] * (len(splits) + 1) + bins
        keep_mask = cells >= home_cells[rows]
        return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]
