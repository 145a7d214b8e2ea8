"""Word shingle sets, and parity sketches that give a lower bound on their symmetric difference.

A parity sketch is an array of cells. Each shingle's hash selects one cell and is XORed into it.
Shingles shared by two sets cancel out, so the number of cells in which their sketches differ is at
most the size of their symmetric difference.

Sketches with 64-bit cells provide join keys, because unrelated sets do not collide in such cells by
chance. Sketches with one-bit cells are small enough to filter pairs by Hamming distance.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from echoreel.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    hash_byte_ranges,
    mix,
    run_starts,
    ragged_indices,
)
from echoreel.llm.texts import Texts

# Maximum set size in each size band.
_BAND_LIMITS = 128 * 4 ** np.arange(13)
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set ``i`` is ``hashes[bounds[i] : bounds[i + 1]]``, sorted."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts, length: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of ``length`` words. A shorter text is one shingle."""
        words = texts.words()
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that a window never overlaps the next one.
        padded_offsets = counts_to_offsets(word_counts + length)
        padded_hashes = np.zeros(padded_offsets[-1] + length, np.uint64)
        shifts = np.repeat(padded_offsets[:-1] - words.bounds[:-1], word_counts)
        padded_hashes[np.arange(len(shifts)) + shifts] = hash_byte_ranges(
            texts.data.lower(), words.starts, words.ends
        )
        windows = np.zeros(padded_offsets[-1], np.uint64)
        for position, factor in enumerate(mix(np.arange(length)) | np.uint64(1)):
            windows += padded_hashes[position : position + len(windows)] * factor

        sizes = np.maximum(word_counts - length + 1, word_counts > 0)
        rows, positions = ragged_indices(sizes)
        shingles = cls(
            mix(windows[padded_offsets[rows] + positions]), counts_to_offsets(sizes)
        )
        for row in range(len(texts)):
            shingles[row].sort()
        unique_indices = run_starts(rows, shingles.hashes)
        return cls(
            shingles.hashes[unique_indices],
            unique_indices.searchsorted(shingles.bounds),
        )

    @classmethod
    def unpack(cls, column: pa.Array) -> ShingleSets:
        """Deserialize a column produced by ``pack``."""
        packed = Texts.of(column)
        return cls(np.frombuffer(packed.data, "<u8"), packed.bounds // 8)

    def pack(self) -> pa.Array:
        """Serialize each set as one binary value."""
        packed = Texts(self.hashes.astype("<u8").tobytes(), 8 * self.bounds)
        return packed.to_column().cast(pa.binary())

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def __getitem__(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def difference(self, first: int, second: int) -> int:
        """Return the size of the symmetric difference of two non-empty sets."""
        a, b = self[first], self[second]
        return (
            len(a)
            + len(b)
            - 2 * np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)
        )

    def bit_sketches(self) -> np.ndarray:
        """Return one row of 64-bit words per set, with about eight one-bit cells per shingle."""
        sizes = self.sizes
        width = len(self.hashes) // (8 * len(sizes)) + 1
        word_indices = np.repeat(np.arange(len(sizes)) * width, sizes) + scale_hashes(
            self.hashes, width
        )
        sketches = np.zeros(len(sizes) * width, np.uint64)
        np.bitwise_xor.at(
            sketches, word_indices, np.uint64(1) << (self.hashes & np.uint64(63))
        )
        return sketches.reshape(len(sizes), width)


class BandEntries(NamedTuple):
    """Assignments of sets to size bands, with the maximum number of differing cells for a match."""

    rows: np.ndarray
    bands: np.ndarray
    slack: np.ndarray


class SketchCells(NamedTuple):
    """The non-empty sketch cells, each with its band entry index and signature.

    Cells with the same band, cell index and content have the same signature.
    """

    entries: np.ndarray
    signatures: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Size bounds and sketch parameters derived from a Jaccard similarity ``threshold``."""

    threshold: Fraction

    def greatest_difference(self, total_size: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference at which two sets still meet the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return total_size * (denominator - numerator) // (denominator + numerator)

    def entries(self, sizes: np.ndarray) -> BandEntries:
        """Assign sets to size bands.

        A pair is compared in the band of its larger set, so a set may also be in the next band.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        max_match_sizes = sizes * denominator // numerator
        base_bands = _BAND_LIMITS.searchsorted(sizes)
        rows, band_offsets = ragged_indices(
            (_BAND_LIMITS.searchsorted(max_match_sizes) - base_bands + 1) * (sizes > 0)
        )
        bands = base_bands[rows] + band_offsets
        capped_match_sizes = np.minimum(max_match_sizes[rows], _BAND_LIMITS[bands])
        return BandEntries(
            rows, bands, self.greatest_difference(sizes[rows] + capped_match_sizes)
        )

    def cells(self, sets: ShingleSets, entries: BandEntries) -> SketchCells:
        """Build each entry's sketch, sized so its non-empty cells comfortably exceed its slack."""
        numerator, denominator = self.threshold.as_integer_ratio()
        widths = np.clip(
            _BAND_LIMITS * (denominator - numerator) // (2 * numerator - denominator),
            4,
            2**31,
        )
        sizes = sets.sizes[entries.rows]
        entry_ids, positions = ragged_indices(sizes)
        hashes = sets.hashes[np.repeat(sets.bounds[entries.rows], sizes) + positions]
        # Sets are sorted and the leading bits select the cell, so a cell's shingles are contiguous.
        cell_ids = scale_hashes(hashes, np.repeat(widths[entries.bands], sizes))
        starts = run_starts(entry_ids, cell_ids)
        entry_ids = entry_ids[starts]
        cell_keys = (
            cell_ids[starts] * len(_BAND_LIMITS) + entries.bands[entry_ids]
        ).astype(np.uint64)
        return SketchCells(
            entry_ids,
            mix(np.bitwise_xor.reduceat(hashes, starts) + cell_keys * GOLDEN_RATIO_64),
        )


def scale_hashes(hashes: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    """Map hashes to integers in ``[0, limit)``, preserving order. ``limit`` is at most 2**32."""
    return (
        (hashes >> _HALF_HASH_BITS) * np.asarray(limit, np.uint64) >> _HALF_HASH_BITS
    ).view(np.int64)
