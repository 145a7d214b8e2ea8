"""NumPy building blocks for the work inside tasks: ragged rows, hashes and a hash table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where rows of the given lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item in rows of the given lengths, its row and its place in that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the values in each row; 0 for an empty row."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[bounds])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin, in columns of one length."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def as_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """A column with one list for each row of the values."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def as_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A column of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def leading_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The first eight bytes of each stretch of ``data``, or all, as a little-endian number."""
    windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    return windows[starts] & _PREFIX_MASKS[np.minimum(ends - starts, 8)]


def hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``data``, which takes all its bytes into account."""
    lengths = ends - starts
    hashes = (
        mix(leading_bytes(data, starts, ends))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    longer = np.flatnonzero(lengths > 8)
    further = (lengths[longer] - 1) // 8
    rows, steps = ragged_indices(further)
    chunks = leading_bytes(
        data, starts[longer][rows] + 8 * (steps + 1), ends[longer][rows]
    )
    hashes[longer] += row_sums(mix(chunks ^ mix(steps)), counts_to_offsets(further))
    return mix(hashes)


class IntegerMap:
    """A fixed mapping of non-negative integers that looks up whole arrays at once.

    It is a hash table with linear probing, kept so empty that nearly all first probes decide.
    """

    def __init__(self, entries: dict[int, int], default: int):
        self._bits = (8 * len(entries)).bit_length() or 1
        self._keys = np.full(2**self._bits + len(entries), -1, np.int64)
        self._values = np.full(len(self._keys), default, np.int64)
        slots = self._first_slots(np.fromiter(entries, np.int64, len(entries)))
        for slot, (key, value) in zip(slots.tolist(), entries.items()):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        found = self._keys.take(slots)
        displaced = np.flatnonzero((found != keys) & (found >= 0))
        while len(displaced):
            slots[displaced] += 1
            found = self._keys[slots[displaced]]
            displaced = displaced[(found != keys[displaced]) & (found >= 0)]
        return self._values.take(slots)

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)
