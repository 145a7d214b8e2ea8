"""Text batches stored in a contiguous byte buffer for vectorised word processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from echoreel.llm.arrays import counts_to_offsets, run_starts
from echoreel.session import apply_defaults

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lookup table mapping word bytes to 1 and whitespace to 0.
WORD_BYTES = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))

# The intermediate arrays for a slice of this size take tens of megabytes.
SLICE_BYTES = 2**20
# The JVM and every Python worker retain the memory allocated for their largest batch.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class WordOffsets(NamedTuple):
    """Byte offsets of words. Text ``i`` contains words ``bounds[i] : bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i] : bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(content[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_column(self) -> pa.Array:
        """Return the texts as an Arrow binary column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def words(self, word_bytes: bytes = WORD_BYTES) -> WordOffsets:
        """Find the words in each text, defined as maximal runs of bytes set in ``word_bytes``."""
        in_word = np.frombuffer(b"\0" + self.data.translate(word_bytes) + b"\0", bool)
        before, after = in_word[:-1], in_word[1:]
        edges = before != after
        edges[self.bounds] = True
        starts = np.flatnonzero(edges & after)
        return WordOffsets(
            starts, np.flatnonzero(edges & before), starts.searchsorted(self.bounds)
        )

    def code_points(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        trailing = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        starts = self.bounds[rows]
        return (
            offsets
            - starts
            - (trailing.searchsorted(offsets) - trailing.searchsorted(starts))
        )


def bounded_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text or binary column into one or more row slices of about ``size`` bytes each.

    Individual values are never split, even if they exceed ``size``.
    """
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    bounds = [
        0,
        *run_starts(counts_to_offsets(lengths)[:-1] // size)[1:].tolist(),
        len(column),
    ]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a text column.

    ``func`` receives the ``Texts`` and the corresponding rows of any additional columns. As a side
    effect, the session's Arrow batches are capped at a few megabytes unless a size is already set.
    """
    apply_defaults(SparkSession.active(), _SMALL_BATCH_CONF)

    def apply_to_slices(*columns: pa.Array) -> pa.Array:
        text, *extra_columns = columns
        results = [
            func(Texts.of(text[rows]), *(column[rows] for column in extra_columns))
            for rows in bounded_slices(text)
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimiser does not duplicate the expensive call in a filter.
    return F.arrow_udf(apply_to_slices, result_type).asNondeterministic()
