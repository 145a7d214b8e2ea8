"""Convert vectors between Arrow batches and NumPy matrices, and aggregate them in Spark.

A vector is *valid* if all its values are non-null and finite, and at least one is non-zero. Tasks
that already compute norms get this check for free, so they filter out invalid vectors themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ArrowColumn = pa.Array | pa.ChunkedArray

# A *packed* vector is a single binary value whose elements are encoded with this dtype.
PACKED_DTYPE = np.dtype("<f4")


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert equal-length list or packed vectors to a float64 matrix. Null elements become NaN."""
    vectors = _combine_chunks(vectors)
    if pa.types.is_list(vectors.type):
        values = vectors.flatten().to_numpy(zero_copy_only=False)
    else:
        packed = vectors.drop_null().to_numpy(zero_copy_only=False)
        values = np.frombuffer(b"".join(packed), PACKED_DTYPE)
    return values.astype(np.float64).reshape(
        len(vectors), len(values) // max(len(vectors), 1)
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to packed vectors. The result may share memory with the matrix."""
    values = np.ascontiguousarray(matrix, PACKED_DTYPE)
    offsets = pa.array(np.arange(len(values) + 1) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.ravel())]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def to_lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, rows: int
) -> pa.ListArray:
    """Group values into ``rows`` lists by ``row_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(rows + 1)), values
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def is_valid_norm(norms: np.ndarray) -> np.ndarray:
    """Return a boolean mask of valid vectors, given their norms or squared norms."""
    return np.isfinite(norms) & (norms > 0)


def valid_unit_vectors(vectors: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask for equal-length vectors and the valid ones as L2-normalised rows."""
    matrix = to_matrix(vectors)
    norms = np.sqrt(squared_norms(matrix))
    is_valid = is_valid_norm(norms)
    unit_vectors = matrix if is_valid.all() else matrix[is_valid]
    unit_vectors /= norms[is_valid, None]
    return is_valid, unit_vectors


def slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int = 2_048
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices whose matrices fit in the CPU cache."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def positions_by_value(values: ArrowColumn) -> dict[object, np.ndarray]:
    """Map each distinct value to its ascending row indices. The column must not contain nulls."""
    encoded = _combine_chunks(values).dictionary_encode()
    codes = encoded.indices.to_numpy()
    ends = np.cumsum(np.bincount(codes))
    return dict(
        zip(
            encoded.dictionary.to_pylist(), np.split(codes.argsort(kind="stable"), ends)
        )
    )


def sum_vectors(
    df: DataFrame,
    to_pairs: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum vectors by key, using ``to_pairs`` to extract (key, vector) pairs from each batch.

    Spark has no element-wise array sum. Like a built-in aggregate, this pre-aggregates within each
    task, shuffles one partial sum per key and task, and merges the partial sums incrementally.
    Returns the keys in ascending order and a matrix of their totals. Key cardinality must be low.
    """

    def sum_by_key(pairs: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for key, vector in pairs:
            totals[key] = totals.get(key, 0.0) + vector
        if totals:
            keys = pa.array(list(totals), pa.int32())
            sums = np.array(list(totals.values()))
            yield pa.record_batch({"key": keys, "total": from_matrix(sums)})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_by_key(
            pair for batch in slice_batches(batches) for pair in to_pairs(batch)
        )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (batch["key"].to_pylist(), to_matrix(batch["total"])) for batch in batches
        )
        return sum_by_key(pair for keys, sums in columns for pair in zip(keys, sums))

    schema = "key int, total array<double>"
    sums_df = (
        df.mapInArrow(sum_partition, schema)
        .repartition("key")
        .mapInArrow(merge_sums, schema)
    )
    result = sums_df.toArrow().sort_by("key")
    return result["key"].to_numpy(), to_matrix(result["total"])


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
