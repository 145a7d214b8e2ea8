"""Shared helpers for embedding operators, including vector validation and seeded rotations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.llm.tables import deduplicate_by_key
from echoreel.operators.matrices import (
    ArrowColumn,
    positions_by_value,
    squared_norms,
    to_matrix,
)


def deduplicate_vectors_by_id(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, keeping one row per non-null id."""
    projected = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_by_key(projected, "vec_id", "embedding")


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero and all of its elements are non-null and finite."""
    low = F.array_min(vector)
    high = F.array_max(vector)
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    return (
        (low > -math.inf)
        & (high < math.inf)
        & ((low != 0) | (high != 0))
        & has_no_nulls
    )


def group_by_dimension(vectors: ArrowColumn) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and matrix."""
    for indices in positions_by_value(pc.list_value_length(vectors)).values():
        yield indices, to_matrix(vectors.take(pa.array(indices)))


def norms_and_unit_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's L2 norm and unit vector, avoiding overflow. Both are 0 for a zero row."""
    max_abs = np.abs(matrix).max(axis=1, initial=np.finfo(float).tiny)
    scaled = matrix / max_abs[:, None]
    norms = np.sqrt(squared_norms(scaled))
    return norms * max_abs, scaled / np.where(norms > 0, norms, 1.0)[:, None]


def random_rotation(input_dim: int, output_dim: int, seed: int) -> np.ndarray:
    """Return a uniformly random matrix with orthonormal rows, for ``output_dim >= input_dim``."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((output_dim, input_dim))
    )
    return (q * np.sign(r.diagonal())).T
