"""Validation helpers for embeddings stored as arrays."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Embedding dimensions of the sentence model and the hosted embedding service.
SENTENCE_DIMENSIONS = 384
WAREHOUSE_DIMENSIONS = 768


def vector_length(vector: Column) -> Column:
    """Return the number of elements in a vector, or 0 if it is null."""
    return F.coalesce(F.array_size(vector), F.lit(0))


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-zero and has no null, NaN or infinite elements.

    Unlike ``forall``, these functions support codegen. ``array_contains`` returns null rather than
    false for an array containing a null, and NaN sorts above infinity.
    """
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    is_finite = ~F.array_contains(vector, F.lit(-math.inf).cast("float")) & (
        max_value < math.inf
    )
    return F.coalesce(is_finite & ((max_value != 0) | (min_value != 0)), F.lit(False))
