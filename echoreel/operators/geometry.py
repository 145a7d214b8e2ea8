"""Embedding diagnostics that detect invalid vectors and anisotropy (collapse to one direction)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.vectors import SENTENCE_DIMENSIONS, vector_length
from echoreel.operators.embedding import filter_by_dimensions
from echoreel.operators.matrices import (
    is_valid_norm,
    positions_by_value,
    valid_unit_vectors,
    squared_norms,
    sum_vectors,
    to_matrix,
)

_NEGLIGIBLE_VARIANCE = 1e-9
_BATCH_HEALTH_SCHEMA = (
    "dimensions int, vectors long, sound long, low double, high double, norms double, "
    "direction array<double>"
)


def embedding_health(corpus: DataFrame) -> DataFrame:
    """Report valid vector counts, norms and mean pairwise cosine similarity per dimensionality.

    No self-join is needed: for n unit vectors with sum s, the cosine similarities of all ordered
    pairs, excluding self-pairs, sum to |s|^2 - n.
    """
    vectors = corpus.select(
        vector_length(F.col("embedding")).alias("dimensions"), "embedding"
    )
    # Counts are identical across the axes of a dimensionality, so they can be read from any axis.
    by_axis = (
        vectors.mapInArrow(_health_by_batch, _BATCH_HEALTH_SCHEMA)
        .select("*", F.posexplode_outer("direction").alias("axis", "value"))
        .groupBy("dimensions", "axis")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("vectors", "sound", "norms", "value")
            ),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
    num_valid = F.max("sound")
    num_pairs = num_valid.cast("double") * (num_valid - 1)
    return by_axis.groupBy("dimensions").agg(
        F.max("vectors").alias("vectors"),
        num_valid.alias("sound_vectors"),
        F.min("low").alias("min_norm"),
        F.try_divide(F.max("norms"), num_valid).alias("mean_norm"),
        F.max("high").alias("max_norm"),
        F.when(
            num_valid > 1, (F.sum(F.col("value") ** 2) - num_valid) / num_pairs
        ).alias("mean_pair_cosine"),
    )


def _health_by_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for dimensions, rows in positions_by_value(batch["dimensions"]).items():
            matrix = to_matrix(batch["embedding"].take(rows))
            norms = np.sqrt(squared_norms(matrix))
            valid_mask = is_valid_norm(norms)
            matrix = matrix[valid_mask]
            norms = norms[valid_mask]
            yield pa.record_batch(
                {
                    "dimensions": pa.array([dimensions], pa.int32()),
                    "vectors": [len(rows)],
                    "sound": [len(norms)],
                    "low": pa.array(
                        [norms.min() if len(norms) else None], pa.float64()
                    ),
                    "high": pa.array(
                        [norms.max() if len(norms) else None], pa.float64()
                    ),
                    "norms": [norms.sum()],
                    "direction": pa.array(
                        [(1 / norms) @ matrix], pa.list_(pa.float64())
                    ),
                }
            )


def principal_components(
    corpus: DataFrame, num_components: int = 10, dimensions: int = SENTENCE_DIMENSIONS
) -> DataFrame:
    """Return the largest eigenvalues of the covariance matrix of the valid, normalized vectors.

    The outer products are summed in a single pass. Only the resulting Gram matrix, whose size
    depends on ``dimensions`` alone, is collected and decomposed on the driver.
    """

    def compute_moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        # A leading column of ones puts the count and the sums into the first row of the product.
        augmented = np.insert(valid_unit_vectors(batch["embedding"])[1], 0, 1.0, axis=1)
        return enumerate(augmented.T @ augmented)

    _, gram = sum_vectors(
        filter_by_dimensions(corpus, dimensions).select("embedding"), compute_moments
    )
    n = int(gram[0, 0]) if len(gram) else 0
    variances = np.zeros(0)
    if n > 1:
        scatter_matrix = gram[1:, 1:] - np.outer(gram[0, 1:], gram[0, 1:]) / n
        variances = np.linalg.eigvalsh(scatter_matrix / (n - 1))[::-1]
    top_variances = variances[variances >= _NEGLIGIBLE_VARIANCE][:num_components]
    variance_ratios = top_variances / variances.sum()
    report = {
        "component": np.arange(1, len(top_variances) + 1, dtype=np.int32),
        "vectors": np.full(len(top_variances), n, dtype=np.int64),
        "variance": top_variances,
        "variance_share": variance_ratios,
        "cumulative_share": variance_ratios.cumsum(),
    }
    return corpus.sparkSession.createDataFrame(pa.table(report))
