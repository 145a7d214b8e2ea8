"""K-means clustering of unit vectors, used for comment themes and search index cells.

MLlib's ``KMeans`` may return fewer clusters than requested, tests convergence on centroid movement
rather than cost, and compares vectors one at a time. Here each iteration is one matrix product per
batch. All embeddings must have the same dimensionality; invalid ones are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echoreel.operators.embedding import pack_vectors
from echoreel.operators.frames import drop_blank_text, first_per_group, top_per_group
from echoreel.operators.matrices import (
    from_matrix,
    slice_batches,
    positions_by_value,
    valid_unit_vectors,
    squared_norms,
    sum_vectors,
    to_matrix,
)
from echoreel.session import cached
from echoreel.sources.versioned import load_model, save_model

# Distinct vectors sampled per cluster as seed candidates, regardless of corpus size.
_CANDIDATES_PER_SEED = 4
# Unit vectors within this squared distance differ only by rounding error and are treated as equal.
_SAME_DIRECTION_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model that assigns each unit vector to the nearest of its ``anchors``.

    ``centres`` and ``sizes`` are the exact centroids and counts of the clusters that this
    assignment produced on the training vectors.
    """

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, vectors: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns, ``cluster``, ``cluster_size`` and centroid ``distance``."""
        sc = vectors.sparkSession.sparkContext
        broadcast_model = sc.broadcast((self.anchors, self.centres, self.sizes))
        added_fields = StructType.fromDDL(
            "cluster int, cluster_size long, distance double"
        )
        schema = StructType([*vectors.select(*keep).schema, *added_fields])

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            anchors, centres, sizes = broadcast_model.value
            for batch in slice_batches(batches):
                valid_mask, units = valid_unit_vectors(batch["embedding"])
                if len(units):
                    labels = (
                        squared_distances(units, anchors)
                        .argmin(axis=1)
                        .astype(np.int32)
                    )
                    assignments = [
                        labels,
                        sizes[labels],
                        squared_norms(units - centres[labels]),
                    ]
                    passthrough_columns = batch.select(keep).filter(valid_mask).columns
                    yield pa.record_batch(
                        [*passthrough_columns, *assignments], schema.names
                    )

        return vectors.select(*dict.fromkeys([*keep, "embedding"])).mapInArrow(
            assign_batches, schema
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one row per cluster, so that new comments can be assigned later."""
        columns = {
            "cluster": np.arange(len(self.sizes), dtype=np.int32),
            "size": self.sizes,
            "anchor": from_matrix(self.anchors),
            "centre": from_matrix(self.centres),
        }
        save_model(spark, pa.table(columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Clustering:
        """Load a model written by ``save``."""
        rows = load_model(spark, path).sort_by("cluster")
        return cls(
            to_matrix(rows["anchor"]),
            to_matrix(rows["centre"]),
            rows["size"].to_numpy(),
        )


def squared_distances(units: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return squared distances to each anchor, rounded so equal unit vectors get the same label."""
    return (1 + squared_norms(anchors) - 2 * (units @ anchors.T)).round(12)


def fit_clusters(vectors: DataFrame, k: int, tolerance: float = 0.005) -> Clustering:
    """Fit ``k`` non-empty clusters, or fewer if there are fewer than ``k`` distinct vectors.

    Lloyd's algorithm runs with no iteration limit until reassigning every vector to its nearest
    centroid would reduce the sum of squared distances by at most the relative ``tolerance``. Each
    iteration reads the cached vectors and collects only k sums to the driver.
    """
    vectors = vectors.select("embedding")
    if vectors.dtypes[0][1] == "array<float>":
        vectors = pack_vectors(vectors)
    with cached(vectors):
        candidates = sample_unit_vectors(vectors, k * _CANDIDATES_PER_SEED)
        if not len(candidates):
            return Clustering(candidates, candidates, np.zeros(0, np.int64))
        model, _ = _lloyd_iteration(
            vectors, _select_farthest_seeds(candidates, candidates[:1], k)
        )
        target_k = len(model.sizes)
        while True:
            anchors = _select_farthest_seeds(candidates, model.centres, k)
            next_model, next_cost = _lloyd_iteration(vectors, anchors)
            cost = (model.sizes * (1 - squared_norms(model.centres))).sum()
            epsilon = _SAME_DIRECTION_TOLERANCE * model.sizes.sum()
            if (
                len(model.sizes) >= target_k
                and cost - next_cost <= tolerance * cost + epsilon
            ):
                return model
            model = next_model


def cluster_examples(comments: DataFrame, model: Clustering, n: int = 3) -> DataFrame:
    """Return the ``n`` distinct texts nearest each centroid as representative examples."""
    texts = drop_blank_text(comments, "comment_text")
    assigned = model.assign(texts, ["vector_id", "video_id", "comment_text"])
    nearest_first = ["distance", "vector_id"]
    deduplicated = first_per_group(assigned, ["comment_text", "cluster"], nearest_first)
    return top_per_group(
        deduplicated, ["cluster"], nearest_first, n, "example_no"
    ).select(
        "cluster",
        "example_no",
        "cluster_size",
        "vector_id",
        "video_id",
        "comment_text",
        "distance",
    )


def sample_unit_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    """Deterministically sample ``count`` distinct unit vectors by taking the lowest hashes."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            _, units = valid_unit_vectors(batch["embedding"])
            hash_weights = np.random.default_rng(0).integers(2**63, size=units.shape[1])
            hashes = (units.astype(np.float32).view(np.int32) * hash_weights).sum(
                axis=1
            )
            if len(sample) == count:
                below_cutoff = hashes < max(sample)
                hashes = hashes[below_cutoff]
                units = units[below_cutoff]
            sample.update(zip(hashes.tolist(), units))
            sample = {key: sample[key] for key in sorted(sample)[:count]}
        if sample:
            units = from_matrix(np.array(list(sample.values())))
            yield pa.record_batch({"hash": list(sample), "unit": units})

    candidates = vectors.select("embedding").mapInArrow(
        sample_partition, "hash long, unit array<double>"
    )
    sample = candidates.dropDuplicates(["hash"]).orderBy("hash").limit(count)
    return to_matrix(sample.toArrow()["unit"])


def _select_farthest_seeds(
    candidates: np.ndarray, anchors: np.ndarray, k: int
) -> np.ndarray:
    """Extend ``anchors`` to at most ``k`` seeds by farthest-first traversal of the candidates."""
    min_distances = squared_distances(candidates, anchors).min(axis=1)
    seeds = []
    while (
        len(anchors) + len(seeds) < k
        and min_distances.max() > _SAME_DIRECTION_TOLERANCE
    ):
        seeds.append(candidates[[min_distances.argmax()]])
        min_distances = np.minimum(
            min_distances, squared_distances(candidates, seeds[-1])[:, 0]
        )
    return np.vstack([anchors, *seeds])


def _lloyd_iteration(
    vectors: DataFrame, anchors: np.ndarray
) -> tuple[Clustering, float]:
    """Assign vectors to ``anchors``; return the non-empty clusters and total squared distance."""
    broadcast_anchors = vectors.sparkSession.sparkContext.broadcast(anchors)

    def sum_by_cluster(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        _, units = valid_unit_vectors(batch["embedding"])
        distances = squared_distances(units, broadcast_anchors.value)
        for label, rows in positions_by_value(
            pa.array(distances.argmin(axis=1))
        ).items():
            yield label, np.r_[
                len(rows), distances[rows, label].sum(), units[rows].sum(axis=0)
            ]

    labels, totals = sum_vectors(vectors, sum_by_cluster)
    broadcast_anchors.unpersist()
    sizes = totals[:, 0].astype(np.int64)
    return (
        Clustering(anchors[labels], totals[:, 2:] / sizes[:, None], sizes),
        totals[:, 1].sum(),
    )
