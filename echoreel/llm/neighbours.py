"""Approximate maximum inner product search using randomly rotated one-bit codes.

Implements RaBitQ (Gao and Long, 2024). Each vector's residual from a centroid is randomly rotated
and quantized to its sign bits. With a scalar correction factor, those bits give an unbiased
estimate of any inner product, and a second scalar gives the estimate's error. Only vectors whose
upper bound reaches the current top-k exact scores are reranked exactly.

The index is never shuffled. It is scanned once for each size-limited block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.llm.arrays import ragged_indices
from echoreel.llm.vectors import (
    group_by_dimension,
    is_valid_vector,
    deduplicate_vectors_by_id,
    norms_and_unit_vectors,
    random_rotation,
)
from echoreel.operators.frames import top_per_group
from echoreel.operators.matrices import slice_batches
from echoreel.session import materialize, new_scratch_path

# Shorter vectors are rotated into this many dimensions, since more bits give tighter bounds.
MIN_CODE_BITS = 256
# Upper-bound margin in standard errors. A value of 3 misses about 1 in 700 borderline candidates.
CONFIDENCE = 3.0
QUERY_BLOCK_BYTES = 16 * 2**20

_INDEX_SCHEMA = (
    "width int, seed long, centre binary, ids binary, codes binary, gains binary, errors binary,"
    " vectors binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_QUERIES_PER_BATCH = 256
_VALUES_PER_BATCH = 2**20


def build_code_index(vectors: DataFrame, seed: int = 0) -> DataFrame:
    """Build a quantized index of ``vectors`` without a shuffle. It can be saved as Parquet.

    Each row is a self-contained block of vectors of the same dimension: their centroid, ids, packed
    bits, two correction scalars, and the original values for exact scoring.

    Vectors that are null, empty, zero or contain a null or non-finite value are dropped, as are
    rows with a null id. Duplicate ids keep the greatest vector. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches):
            for rows, matrix in group_by_dimension(batch["embedding"]):
                if (dim := matrix.shape[1]) not in rotations:
                    rotations[dim] = _rotation(dim, seed)
                arrays = _quantize_block(
                    batch["vec_id"].to_numpy()[rows], matrix, rotations[dim]
                )
                packed = {name: [values.tobytes()] for name, values in arrays.items()}
                yield pa.record_batch(
                    {"width": np.int32([dim]), "seed": [seed], **packed}
                )

    return _filter_valid_vectors(vectors).mapInArrow(encode, _INDEX_SCHEMA)


def search_code_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    confidence: float = CONFIDENCE,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top ``k``: ``query_id``, 1-based ``rank``, ``vec_id``, exact ``score``.

    Candidates are the indexed vectors of the query's dimension, excluding the query's own id. If
    there are fewer than ``k``, all are returned. Ties go to the smaller id. Queries are validated
    and deduplicated as in ``build_code_index``, and dropped queries have no hits. An infinite
    ``confidence`` scores every candidate exactly.
    """
    queries = materialize(_filter_valid_vectors(queries), "queries")
    values_per_query = (
        F.size("embedding")
        + F.greatest(F.size("embedding"), F.lit(MIN_CODE_BITS))
        + 2 * k
    )
    num_blocks = (
        8 * (queries.agg(F.sum(values_per_query)).first()[0] or 0) // block_bytes + 1
    )
    if num_blocks > 1:
        index = materialize(index, "code_index")

    output_dir = new_scratch_path(index.sparkSession, "neighbours")
    for block_id in range(num_blocks):
        block = queries.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
        ).toArrow()
        hits = _scan(index, block, k, confidence)
        top_hits = top_per_group(
            hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        top_hits.write.parquet(f"{output_dir}/block={block_id}")
    return index.sparkSession.read.parquet(output_dir).select(
        "query_id", "rank", "vec_id", "score"
    )


def measure_recall(index: DataFrame, queries: DataFrame, k: int) -> float:
    """Return recall@k against an exact search, or 1 if there are no true neighbours."""
    ground_truth = search_code_index(index, queries, k, confidence=math.inf)
    missed = ground_truth.join(
        search_code_index(index, queries, k), ["query_id", "vec_id"], "left_anti"
    )
    return 1 - missed.count() / max(ground_truth.count(), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return deduplicate_vectors_by_id(vectors).filter(
        is_valid_vector(F.col("embedding"))
    )


def _rotation(dim: int, seed: int) -> np.ndarray:
    return random_rotation(dim, max(MIN_CODE_BITS, -(-dim // 64) * 64), seed)


def _quantize_block(
    ids: np.ndarray, matrix: np.ndarray, rotation: np.ndarray
) -> dict[str, np.ndarray]:
    centroid = matrix.mean(axis=0)
    num_bits = rotation.shape[1]
    distances, directions = norms_and_unit_vectors(matrix - centroid)
    rotated = directions @ rotation
    # Cosine similarity between each rotated direction and its sign vector.
    cosines = np.where(
        distances > 0, np.abs(rotated).sum(axis=1) / math.sqrt(num_bits), 1.0
    )
    errors = distances * np.sqrt(np.maximum(cosines**-2 - 1, 0) / (num_bits - 1))
    with np.errstate(over="ignore"):
        matrix_f32 = matrix.astype(np.float32)
    return {
        "centre": centroid,
        "ids": ids,
        "codes": np.packbits(rotated > 0, axis=1),
        "gains": distances / (cosines * math.sqrt(num_bits)),
        # The epsilon term covers rounding error when a vector equals its centroid.
        "errors": errors + 1e-9 * norms_and_unit_vectors(matrix)[0],
        "vectors": matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix,
    }


def _scan(index: DataFrame, queries: pa.Table, k: int, confidence: float) -> DataFrame:
    """Return the top ``k`` hits per index partition for each query in a block."""
    ids = queries["vec_id"].to_numpy()
    queries_by_dim = {
        m.shape[1]: (ids[rows], m)
        for rows, m in group_by_dimension(queries["embedding"])
    }

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[tuple[int, int], _TopKSearch] = {}
        for row in slice_batches(batches, rows=1):
            block = row.to_pylist()[0]
            dim, seed = block["width"], block["seed"]
            if dim in queries_by_dim:
                if (dim, seed) not in searches:
                    searches[dim, seed] = _TopKSearch(
                        *queries_by_dim[dim], _rotation(dim, seed), k
                    )
                searches[dim, seed].visit(block, confidence)
        yield from (search.hits() for search in searches.values())

    return index.mapInArrow(scan_partition, _HITS_SCHEMA)


class _TopKSearch:
    """Running top-k exact hits for same-dimension queries over the index blocks visited so far."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, k: int
    ):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.norms, self.units = norms_and_unit_vectors(vectors)
        self.turned = (self.units @ rotation).astype(np.float32)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.zeros((len(ids), k), np.int64)

    def visit(self, block: dict, confidence: float) -> None:
        """Estimate all inner products with a block and rerank the top-k candidates."""
        ids = np.frombuffer(block["ids"], np.int64)
        centroid, gains, errors = (
            np.frombuffer(block[n]) for n in ("centre", "gains", "errors")
        )
        value_bytes = len(block["vectors"]) // (len(ids) * len(centroid))
        vectors = np.frombuffer(block["vectors"], f"f{value_bytes}").reshape(
            len(ids), -1
        )
        bits = np.unpackbits(np.frombuffer(block["codes"], np.uint8)).reshape(
            len(ids), -1
        )
        signs = 2 * bits.astype(np.float32) - 1

        for start in range(0, len(self.ids), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            estimates = (self.turned[batch] @ signs.T) * gains + (
                self.units[batch] @ centroid
            )[:, None]
            unscored = self.ids[batch, None] != ids
            # If any query has fewer than k hits, score the top estimates first to get a threshold.
            if np.isinf(self.scores[batch, -1]).any():
                kth = max(len(ids) - 2 * self.k, 0)
                is_top = estimates >= np.partition(estimates, kth, axis=1)[:, kth, None]
                self._rerank(start, unscored & is_top, ids, vectors)
                unscored &= ~is_top
            thresholds = self.scores[batch, -1:] / self.norms[batch, None]
            is_candidate = estimates + confidence * errors >= thresholds
            self._rerank(start, unscored & is_candidate, ids, vectors)

    def hits(self) -> pa.RecordBatch:
        """Return the hits found so far."""
        hit_indices = np.nonzero(self.scores > -np.inf)
        columns = [
            self.ids[hit_indices[0]],
            self.found[hit_indices],
            self.scores[hit_indices],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _rerank(
        self, start: int, mask: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        pairs = np.argwhere(mask) + [start, 0]
        for chunk in np.array_split(
            pairs, len(pairs) * vectors.shape[1] // _VALUES_PER_BATCH + 1
        ):
            rows, columns = chunk.T
            # Unlike a matrix product, rounding here is independent of position, so duplicates tie.
            scores = (self.vectors[rows] * vectors[columns]).sum(axis=1)
            qualifies = scores >= self.scores[rows, -1]
            self._keep_best(rows[qualifies], ids[columns[qualifies]], scores[qualifies])

    def _keep_best(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_rows, counts = np.unique(rows, return_counts=True)
        rows = np.append(rows, np.repeat(updated_rows, self.k))
        ids = np.append(ids, self.found[updated_rows])
        scores = np.append(scores, self.scores[updated_rows])
        top_indices = np.lexsort((ids, -scores, rows))[
            ragged_indices(counts + self.k)[1] < self.k
        ]
        self.found[updated_rows] = ids[top_indices].reshape(-1, self.k)
        self.scores[updated_rows] = scores[top_indices].reshape(-1, self.k)
