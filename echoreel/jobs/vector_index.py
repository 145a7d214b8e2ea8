"""A two-level inverted file index (Sivic and Zisserman, 2003) for approximate cosine search.

Vectors are clustered into cells, and each cell is split into leaves of bounded size. A query is
routed to its nearest cells, then to the nearest leaves within them, and is scored exactly against
only those leaves. The cells are a small model; the leaves are a table that grows with the corpus.
The number of cells and leaves to probe depends on the data, so it is calibrated at build time.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.vectors import SENTENCE_DIMENSIONS
from echoreel.operators.clustering import (
    Clustering,
    sample_unit_vectors,
    fit_clusters,
    squared_distances,
)
from echoreel.operators.embedding import (
    normalize_vectors,
    pack_vectors,
    filter_by_dimensions,
)
from echoreel.operators.joins import broadcast_if_small
from echoreel.operators.matrices import (
    from_matrix,
    valid_unit_vectors,
    squared_norms,
    to_lists,
    to_packed,
)
from echoreel.operators.scoring import SquaredDistance
from echoreel.operators.search import DEFAULT_K, nearest_neighbors
from echoreel.session import checkpoint_dataframe, materialize
from echoreel.sources.versioned import (
    load_model,
    load_snapshot,
    save_model,
    save_snapshot,
)

# Maximum branching factor of the first level. Beyond this, only the second level grows.
BRANCHES = 2_048
LEAF_VECTORS = 512

# A loose tolerance is enough, as cells only need to be approximate.
_TRAINING_TOLERANCE = 0.05
# A cell with more values than this is split into leaves by several tasks.
_VALUES_PER_TASK = 2**23
_TRIAL_SEARCHES = 256
# A query probes additional cells until they contain this many vectors per requested hit.
_CANDIDATES_PER_HIT = 20
# Use an IN filter for up to this many leaves, so Parquet can skip the pages of all other leaves.
_LEAVES_IN_FILTER = 10_000


@dataclass(frozen=True)
class _IndexLevels:
    """The cell clustering and a table of each ``leaf`` with its ``cell`` and centroid."""

    cells: Clustering
    leaves: DataFrame

    def probe(
        self, queries: DataFrame, k: int, cells: int, leaves_per_cell: int
    ) -> DataFrame:
        """Return the (``question_id``, ``leaf``) pairs to search for unit-length queries."""
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(
            (self.cells.centres, self.cells.sizes)
        )

        @F.arrow_udf("array<int>")
        def find_nearest_cells(embeddings: pa.Array) -> pa.Array:
            centroids, sizes = broadcast_cells.value
            order = squared_distances(
                valid_unit_vectors(embeddings)[1], centroids
            ).argsort(axis=1)
            preceding_counts = sizes[order].cumsum(axis=1) - sizes[order]
            probe_mask = (np.arange(len(sizes)) < cells) | (
                preceding_counts < k * _CANDIDATES_PER_HIT
            )
            return to_lists(
                order[probe_mask].astype(np.int32), probe_mask.nonzero()[0], len(order)
            )

        routed = checkpoint_dataframe(
            queries.withColumn("cells", find_nearest_cells("embedding"))
        )
        n_leaves = F.greatest(F.size("cells") * leaves_per_cell, F.lit(k))
        routed = routed.withColumn("cell", F.explode("cells"))
        probed_leaves = nearest_neighbors(
            routed,
            self.leaves,
            n_leaves,
            SquaredDistance,
            corpus_keys=["leaf"],
            within="cell",
        )
        return probed_leaves.select("question_id", "leaf")


def build_vector_index(
    corpus: DataFrame,
    path: str,
    cells: int | None = None,
    recall: float = 0.97,
    dimensions: int = SENTENCE_DIMENSIONS,
    leaf_vectors: int = LEAF_VECTORS,
) -> None:
    """Index every row with a valid ``embedding``, in leaves of at most ``leaf_vectors`` vectors.

    Probe counts are calibrated to reach approximately the target ``recall``. Searches keep using
    any existing index at ``path`` until the new one is fully written.
    """
    spark = corpus.sparkSession
    build_id = f"build-{uuid.uuid4().hex}"
    corpus = materialize(
        pack_vectors(filter_by_dimensions(corpus, dimensions)), "packed_vectors"
    )
    n_cells = cells or max(1, min(math.isqrt(corpus.count()), BRANCHES))
    clustering = fit_clusters(corpus, n_cells, _TRAINING_TOLERANCE)
    clustering.save(spark, f"{path}/{build_id}/cells")

    vectors = save_snapshot(
        _assign_leaves(corpus, clustering, leaf_vectors), f"{path}/{build_id}/vectors"
    )
    centroids = vectors.select(
        "cell", "leaf", F.col("centre").alias("embedding")
    ).dropna()
    levels = _IndexLevels(
        clustering, save_snapshot(centroids, f"{path}/{build_id}/leaves")
    )
    max_leaves = (
        levels.leaves.groupBy("cell").count().agg(F.max("count")).first()[0] or 1
    )
    probes, leaves_per_cell = _estimate_probe_counts(
        vectors, levels, max_leaves, recall
    )
    settings = {
        "build": build_id,
        "dimensions": dimensions,
        "probes": probes,
        "leaves_per_cell": leaves_per_cell,
        "most_leaves": max_leaves,
    }
    save_model(spark, pa.Table.from_pylist([settings]), path)


def search_vector_index(
    questions: DataFrame, path: str, k: int = DEFAULT_K, probes: int | None = None
) -> DataFrame:
    """Return the approximate top ``k`` rows for each valid query vector, with exact cosine scores.

    If ``probes`` is set, at least that many cells are searched exhaustively; probing all cells
    gives the exact result. Every query gets ``k`` hits if the index has that many rows.
    """
    spark = questions.sparkSession
    (settings,) = load_model(spark, path).to_pylist()
    build_path = f"{path}/{settings['build']}"
    cells = Clustering.load(spark, f"{build_path}/cells")
    vectors = load_snapshot(spark, f"{build_path}/vectors").drop("cell", "centre")
    if not len(cells.sizes):
        return nearest_neighbors(questions, vectors.drop("leaf"), k)

    queries = normalize_vectors(
        questions.select("question_id", "embedding"), settings["dimensions"]
    )
    queries = queries.select("question_id", F.col("unit_vector").alias("embedding"))
    levels = _IndexLevels(cells, load_snapshot(spark, f"{build_path}/leaves"))
    leaves_per_cell = settings["most_leaves" if probes else "leaves_per_cell"]
    probed_leaves = levels.probe(
        queries, k, probes or settings["probes"], leaves_per_cell
    )
    routed = checkpoint_dataframe(probed_leaves.join(queries, "question_id"))
    return nearest_neighbors(
        routed,
        _filter_by_leaves(vectors, routed.select("leaf").distinct()),
        k,
        within="leaf",
    )


def _filter_by_leaves(vectors: DataFrame, leaves: DataFrame) -> DataFrame:
    leaf_ids = [row.leaf for row in leaves.take(_LEAVES_IN_FILTER + 1)]
    if len(leaf_ids) <= _LEAVES_IN_FILTER:
        return vectors.filter(F.col("leaf").isin(leaf_ids))
    return vectors.join(broadcast_if_small(leaves), "leaf", "left_semi")


def _assign_leaves(
    corpus: DataFrame, cells: Clustering, leaf_vectors: int
) -> DataFrame:
    """Group valid rows by ``cell`` and ``leaf``, storing each leaf's ``centre`` in its first row."""
    n_partitions = F.ceil(
        F.col("cluster_size") * cells.centres.shape[1] / _VALUES_PER_TASK
    )
    assigned = cells.assign(corpus, corpus.columns).select(
        *corpus.columns,
        F.col("cluster").alias("cell"),
        F.pmod(F.xxhash64("vector_id"), n_partitions).alias("part"),
    )
    n_cells = len(cells.sizes)

    def split_into_leaves(rows: pa.Table) -> pa.Table:
        unit_vectors = valid_unit_vectors(rows["embedding"])[1]
        leaves = _bisect_rows(unit_vectors, np.arange(len(unit_vectors)), leaf_vectors)
        leaf_indices = np.repeat(np.arange(len(leaves)), list(map(len, leaves)))
        centroids = to_packed(
            np.array([unit_vectors[leaf].mean(axis=0) for leaf in leaves])
        )
        task_id = rows["part"][0].as_py() * n_cells + rows["cell"][0].as_py()
        centroid_indices = pa.array(
            leaf_indices, mask=np.diff(leaf_indices, prepend=-1) == 0
        )
        rows = rows.take(np.concatenate(leaves)).drop_columns("part")
        rows = rows.append_column(
            "leaf", pa.array(task_id * _VALUES_PER_TASK + leaf_indices)
        )
        return rows.append_column("centre", centroids.take(centroid_indices))

    schema = (
        f"{assigned.drop('part').schema.toNullable().toDDL()}, leaf long, centre binary"
    )
    return assigned.groupBy("part", "cell").applyInArrow(split_into_leaves, schema)


def _bisect_rows(
    unit_vectors: np.ndarray, indices: np.ndarray, max_size: int
) -> list[np.ndarray]:
    """Recursively bisect rows along their principal component until no leaf exceeds ``max_size``."""
    if len(indices) <= max_size:
        return [indices]
    centred = unit_vectors[indices] - unit_vectors[indices].mean(axis=0)
    projections = centred @ centred[squared_norms(centred).argmax()]
    for _ in range(3):
        projections = centred @ (projections @ centred)
    halves = np.array_split(indices[projections.argsort()], 2)
    return [
        leaf for half in halves for leaf in _bisect_rows(unit_vectors, half, max_size)
    ]


def _estimate_probe_counts(
    vectors: DataFrame, levels: _IndexLevels, max_leaves: int, recall: float
) -> tuple[int, int]:
    """Estimate the cells and leaves per cell needed to reach ``recall`` on sampled vectors.

    Ground truth comes from an exact search of the whole index. Real queries lie farther from the
    comments than the samples do, so at least twice the square root of the cell count is probed.
    """
    min_cells = math.ceil(2 * math.sqrt(len(levels.cells.sizes)))
    cell_recall = math.sqrt(recall)
    samples = sample_unit_vectors(vectors, _TRIAL_SEARCHES)
    if len(samples) < 2:
        return min_cells, max_leaves
    queries = pa.table(
        {"question_id": np.arange(len(samples)), "embedding": from_matrix(samples)}
    )
    queries = vectors.sparkSession.createDataFrame(queries)
    hits = nearest_neighbors(
        queries, vectors.select("vector_id", "embedding", "cell", "leaf"), DEFAULT_K + 1
    )
    # Skip each sample's first hit, which is the sample itself.
    ground_truth = checkpoint_dataframe(hits.filter(F.col("hit_rank") > 1))
    true_hits = ground_truth.toArrow()
    cell_ranks = (
        squared_distances(samples, levels.cells.centres).argsort(axis=1).argsort(axis=1)
        + 1
    )
    required_probes = cell_ranks[
        true_hits["question_id"].to_numpy(), true_hits["cell"].to_numpy()
    ]
    cells = max(min_cells, math.ceil(np.quantile(required_probes, cell_recall)))
    leaves_per_cell = 1
    while leaves_per_cell < max_leaves:
        probed_leaves = levels.probe(queries, DEFAULT_K, cells, leaves_per_cell)
        if ground_truth.join(
            probed_leaves, ["question_id", "leaf"]
        ).count() >= recall * len(true_hits):
            break
        leaves_per_cell *= 2
    return cells, leaves_per_cell
