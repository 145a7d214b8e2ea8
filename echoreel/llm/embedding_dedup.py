"""Exact near-duplicate detection for embeddings, using a pigeonhole join over subspaces.

Each low-dimensional block of the rotated vectors is range-joined on a grid. Pairs that are close in
any block are candidates, verified by exact cosine similarity. Tasks return counts and spanning
edges, so the pairs within a cluster of near-duplicates are never materialized as a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.llm.arrays import as_lists, as_structs
from echoreel.llm.components import connected_components, union_pairs
from echoreel.llm.subspaces import Grid, Subspaces
from echoreel.llm.tables import skew_safe_join
from echoreel.llm.tiles import TILE_KEY, with_tiles
from echoreel.llm.vectors import (
    group_by_dimension,
    is_valid_vector,
    deduplicate_vectors_by_id,
    norms_and_unit_vectors,
)
from echoreel.operators.matrices import from_matrix, slice_batches, to_matrix
from echoreel.session import materialize

THRESHOLD = 0.95
BLOCK_WIDTH = 8
# Target number of vector elements per grid cell, or per slice of an oversized cell.
SLICE_VALUES = 2**20

_CELL_KEY = ("width", "block", "cell")


def dedup_embeddings(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    block_width: int = BLOCK_WIDTH,
    slice_values: int = SLICE_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of the same dimension are linked if their double-precision cosine similarity is at
    least ``threshold``. ``n_links`` counts direct links, ``component_id`` is the smallest id in the
    connected component, and ``kept`` marks that vector. Other parameters only affect performance.

    Identical vectors are compared once and are all linked to each other. Vectors that are null,
    empty or zero, or contain a null or non-finite value, have no links. Rows with a null id are
    dropped, and duplicate ids resolve to the greatest vector. Other columns are ignored. Empty
    input produces empty output.
    """
    vectors = deduplicate_vectors_by_id(vectors)
    distinct_df = vectors.filter(is_valid_vector(F.col("embedding"))).groupBy(
        "embedding"
    )
    distinct_df = distinct_df.agg(
        F.min("vec_id").alias("node"), F.count("*").alias("count")
    )
    distinct_df = materialize(distinct_df, "distinct_vectors")
    counts_by_dim = dict(distinct_df.groupBy(F.size("embedding")).count().collect())
    spaces = {
        dim: Subspaces.of(dim, block_width, threshold, seed) for dim in counts_by_dim
    }

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _links_in_tile(tile, spaces[tile["width"][0].as_py()], threshold)

    target_cells = {
        dim: n_rows * dim / slice_values for dim, n_rows in counts_by_dim.items()
    }
    assigned_df = materialize(
        _assign_grid_cells(
            distinct_df, spaces, _build_grids(distinct_df, spaces, target_cells)
        ),
        "placed",
    )
    cell_members = assigned_df.select("*", F.inline("places")).drop("places")
    tiles = with_tiles(
        cell_members, _CELL_KEY, "node", F.col("home"), F.col("width"), slice_values
    )
    links_df = tiles.groupBy(*_CELL_KEY, *TILE_KEY).applyInArrow(
        verify_tile, "node long, links long, root long"
    )
    links_df = materialize(links_df, "vector_links")

    nodes_df = distinct_df.join(
        links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    ).join(
        connected_components(links_df.select("node", "root").toDF("a", "b")),
        "node",
        "left",
    )
    joined_df = skew_safe_join(
        vectors, nodes_df, ["embedding"], ["vec_id"], "left", counts=distinct_df
    )
    n_links = F.coalesce("links", F.lit(0)) + F.coalesce("count", F.lit(1)) - 1
    component_id = F.coalesce("component", "node", "vec_id")
    return joined_df.select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _build_grids(
    distinct_df: DataFrame, spaces: dict[int, Subspaces], target_cells: dict[int, float]
) -> dict[int, list[Grid]]:
    """Build one grid per block for each vector dimension, fitted to the data distribution."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for rows, matrix in group_by_dimension(batch["embedding"]):
                values = spaces[matrix.shape[1]].coordinates(matrix).astype(float)
                axes = np.arange(values.shape[1])
                constants = [
                    np.full_like(axes, matrix.shape[1]),
                    np.full_like(axes, len(rows)),
                ]
                columns = [
                    *constants,
                    axes,
                    values.sum(axis=0),
                    (values**2).sum(axis=0),
                ]
                yield pa.record_batch(
                    columns, ["width", "n", "axis", "total", "squares"]
                )

    partial_sums = distinct_df.select("embedding").mapInArrow(
        compute_moments, "width long, n long, axis long, total double, squares double"
    )
    mean = F.sum("total") / F.sum("n")
    stddev = F.sqrt(F.greatest(F.sum("squares") / F.sum("n") - mean * mean, F.lit(1.0)))
    stats = partial_sums.groupBy("width", "axis").agg(
        mean.alias("mean"), stddev.alias("deviation")
    )
    stats, grids = stats.toArrow().sort_by("axis"), {}
    for dim, space in spaces.items():
        dim_stats = stats.filter(pc.field("width") == dim)
        blocks = space.blocks(
            np.stack([dim_stats["mean"].to_numpy(), dim_stats["deviation"].to_numpy()])
        )
        grids[dim] = [
            Grid.of(means, stddevs, target_cells[dim]) for means, stddevs in blocks
        ]
    return grids


def _assign_grid_cells(
    distinct_df: DataFrame, spaces: dict[int, Subspaces], grids: dict[int, list[Grid]]
) -> DataFrame:
    """Add each vector's ``width``, ``coordinates`` and assigned grid cells (``places``)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for rows, matrix in group_by_dimension(batch["embedding"]):
                space = spaces[dim := matrix.shape[1]]
                coordinates = space.coordinates(matrix)
                yield (
                    batch.take(rows)
                    .append_column("width", pa.repeat(dim, len(rows)))
                    .append_column("coordinates", from_matrix(coordinates))
                    .append_column("places", _places(coordinates, space, grids[dim]))
                )

    vector_fields = "width long, coordinates array<short>"
    places_field = "places array<struct<block: long, cell: long, home: boolean>>"
    return distinct_df.mapInArrow(
        assign_cells, f"{distinct_df.schema.toDDL()}, {vector_fields}, {places_field}"
    )


def _places(
    coordinates: np.ndarray, space: Subspaces, grids: list[Grid]
) -> pa.ListArray:
    assignments = [
        g.places(points, space.budget)
        for g, points in zip(grids, space.blocks(coordinates))
    ]
    blocks = np.repeat(np.arange(len(grids)), [len(rows) for rows, _, _ in assignments])
    rows, cells, is_home = map(np.concatenate, zip(*assignments))
    order = rows.argsort(kind="stable")
    cell_structs = as_structs(
        block=blocks[order], cell=cells[order], home=pa.array(is_home[order])
    )
    return as_lists(
        cell_structs, rows[order].searchsorted(np.arange(len(coordinates) + 1))
    )


def _links_in_tile(tile: pa.Table, space: Subspaces, threshold: float) -> pa.Table:
    """Return each linked ``node`` with its number of ``links`` in the tile and union-find ``root``.

    To avoid double counting, a pair is counted only in the first block in which it is close.
    """
    nodes, copies, is_home, slices = (
        tile[c].to_numpy() for c in ("node", "count", "home", "slice")
    )
    block, low_slice, high_slice = (
        tile[name][0].as_py() for name in ("block", *TILE_KEY)
    )
    unit_vectors = norms_and_unit_vectors(to_matrix(tile["embedding"]))[1]
    points = space.blocks(to_matrix(tile["coordinates"]))
    left = np.flatnonzero(is_home & (slices == low_slice))
    right = np.flatnonzero(slices == high_slice)

    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for rows, columns in space.nearby(points[block, left], points[block, right]):
        a, b = left[rows], right[columns]
        is_close = space.are_close(points[block, a], points[block, b])
        rows = is_close.any(axis=1)
        columns = is_close.any(axis=0)
        a = a[rows]
        b = b[columns]
        is_linked = is_close[np.ix_(rows, columns)]
        if low_slice == high_slice:
            is_linked &= ~is_home[b] | (a[:, None] < b)
        is_linked &= unit_vectors[a] @ unit_vectors[b].T >= threshold
        for earlier_points in points[:block]:
            if is_linked.any():
                is_linked &= ~space.are_close(earlier_points[a], earlier_points[b])
        rows, columns = np.nonzero(is_linked)
        a, b = a[rows], b[columns]
        np.add.at(n_links, a, copies[b])
        np.add.at(n_links, b, copies[a])
        union_pairs(roots, a, b)
    return pa.table({"node": nodes, "links": n_links, "root": nodes[roots]}).filter(
        n_links > 0
    )
