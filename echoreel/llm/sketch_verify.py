"""Verify Jaccard join candidate pairs within one tile of documents and their ``shingles``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from echoreel.llm.parity_sketches import ShingleSets, Similarity


def spanning_links(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return the edges (``a``, ``b``) of a spanning forest over the tile's ``component`` values."""
    verifier = _PairVerifier(tile, similarity)
    components = tile["component"].to_numpy().copy()
    edges = []
    for i in range(len(tile)):
        for j in verifier.close(i, components[:i] != components[i]):
            if components[j] != components[i] and verifier.linked(i, j):
                components[components == components[i]] = components[j]
                edges.append((i, j))
    a, b = tile["doc_id"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2).T]
    return pa.table({"a": a, "b": b})


def link_counts(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Return each linked ``node`` with the total ``copies`` of its neighbours in this tile.

    A pair is counted only under the smallest of its shared ``anchors``, so once across the join.
    """
    verifier = _PairVerifier(tile, similarity)
    degrees = np.zeros(len(tile), np.int64)
    anchor, low, high = (
        tile[name][0].as_py() for name in ("anchor", "low_slice", "high_slice")
    )
    slices = tile["slice"].to_numpy()
    copies = tile["copies"].to_numpy()
    prior_anchors = [
        {a for a in anchors if a < anchor} for anchors in tile["anchors"].to_pylist()
    ]
    for i in range(len(tile)):
        for j in verifier.close(i, (slices[:i] != slices[i]) | (low == high)):
            if prior_anchors[i].isdisjoint(prior_anchors[j]) and verifier.linked(i, j):
                degrees[[i, j]] += copies[[j, i]]
    return pa.table({"node": tile["doc_id"], "links": degrees}).filter(degrees > 0)


class _PairVerifier:
    """Sketch prefilter and exact similarity check for pairs of rows in a tile."""

    def __init__(self, tile: pa.Table, similarity: Similarity):
        self._sets = ShingleSets.unpack(tile["shingles"].combine_chunks())
        self._sizes, self._sketches = self._sets.sizes, self._sets.bit_sketches()
        self._allowed = similarity.greatest_difference

    def close(self, row: int, candidate_mask: np.ndarray) -> Iterator[int]:
        """Return candidates whose sketch is within the allowed Hamming distance of ``row``'s."""
        others = np.flatnonzero(candidate_mask)
        distances = np.bitwise_count(self._sketches[others] ^ self._sketches[row]).sum(
            axis=1
        )
        return iter(
            others[distances <= self._allowed(self._sizes[row] + self._sizes[others])]
        )

    def linked(self, a: int, b: int) -> bool:
        """Return whether two rows' shingle sets meet the similarity threshold."""
        return self._sets.difference(a, b) <= self._allowed(
            self._sizes[a] + self._sizes[b]
        )
