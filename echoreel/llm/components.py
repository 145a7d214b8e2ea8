"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.llm.tables import skew_safe_join
from echoreel.session import materialize

# Running union-find on this many edges uses about 100 MB per task.
LINKS_PER_TASK = 1_000_000
# The final pass runs as a single task, so it is capped at this fraction of the limit.
_FINAL_PASS_FRACTION = 0.1


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    Each row of ``links`` is an edge between ``a`` and ``b``. Isolated nodes are omitted. Each task
    first finds local components in a range partition of up to roughly ``links_per_task`` edges,
    leaving only the edges between those components to resolve.
    """
    links = _deduplicate_links(links)
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    partitioned = links.repartitionByRange(
        max(parallelism, -(-links.count() // links_per_task)), "a", "b"
    )
    local_labels = materialize(
        partitioned.mapInArrow(_settle, "node long, component long"), "parts"
    )
    min_labels = local_labels.groupBy("node").agg(F.min("component").alias("component"))
    min_labels = materialize(min_labels, "lowest_parts")
    # A node has at most one row per partition, so this join has no hot keys.
    component_links = local_labels.toDF("node", "a").join(
        min_labels.toDF("node", "b"), "node"
    )
    global_labels = _contract_components(
        component_links, int(links_per_task * _FINAL_PASS_FRACTION)
    )
    return materialize(
        _relabel_nodes(min_labels, "component", global_labels), "components"
    )


def _contract_components(links: DataFrame, max_final_links: int) -> DataFrame:
    """Compute the same result as ``connected_components`` using random-mate contraction.

    A coin toss marks each node as a head or a tail, and tails merge into an adjacent head. Each
    round removes at least a quarter of the nodes on average, regardless of graph shape. Once at
    most ``max_final_links`` edges remain, a single task resolves them.
    """
    links, merges = _deduplicate_links(links), []
    while links.count() > max_final_links:
        merges.append(_select_merge_targets(links, toss=len(merges)))
        links = _deduplicate_links(
            _relabel_nodes(_relabel_nodes(links, "a", merges[-1]), "b", merges[-1])
        )
    components = links.coalesce(1).mapInArrow(_settle, "node long, component long")
    components = materialize(components, "components")
    if not merges:
        return components
    for merge_targets in reversed(merges):
        resolved = _relabel_nodes(merge_targets, "component", components)
        components = materialize(components.unionByName(resolved), "components")
    return _relabel_by_min_node(components)


def union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union node pairs in place; ``roots`` maps each node to the smallest node in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _deduplicate_links(links: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").cast("long").alias("a"), F.greatest("a", "b").cast(
        "long"
    ).alias("b")
    return materialize(
        links.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(), "links"
    )


def _select_merge_targets(links: DataFrame, toss: int) -> DataFrame:
    """Map each tail ``node`` adjacent to a head to the smallest such head, as its ``component``."""
    symmetric_links = links.union(links.select("b", "a")).toDF("node", "component")
    node_hash, target_hash = (
        F.xxhash64(F.lit(toss), endpoint) for endpoint in symmetric_links.columns
    )
    candidates = symmetric_links.filter((node_hash < 0) & (target_hash >= 0))
    return materialize(
        candidates.groupBy("node").agg(F.min("component").alias("component")), "mates"
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    labels = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    joined = skew_safe_join(df, labels, [column], df.columns, "left")
    return joined.withColumn(column, F.coalesce("_name", column)).select(*df.columns)


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        union_pairs(roots, *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def _relabel_by_min_node(components: DataFrame) -> DataFrame:
    """Relabel each component with its smallest node; its current representative may have no row."""
    min_labels = components.groupBy("component").agg(
        F.least(F.min("node"), "component")
    )
    min_labels = min_labels.toDF("node", "component")
    members = components.filter(F.col("node") != F.col("component"))
    return materialize(
        _relabel_nodes(members, "component", min_labels).union(min_labels), "components"
    )
