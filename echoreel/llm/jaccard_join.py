"""An exact self-join of documents by the Jaccard similarity of their word shingles.

The parity sketches of two similar documents differ in few cells, so by the pigeonhole principle
any slightly larger set of cells contains a match. The join has four steps:

1. Prefilter the corpus to discard documents with too many unique cells.
2. Apply prefix filtering: for just enough of each document's rarest cells, find the smallest id
   with the same cell. These ids are its *anchors*. Two similar documents always share an anchor.
3. Verify documents against those with the same first anchor. This connects clusters of
   near-duplicates in time linear in their size.
4. Where an anchor's documents still span several components, compare those outside the largest
   with all the others. This finds any remaining links between components.

Verification runs in tiles of bounded size, which return spanning edges rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.numbers import or_zero
from echoreel.llm.arrays import as_lists, as_structs, mix, row_sums
from echoreel.llm.components import connected_components
from echoreel.llm.parity_sketches import ShingleSets, Similarity
from echoreel.llm.sketch_screen import count_unique_cells
from echoreel.llm.sketch_verify import link_counts, spanning_links
from echoreel.llm.tables import deduplicate_by_key, skew_safe_join, with_fields
from echoreel.llm.texts import Texts, bounded_slices, make_text_udf
from echoreel.llm.tiles import TILE_KEY, with_tiles
from echoreel.operators.joins import broadcast_if_small
from echoreel.session import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.75
# Two megabytes of shingle hashes.
SLICE_SHINGLES = 2**18
# Added to each document's weight to cap a slice at about a thousand documents.
_DOCUMENT_WEIGHT = 256


def similar_documents(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    slice_shingles: int = SLICE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Two documents are linked if the Jaccard similarity of their shingle sets is greater than or
    equal to ``threshold``, which must exceed 0.5. Shingles are compared by 64-bit hash after
    lowercasing ASCII letters. ``slice_shingles`` only controls task size.

    ``count_links`` adds each document's exact ``n_links``. This verifies every linked pair of
    distinct texts, so unlike finding the components it is quadratic in cluster size.

    Texts are never truncated, and one with too few words is a single shingle. Null or blank texts
    have no shingles and no links. Rows with a null id are dropped, and duplicate ids resolve to the
    greatest text. Other columns are ignored. Empty input produces empty output.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0.5 and at most 1, not {threshold}."
        )
    similarity = Similarity(Fraction(threshold).limit_denominator(10**6))
    docs = deduplicate_by_key(docs.select(F.col("doc_id").cast("long"), "text"))
    profiles = materialize(
        _build_profiles(docs, similarity, shingle_words), "shingle_profiles"
    )
    # Deduplicate identical shingle sets, using the smallest doc_id as the representative.
    representatives = profiles.filter("n_shingles > 0").groupBy("fingerprint")
    representatives = representatives.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("count")
    )
    representatives = materialize(representatives, "originals")

    candidates = _screen_candidates(
        docs, profiles, representatives, similarity, shingle_words
    )
    shingle_udf = make_text_udf(
        lambda texts: ShingleSets.of(texts, shingle_words).pack(), "binary"
    )
    shingle_sets = docs.join(broadcast_if_small(candidates), "doc_id", "left_semi")
    shingle_sets = materialize(
        shingle_sets.select("doc_id", shingle_udf("text").alias("shingles")),
        "shingle_sets",
    )

    members = _anchor_groups(shingle_sets, similarity)
    initial_links = _verify_tiles(
        _build_initial_tiles(members, slice_shingles), shingle_sets, similarity
    )
    cross_tiles = _build_cross_component_tiles(
        members, connected_components(initial_links), slice_shingles
    )
    components = connected_components(
        initial_links.union(_verify_tiles(cross_tiles, shingle_sets, similarity))
    )

    nodes_df = representatives.join(components, "node", "left")
    output_cols = [F.coalesce("component", "node", "doc_id").alias("component_id")]
    if count_links:
        links_df = _link_counts(
            members, representatives, shingle_sets, similarity, slice_shingles
        )
        nodes_df = nodes_df.join(links_df, "node", "left")
        output_cols.append(
            (or_zero("links") + or_zero(F.col("count") - 1)).alias("n_links")
        )
    joined_df = skew_safe_join(
        profiles, nodes_df, ["fingerprint"], ["doc_id"], "left", counts=representatives
    )
    return joined_df.select("doc_id", "n_shingles", *output_cols)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the lowest-id document of each ``similar_documents`` component, with all its columns."""
    docs = deduplicate_by_key(docs)
    components = similar_documents(docs, threshold, shingle_words)
    duplicates = materialize(
        components.filter("doc_id != component_id").select("doc_id"), "duplicates"
    )
    return docs.join(
        broadcast_if_small(duplicates),
        docs["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _build_profiles(
    docs: DataFrame, similarity: Similarity, shingle_words: int
) -> DataFrame:
    """Compute the size, 128-bit fingerprint and band entries of each document's shingle set."""

    def compute_profiles(texts: Texts) -> pa.Array:
        shingle_sets = ShingleSets.of(texts, shingle_words)
        hash_sums = [
            row_sums(hashes, shingle_sets.bounds)
            for hashes in (shingle_sets.hashes, mix(shingle_sets.hashes))
        ]
        fingerprints = ShingleSets(
            np.stack(hash_sums, axis=1).ravel(), 2 * np.arange(len(texts) + 1)
        )
        rows, bands, slack = similarity.entries(shingle_sets.sizes)
        offsets = rows.searchsorted(np.arange(len(texts) + 1))
        entries = as_lists(as_structs(band=bands, slack=slack), offsets)
        return as_structs(
            n_shingles=shingle_sets.sizes,
            fingerprint=fingerprints.pack(),
            entries=entries,
        )

    schema = "n_shingles long, fingerprint binary, entries array<struct<band: long, slack: long>>"
    return with_fields(docs, make_text_udf(compute_profiles, schema)("text")).drop(
        "text"
    )


def _screen_candidates(
    docs: DataFrame,
    profiles: DataFrame,
    representatives: DataFrame,
    similarity: Similarity,
    shingle_words: int,
) -> DataFrame:
    """Return the ids of the representatives that pass the prefilter and so may have a match."""
    total_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = (
        profiles.select("doc_id", F.inline("entries"))
        .join(
            count_unique_cells(docs, similarity, shingle_words, total_shingles),
            ["doc_id", "band"],
            "left",
        )
        .filter(F.coalesce("private", F.lit(0)) <= F.col("slack"))
    )
    ids = representatives.select(F.col("node").alias("doc_id"))
    return materialize(ids.join(candidates, "doc_id", "left_semi"), "suspects")


def _anchor_groups(shingle_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``anchor``, ``doc_id`` and ``weight``, such that similar documents share an anchor.

    A match must share ``needed`` of a document's cells, so the rarest shared cell remains after
    dropping the ``needed - 1`` most frequent cells on both sides. Boilerplate therefore only groups
    documents that contain little else.
    """

    def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["shingles"]):
                yield _cell_rows(batch[rows], similarity)

    cells = shingle_sets.mapInArrow(
        explode_cells, "doc_id long, band long, needed long, signature long"
    )
    cell_stats = cells.groupBy("signature").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("anchor")
    )
    cell_stats = materialize(cell_stats.filter("count > 1"), "cell_holders")
    shared_cells = skew_safe_join(
        cells, cell_stats, ["signature"], ["doc_id"], counts=cell_stats
    )
    grouped_cells = shared_cells.groupBy("doc_id", "band", "needed", "count", "anchor")
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("count"), "anchor"
    )
    members = (
        grouped_cells.agg(F.count("*").alias("cells"))
        .repartition("doc_id")
        .withColumn("so_far", F.sum("cells").over(frequency_window))
        .filter("so_far >= needed")
        .select("doc_id", "anchor")
        .distinct()
    )
    weight = F.octet_length("shingles") / 8 + _DOCUMENT_WEIGHT
    weighted_members = members.join(
        shingle_sets.select("doc_id", weight.alias("weight")), "doc_id"
    )
    return materialize(weighted_members, "anchor_groups")


def _cell_rows(batch: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    shingle_sets = ShingleSets.unpack(batch["shingles"])
    entries = similarity.entries(shingle_sets.sizes)
    entry_indices, signatures = similarity.cells(shingle_sets, entries)
    min_overlap = (
        np.bincount(entry_indices, minlength=len(entries.rows)) - entries.slack
    )
    # Very sparse sketches may match only on empty cells, so they share one signature per band.
    sparse_indices = np.flatnonzero(min_overlap <= 0)
    entry_indices = np.append(entry_indices, sparse_indices)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(entries.rows[entry_indices]),
            "band": entries.bands[entry_indices],
            "needed": min_overlap[entry_indices],
            "signature": np.append(
                signatures.view(np.int64), entries.bands[sparse_indices]
            ),
        }
    )


def _build_initial_tiles(members: DataFrame, slice_shingles: int) -> DataFrame:
    """Assign each document to its first anchor's group, and to its own group if it is an anchor.

    Oversized groups are hash-partitioned into slices twice, with different salts. The partitionings
    overlap at random, which connects a cluster of near-duplicates without cross-slice comparisons.
    """
    first_anchor = F.min("anchor").over(Window.partitionBy("doc_id"))
    initial_members = members.withColumn("first", first_anchor).filter(
        "anchor IN (first, doc_id)"
    )
    group_sizes = initial_members.groupBy("anchor").agg(
        F.count("*").alias("count"),
        F.ceil(F.sum("weight") / slice_shingles).alias("slices"),
    )
    group_sizes = materialize(group_sizes.filter("count > 1"), "group_sizes")
    salts = F.sequence(F.lit(1), F.least("slices", F.lit(2)))
    return (
        skew_safe_join(
            initial_members, group_sizes, ["anchor"], ["doc_id"], counts=group_sizes
        )
        .withColumn("low_slice", F.explode(salts))
        .withColumn("high_slice", F.pmod(F.xxhash64("low_slice", "doc_id"), "slices"))
        .withColumn("component", F.col("doc_id"))
    )


def _build_cross_component_tiles(
    members: DataFrame, components: DataFrame, slice_shingles: int
) -> DataFrame:
    """Build tiles covering every document pair with a shared anchor but different components."""
    labeled_df = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled_df = labeled_df.withColumn("component", F.coalesce("component", "doc_id"))
    component_sizes = labeled_df.groupBy("anchor", "component").count()
    groups = component_sizes.groupBy("anchor").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.sum("count").alias("count"),
        F.count("*").alias("parts"),
    )
    split_groups = materialize(groups.filter("parts > 1"), "divided_groups")
    split_members = skew_safe_join(
        labeled_df, split_groups, ["anchor"], ["doc_id"], counts=split_groups
    )
    split_members = materialize(split_members, "divided_members")
    outside_largest = F.col("component") != F.col("largest")
    return with_tiles(
        split_members,
        ["anchor"],
        "doc_id",
        outside_largest,
        F.col("weight"),
        slice_shingles,
    )


def _verify_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the connected components within each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return spanning_links(tile, similarity)

    tiles = materialize(
        tiles.select("doc_id", "component", "anchor", *TILE_KEY), "tiles"
    )
    tile_groups = shingle_sets.join(broadcast_if_small(tiles), "doc_id").groupBy(
        "anchor", *TILE_KEY
    )
    return materialize(
        tile_groups.applyInArrow(verify_tile, "a long, b long"), "verified_links"
    )


def _link_counts(
    members: DataFrame,
    representatives: DataFrame,
    shingle_sets: DataFrame,
    similarity: Similarity,
    slice_shingles: int,
) -> DataFrame:
    """Return each ``node`` with its number of ``links``, excluding its own exact duplicates."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return link_counts(tile, similarity)

    anchors = F.collect_list("anchor").over(Window.partitionBy("doc_id"))
    copy_counts = representatives.select("node", "count").toDF("doc_id", "copies")
    joined_df = members.withColumn("anchors", anchors).join(copy_counts, "doc_id")
    tiles = with_tiles(
        joined_df, ["anchor"], "doc_id", F.lit(True), F.col("weight"), slice_shingles
    )
    tile_groups = shingle_sets.join(tiles, "doc_id").groupBy("anchor", *TILE_KEY)
    partial_counts = tile_groups.applyInArrow(count_tile_links, "node long, links long")
    return partial_counts.groupBy("node").agg(F.sum("links").alias("links"))
