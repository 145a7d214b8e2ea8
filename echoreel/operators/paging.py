"""Follow pagination tokens to detect playlists that were not fully ingested.

A *segment* (a row of ``stretches``) is one or more consecutive pages. It is keyed by its first
``page``, points to a ``next_page``, and holds ``pages`` and ``items`` counts. A playlist with few
segments is collected into one row and traversed there. Larger playlists are first contracted with
joins, so that no single task holds all their pages.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.numbers import or_zero
from echoreel.operators.joins import broadcast_if_small
from echoreel.operators.responses import PLAYLIST_ITEMS, latest_pages
from echoreel.session import checkpoint_dataframe, new_scratch_path
from echoreel.sources.versioned import save_snapshot

MAX_SEGMENTS_PER_ROW = 50_000

_PLAYLIST_KEYS = ["run_id", "playlist_id"]
_FIRST_PAGE = "first"


def follow_playlist_pages(
    responses: DataFrame, stretches_per_row: int = MAX_SEGMENTS_PER_ROW
) -> DataFrame:
    """Return the pagination status and reached and unreached counts for each run and playlist.

    Traversal starts at the first page. ``ending`` is ``complete`` at a page without a next token,
    ``missing`` if the expected page was never stored, and ``loop`` if it was already visited.
    """
    if stretches_per_row < 2:
        raise ValueError(
            "A chain that loops cannot be shortened to fewer than two stretches."
        )
    segments = checkpoint_dataframe(
        latest_pages(responses, PLAYLIST_ITEMS).select(
            "run_id",
            F.col("request_key").alias("playlist_id"),
            F.coalesce(_page_key("page_token"), F.lit(_FIRST_PAGE)).alias("page"),
            _page_key("next_page_token").alias("next_page"),
            F.lit(1).alias("pages"),
            F.size("items").alias("items"),
        )
    )
    page_counts = segments.groupBy(*_PLAYLIST_KEYS).agg(F.count("*").alias("stored"))
    oversized = _find_oversized_playlists(segments, stretches_per_row)
    if not oversized.isEmpty():
        oversized = broadcast_if_small(oversized)
        contracted = _contract_segments(
            segments.join(oversized, _PLAYLIST_KEYS, "left_semi"), stretches_per_row
        )
        segments = segments.join(oversized, _PLAYLIST_KEYS, "left_anti").unionByName(
            contracted
        )

    requested_playlists = (
        responses.filter(F.col("endpoint") == PLAYLIST_ITEMS)
        .select("run_id", F.col("request_key").alias("playlist_id"))
        .distinct()
    )
    return (
        requested_playlists.join(page_counts, _PLAYLIST_KEYS, "left")
        .join(_resolve_chains(segments), _PLAYLIST_KEYS, "left")
        .select(
            *_PLAYLIST_KEYS,
            F.coalesce("chain.ending", F.lit("missing")).alias("ending"),
            or_zero("chain.pages").alias("pages_reached"),
            or_zero("chain.items").alias("items_reached"),
            (or_zero("stored") - or_zero("chain.pages")).alias("pages_unreached"),
        )
    )


def _page_key(token_col: str) -> Column:
    """Prefix a page token so that it cannot collide with the first-page sentinel."""
    return F.concat(F.lit("token:"), token_col)


def _find_oversized_playlists(stretches: DataFrame, limit: int) -> DataFrame:
    return (
        stretches.groupBy(*_PLAYLIST_KEYS)
        .count()
        .filter(F.col("count") > limit)
        .drop("count")
    )


def _resolve_chains(stretches: DataFrame) -> DataFrame:
    """Return a ``chain`` struct per playlist with its end status and page and item counts."""

    @F.arrow_udf("ending string, pages long, items long")
    def traverse_udf(playlists: pa.Array) -> pa.Array:
        schema = pa.struct(
            [("ending", pa.string()), ("pages", pa.int64()), ("items", pa.int64())]
        )
        return pa.array(
            map(_traverse_chain, playlists.to_numpy(zero_copy_only=False)), schema
        )

    segments = F.collect_list(F.struct("page", "next_page", "pages", "items")).alias(
        "stretches"
    )
    playlists = stretches.groupBy(*_PLAYLIST_KEYS).agg(segments)
    return playlists.select(*_PLAYLIST_KEYS, traverse_udf("stretches").alias("chain"))


def _traverse_chain(stretches: Iterable[Mapping]) -> tuple[str, int, int]:
    by_page = {segment["page"]: segment for segment in stretches}
    visited, cursor = set(), _FIRST_PAGE
    while cursor in by_page and cursor not in visited:
        visited.add(cursor)
        cursor = by_page[cursor]["next_page"]
    status = (
        "complete" if cursor is None else "loop" if cursor in visited else "missing"
    )
    pages, items = (
        sum(by_page[page][name] for page in visited) for name in ("pages", "items")
    )
    return status, pages, items


def _contract_segments(stretches: DataFrame, limit: int) -> DataFrame:
    """Contract each playlist to at most ``limit`` segments, preserving its traversal result.

    Uses randomised list contraction (Miller and Reif, 1985). Each iteration drops segments with no
    predecessor, except the first page. It also merges a segment into its only predecessor if their
    hash-based coin flips allow, which prevents that predecessor from being merged away in the same
    iteration. Each iteration removes about a quarter of the segments.
    """
    page, prev_page = F.col("page"), F.col("before")
    not_self_loop = ~page.eqNullSafe(F.col("next_page"))
    scratch_path = new_scratch_path(stretches.sparkSession, "stretches")
    for seed in count():
        incoming_links = (
            stretches.filter(not_self_loop)
            .groupBy(F.col("next_page").alias("page"), *_PLAYLIST_KEYS)
            .agg(F.count("*").alias("links"), F.max(page).alias("before"))
        )
        is_sampled = (F.xxhash64(F.lit(seed), prev_page) < 0) & (
            F.xxhash64(F.lit(seed), page) >= 0
        )
        should_merge = (
            (page != _FIRST_PAGE) & (F.col("links") == 1) & not_self_loop & is_sampled
        )
        contracted = (
            stretches.join(incoming_links, ["page", *_PLAYLIST_KEYS], "left")
            .filter((page == _FIRST_PAGE) | (F.col("links") > 0))
            .groupBy(
                F.when(should_merge, prev_page).otherwise(page).alias("page"),
                *_PLAYLIST_KEYS,
            )
            .agg(
                F.max_by("next_page", should_merge).alias("next_page"),
                *(F.sum(name).alias(name) for name in ("pages", "items")),
            )
        )
        # Use a snapshot: a checkpoint would retain Spark's size estimate, which every join squares.
        stretches = save_snapshot(contracted, scratch_path)
        if _find_oversized_playlists(stretches, limit).isEmpty():
            return stretches
