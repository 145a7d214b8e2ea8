"""Parse stored API responses into channel, video and comment records.

A *page* is a usable response: its body is a complete JSON object with an ``items`` array.
``usable_pages`` parses them, ``latest_pages`` drops those superseded by a retry, and the
``flatten_*`` functions convert one endpoint's pages into records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.json_values import json_integer, parse_value
from echoreel.functions.numbers import count_or_zero
from echoreel.operators.engagement import top_videos
from echoreel.operators.frames import first_per_group, with_column_no_pushdown

CHANNELS = "channels"
PLAYLIST_ITEMS = "playlistItems"
VIDEOS = "videos"
COMMENT_THREADS = "commentThreads"

# Comment collection limits: videos per channel and comments per video.
TOP_VIDEOS = 100
COMMENTS_PER_VIDEO = 100

# Item fields to parse for each endpoint.
ITEM_SCHEMAS = {
    CHANNELS: """
        id: string,
        snippet: struct<title: string, publishedAt: string>,
        statistics: struct<subscriberCount: string, viewCount: string, videoCount: string>,
        contentDetails: struct<relatedPlaylists: struct<uploads: string>>""",
    PLAYLIST_ITEMS: "contentDetails: struct<videoId: string>",
    VIDEOS: """
        id: string,
        snippet: struct<title: string, publishedAt: string, tags: array<string>>,
        statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
        contentDetails: struct<duration: string>""",
    COMMENT_THREADS: """
        id: string,
        snippet: struct<topLevelComment: struct<snippet: struct<
            authorDisplayName: string, publishedAt: string, textDisplay: string, likeCount: variant
        >>>""",
}

REQUEST_KEYS = ("request_key", "run_id", "page_token")


def usable_pages(responses: DataFrame, endpoint: str) -> DataFrame:
    """Parse an endpoint's usable responses into typed ``items`` and a ``next_page_token``."""
    schema = (
        f"struct<items: array<struct<{ITEM_SCHEMAS[endpoint]}>>, nextPageToken: string>"
    )
    page = F.try_variant_get(parse_value(F.col("body")), "$", schema)
    parsed = with_column_no_pushdown(
        responses.filter(F.col("endpoint") == endpoint), "page", page
    )
    return parsed.filter(F.col("page.items").isNotNull()).select(
        "response_id",
        *REQUEST_KEYS,
        "fetched_at",
        "page.items",
        F.nullif("page.nextPageToken", F.lit("")).alias("next_page_token"),
    )


def latest_pages(
    responses: DataFrame, endpoint: str, request: Sequence[str] = REQUEST_KEYS
) -> DataFrame:
    """Return the latest usable response for each request, ignoring failed retries."""
    return first_per_group(usable_pages(responses, endpoint), request, _latest_first())


def flatten_channels(pages: DataFrame) -> DataFrame:
    """Extract a channel record, including its uploads playlist, from each page's first item."""
    return _explode_items(pages, limit=1).select(
        "response_id",
        "run_id",
        F.col("item.id").alias("channel_id"),
        F.col("item.snippet.title").alias("channel_name"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        _parse_counter("subscriberCount").alias("subscriber_count"),
        _parse_counter("viewCount").alias("total_views"),
        _parse_counter("videoCount").alias("video_count"),
        F.col("item.contentDetails.relatedPlaylists.uploads").alias(
            "uploads_playlist_id"
        ),
    )


def flatten_playlist_items(pages: DataFrame) -> DataFrame:
    """Explode playlist pages into one row per item, with its video ID."""
    return _explode_items(pages).select(
        "response_id",
        "item_no",
        "run_id",
        F.col("request_key").alias("playlist_id"),
        F.col("item.contentDetails.videoId").alias("video_id"),
        "next_page_token",
    )


def flatten_videos(pages: DataFrame) -> DataFrame:
    """Extract a video record from each item, with integer counts and comma-separated tags."""
    return _explode_items(pages).select(
        "response_id",
        "fetched_at",
        "item_no",
        "run_id",
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        _parse_counter("viewCount").alias("view_count"),
        _parse_counter("likeCount").alias("like_count"),
        _parse_counter("commentCount").alias("comment_count"),
        F.col("item.contentDetails.duration").alias("duration"),
        F.concat_ws(",", "item.snippet.tags").alias("tags"),
    )


def flatten_comments(pages: DataFrame, limit: int | None = None) -> DataFrame:
    """Extract each thread's top-level comment, up to ``limit`` per page, ignoring replies.

    ``item_no`` is the thread's relevance rank.
    """
    comment = F.col("item.snippet.topLevelComment.snippet")
    return _explode_items(pages, limit).select(
        "response_id",
        "item_no",
        "run_id",
        F.col("request_key").alias("video_id"),
        F.col("item.id").alias("comment_id"),
        comment["authorDisplayName"].alias("author_display_name"),
        comment["publishedAt"].alias("published_at"),
        comment["textDisplay"].alias("text_display"),
        json_integer(comment["likeCount"]).alias("like_count"),
    )


def latest_channels(responses: DataFrame) -> DataFrame:
    """Return the latest record for each requested channel in each run."""
    pages = latest_pages(responses, CHANNELS, request=("request_key", "run_id"))
    return flatten_channels(pages).drop("response_id", "uploads_playlist_id")


def listed_uploads(responses: DataFrame) -> DataFrame:
    """Return the distinct video IDs in each channel's uploads playlist, per run.

    Both sides are shuffled for the join, so adaptive query execution can split a skewed playlist.
    """
    playlists = (
        flatten_channels(latest_pages(responses, CHANNELS))
        .select(
            "run_id", "channel_id", F.col("uploads_playlist_id").alias("playlist_id")
        )
        .distinct()
    )
    return (
        flatten_playlist_items(latest_pages(responses, PLAYLIST_ITEMS))
        .join(playlists, ["playlist_id", "run_id"])
        .select("run_id", "channel_id", "video_id")
        .dropna()
        .distinct()
    )


def video_details(responses: DataFrame) -> DataFrame:
    """Return video records from the latest pages. A video may appear more than once."""
    return flatten_videos(latest_pages(responses, VIDEOS))


def resolve_channel_uploads(responses: DataFrame) -> DataFrame:
    """Join each channel's uploads playlist to the latest details of its videos.

    The inner join drops listed videos without details and details for videos in no playlist.
    """
    uploads = listed_uploads(responses)
    join_keys = ["video_id", "run_id"]
    details = first_per_group(
        video_details(responses), join_keys, [*_latest_first(), "item_no"]
    )
    details = details.drop("response_id", "fetched_at", "item_no")
    detail_cols = [name for name in details.columns if name not in join_keys]
    return uploads.join(details, join_keys).select(*uploads.columns, *detail_cols)


def comments_of_top_videos(
    responses: DataFrame,
    uploads: DataFrame,
    videos_per_channel: int = TOP_VIDEOS,
    comments_per_video: int = COMMENTS_PER_VIDEO,
) -> DataFrame:
    """Return the most relevant comments on each channel's most viewed ``uploads``, per run."""
    videos = top_videos(
        uploads, videos_per_channel, per=("run_id", "channel_id")
    ).select("run_id", F.col("video_id").alias("request_key"))
    join_key = ["request_key", "run_id"]
    first_pages = responses.filter(F.col("page_token").isNull())
    # Deduplicate retries first, so a heavily retried request contributes only one row to the join.
    pages = latest_pages(first_pages, COMMENT_THREADS, join_key).join(
        videos, join_key, "left_semi"
    )
    comments = flatten_comments(pages, comments_per_video).drop("response_id")
    key_cols = ["run_id", "video_id", "item_no"]
    return comments.select(
        *key_cols, *(name for name in comments.columns if name not in key_cols)
    )


def _latest_first() -> list[Column]:
    return [F.desc("fetched_at"), F.desc("response_id")]


def _explode_items(pages: DataFrame, limit: int | None = None) -> DataFrame:
    items = F.col("items") if limit is None else F.slice("items", 1, limit)
    exploded = pages.select("*", F.posexplode(items).alias("position", "item"))
    return exploded.withColumn("item_no", F.col("position") + 1)


def _parse_counter(name: str) -> Column:
    return count_or_zero(F.col(f"item.statistics.{name}"))
