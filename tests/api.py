"""Builders for mock API responses."""

import json

from pyspark.sql import DataFrame, SparkSession

from tests.support import table, utc

RESPONSE_SCHEMA = (
    "response_id long, run_id string, endpoint string, request_key string, page_token string, "
    "fetched_at timestamp, body string"
)
TIMESTAMP = "2024-01-01T00:00:00Z"


def stored(spark: SparkSession, *responses: dict) -> DataFrame:
    """Build a DataFrame of responses with sequential ids and a default run id and fetch time."""
    defaults = {"run_id": "r1", "fetched_at": utc(2025, 1, 1)}
    rows = (
        {**defaults, "response_id": i, **response}
        for i, response in enumerate(responses)
    )
    return table(spark, RESPONSE_SCHEMA, rows)


def page(
    endpoint: str, key: str, items: list, next_token: str | None = None, **columns
) -> dict:
    """Build a valid response containing one page of items."""
    body = json.dumps({"items": items, "nextPageToken": next_token})
    return {"endpoint": endpoint, "request_key": key, "body": body, **columns}


def channel(channel_id: str, playlist_id: str, **columns) -> dict:
    """Build a ``channels`` response for one channel."""
    item = {
        "id": channel_id,
        "snippet": {"title": f"name of {channel_id}", "publishedAt": TIMESTAMP},
        "contentDetails": {"relatedPlaylists": {"uploads": playlist_id}},
    }
    return page("channels", channel_id, [item], **columns)


def make_playlist_response(
    playlist_id: str, video_ids: list, next_token: str | None = None, **columns
) -> dict:
    """Build a ``playlistItems`` response for one page of a playlist."""
    items = [{"contentDetails": {"videoId": video_id}} for video_id in video_ids]
    return page("playlistItems", playlist_id, items, next_token, **columns)


def videos(view_counts: dict, **columns) -> dict:
    """Build a ``videos`` response from a mapping of video id to view count."""
    items = [
        {
            "id": video_id,
            "snippet": {"publishedAt": TIMESTAMP},
            "statistics": {"viewCount": str(count)},
        }
        for video_id, count in view_counts.items()
    ]
    return page("videos", ",".join(view_counts), items, **columns)


def make_threads_response(video_id: str, like_counts: dict, **columns) -> dict:
    """Build a ``commentThreads`` response from a mapping of comment id to like count."""
    items = [
        {
            "id": comment_id,
            "snippet": {
                "topLevelComment": {
                    "snippet": {"publishedAt": TIMESTAMP, "likeCount": count}
                }
            },
        }
        for comment_id, count in like_counts.items()
    ]
    return page("commentThreads", video_id, items, **columns)


def make_run_responses(run_id: str) -> list[dict]:
    """Build a run's responses: one channel with two videos, one of which has two comments."""
    return [
        channel("c", "p", run_id=run_id),
        make_playlist_response("p", ["v1", "v2"], run_id=run_id),
        videos({"v1": 10, "v2": 20}, run_id=run_id),
        make_threads_response("v1", {"m1": 1, "m2": 2}, run_id=run_id),
    ]
