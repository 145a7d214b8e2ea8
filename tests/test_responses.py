"""Tests for parsing stored API responses into records, using valid and malformed synthetic data."""

import random

import duckdb
import pytest

from echoreel.operators import collection, responses
from echoreel.operators.paging import follow_playlist_pages
from echoreel.plans.ingest_sql import PLAYLIST_ENDINGS
from echoreel.session import session_settings
from tests import api
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_tuples,
    utc,
)

MALFORMED_BODIES = [
    None,
    "",
    "<html>",
    '{"items": [{"id": "cut"}',
    '{"items": []} trailing',
]
REJECTED_BODIES = [
    '{"error": {"code": 403}}',
    '{"items": {"id": "a"}}',
    '[{"items": []}]',
]


def test_only_valid_json_objects_with_items_array_are_usable(spark):
    invalid_pages = [
        api.page("videos", "v", [], body=body)
        for body in MALFORMED_BODIES + REJECTED_BODIES
    ]
    api_responses = api.stored(spark, api.page("videos", "w", []), *invalid_pages)
    assert collect_sorted_tuples(
        responses.usable_pages(api_responses, "videos"), "response_id"
    ) == [(0,)]
    assert collect_sorted_tuples(collection.response_health(api_responses)) == [
        ("r1", "videos", 9, 1, 3, 5, 2, 1, 1)
    ]


def test_missing_counters_default_to_zero_and_unparseable_counters_to_null(spark):
    items = [
        {"statistics": {"viewCount": "5000000000", "likeCount": None}},
        {"statistics": {"viewCount": "", "likeCount": "1.5", "commentCount": "9" * 20}},
        {"snippet": {"tags": ["a,b", None, "c"]}, "statistics": "none"},
    ]
    pages = responses.usable_pages(
        api.stored(spark, api.page("videos", "v", items)), "videos"
    )
    columns = ("item_no", "view_count", "like_count", "comment_count", "tags")
    assert collect_sorted_tuples(responses.flatten_videos(pages), *columns) == [
        (1, 5_000_000_000, 0, 0, ""),
        (2, None, None, None, ""),
        (3, 0, 0, 0, "a,b,c"),
    ]


def test_comment_likes_must_be_json_integers(spark):
    api_responses = api.stored(
        spark, api.make_threads_response("v", {"a": 3, "b": "3", "c": 3.5, "d": True})
    )
    comments = responses.flatten_comments(
        responses.usable_pages(api_responses, "commentThreads")
    )
    assert collect_sorted_tuples(comments, "item_no", "like_count") == [
        (1, 3),
        (2, None),
        (3, None),
        (4, None),
    ]


def test_resolves_uploads_from_latest_usable_responses_per_run(spark):
    api_responses = api.stored(
        spark,
        api.channel("c", "new", fetched_at=utc(2025, 1, 2)),
        api.channel("c", "old"),
        api.channel("c", "failed", fetched_at=utc(2025, 1, 3), body="<html>"),
        api.make_playlist_response("old", ["unlisted"]),
        api.make_playlist_response("new", ["a", "lost", None]),
        api.make_playlist_response("new", ["a", "b"], page_token="2"),
        api.videos({"a": 1, "unlisted": 2}),
        api.videos({"b": 3, "a": 4}),
        api.videos({"lost": 5}, run_id="r2"),
    )
    uploads = responses.resolve_channel_uploads(api_responses)
    assert collect_sorted_tuples(uploads, "video_id", "view_count") == [
        ("a", 4),
        ("b", 3),
    ]
    assert collect_sorted_tuples(collection.uploads_without_details(api_responses)) == [
        ("r1", "c", "lost")
    ]


def test_selects_first_page_comments_of_top_videos(spark):
    api_responses = api.stored(
        spark,
        api.channel("c", "p"),
        api.make_playlist_response("p", ["silent", "a", "b", "unknown"]),
        api.videos({"silent": 9, "b": 5, "a": 5, "unknown": "many"}),
        api.make_threads_response("a", {"a1": 0, "a2": 0, "a3": 0}),
        api.make_threads_response("a", {"later": 0}, page_token="2"),
        api.make_threads_response("b", {"b1": 0}),
        api.make_threads_response("unknown", {"u1": 0}),
    )
    comments = responses.comments_of_top_videos(
        api_responses, responses.resolve_channel_uploads(api_responses), 2, 2
    )
    assert collect_sorted_tuples(comments, "item_no", "comment_id") == [
        (1, "a1"),
        (2, "a2"),
    ]


def test_large_playlist_triggers_aqe_skew_join(spark, as_if_large):
    playlist_pages = [
        api.make_playlist_response(
            "long", [f"{n}-{item}" for item in range(50)], page_token=str(n)
        )
        for n in range(200)
    ]
    api_responses = api.stored(spark, api.channel("c", "long"), *playlist_pages)
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, settings):
        uploads = responses.listed_uploads(api_responses)
        assert len(uploads.collect()) == 10_000
        assert "skew=true" in get_physical_plan(uploads)


@pytest.mark.parametrize(
    "stretches_per_row", [100, 2], ids=["in one row", "shortened first"]
)
def test_pagination_stops_at_last_page_missing_page_or_cycle(spark, stretches_per_row):
    token_chains = {
        "whole": {
            None: "1",
            **{str(n): str(n + 1) for n in range(1, 6)},
            "6": "",
            "stray": "1",
        },
        "gap": {None: "1", "1": "2", "3": None},
        "headless": {"1": None},
        "circle": {None: "1", "1": "2", "2": "3", "3": "2"},
        "selfish": {None: "first", "first": "first"},
        "single": {None: None},
    }
    pages = [
        api.make_playlist_response(
            playlist_id,
            [] if token == "1" else ["v", "w"],
            next_token,
            page_token=token,
        )
        for playlist_id, chain in token_chains.items()
        for token, next_token in chain.items()
    ]
    api_responses = api.stored(
        spark, *pages, api.make_playlist_response("failed", [], body=None)
    )
    assert collect_sorted_tuples(
        follow_playlist_pages(api_responses, stretches_per_row).drop("run_id")
    ) == [
        ("circle", "loop", 4, 6, 0),
        ("failed", "missing", 0, 0, 0),
        ("gap", "missing", 2, 2, 1),
        ("headless", "missing", 0, 0, 1),
        ("selfish", "loop", 2, 4, 0),
        ("single", "complete", 1, 2, 0),
        ("whole", "complete", 7, 12, 1),
    ]


def test_chain_contraction_matches_reference_sql_on_randomly_linked_pages(spark):
    rng = random.Random(0)
    tokens = [None, *map(str, range(60))]
    pages = [
        api.make_playlist_response(
            f"p{n}", ["v"] * rng.randrange(3), next_token, page_token=token
        )
        for n in range(40)
        for token, next_token in zip(
            tokens, rng.choices([*tokens, "lost"], k=len(tokens))
        )
    ]
    api_responses = api.stored(spark, *pages)
    with duckdb.connect() as connection:
        connection.register("api_responses", api_responses.toArrow())
        expected = connection.sql(PLAYLIST_ENDINGS).to_arrow_table()
    assert set(expected["ending"].to_pylist()) == {"complete", "loop", "missing"}
    assert_same_rows(
        follow_playlist_pages(api_responses, stretches_per_row=15), expected
    )
