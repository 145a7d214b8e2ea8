"""DuckDB reference SQL for the API response queries."""

from echoreel.plans.curation_sql import curated

_PAGES = """
    SELECT *, nullif(doc ->> '$.nextPageToken', '') AS next_page_token
    FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) AS doc FROM api_responses)
    WHERE json_type(doc, '$.items') = 'ARRAY'"""


def _latest_pages(
    partition_by: str = "run_id, endpoint, request_key, page_token",
) -> str:
    return f"""
        SELECT * FROM ({_PAGES})
        QUALIFY row_number() OVER (
            PARTITION BY {partition_by} ORDER BY fetched_at DESC, response_id DESC) = 1"""


def _unnest_items(endpoint: str) -> str:
    return f"""
        SELECT * EXCLUDE (doc), unnest(json_extract(doc, '$.items[*]')) AS item,
               generate_subscripts(json_extract(doc, '$.items[*]'), 1)::INT AS item_no
        FROM ({_PAGES}) WHERE endpoint = '{endpoint}'"""


def _parse_counter(field_name: str) -> str:
    expr = f"coalesce(item ->> '$.statistics.{field_name}', '0')"
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def _filter_to_latest_pages(records_sql: str) -> str:
    return f"SELECT r.*, fetched_at FROM ({records_sql}) r JOIN ({_latest_pages()}) USING (response_id)"


CHANNEL_RECORDS = f"""
    SELECT response_id, run_id, item ->> '$.id' AS channel_id,
           item ->> '$.snippet.title' AS channel_name,
           item ->> '$.snippet.publishedAt' AS published_at,
           {_parse_counter("subscriberCount")} AS subscriber_count,
           {_parse_counter("viewCount")} AS total_views, {_parse_counter("videoCount")} AS video_count,
           item ->> '$.contentDetails.relatedPlaylists.uploads' AS uploads_playlist_id
    FROM ({_unnest_items("channels")}) WHERE item_no = 1"""

PLAYLIST_ITEMS = f"""
    SELECT response_id, item_no, run_id, request_key AS playlist_id,
           item ->> '$.contentDetails.videoId' AS video_id, next_page_token
    FROM ({_unnest_items("playlistItems")})"""

VIDEO_RECORDS = f"""
    SELECT response_id, item_no, run_id, item ->> '$.id' AS video_id,
           item ->> '$.snippet.title' AS title, item ->> '$.snippet.publishedAt' AS published_at,
           {_parse_counter("viewCount")} AS view_count, {_parse_counter("likeCount")} AS like_count,
           {_parse_counter("commentCount")} AS comment_count,
           item ->> '$.contentDetails.duration' AS duration,
           coalesce(array_to_string(item ->> '$.snippet.tags[*]', ','), '') AS tags
    FROM ({_unnest_items("videos")})"""

COMMENT_RECORDS = f"""
    SELECT response_id, item_no, run_id, request_key AS video_id, item ->> '$.id' AS comment_id,
           top ->> '$.authorDisplayName' AS author_display_name,
           top ->> '$.publishedAt' AS published_at, top ->> '$.textDisplay' AS text_display,
           CASE WHEN json_type(top, '$.likeCount') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(top ->> '$.likeCount' AS BIGINT) END AS like_count
    FROM (SELECT *, json_extract(item, '$.snippet.topLevelComment.snippet') AS top
          FROM ({_unnest_items("commentThreads")}))"""

CHANNEL_UPLOADS = f"""
    SELECT c.run_id, c.channel_id, v.video_id, v.title, v.published_at, v.view_count, v.like_count,
           v.comment_count, v.duration, v.tags
    FROM ({_filter_to_latest_pages(CHANNEL_RECORDS)}) c
    JOIN ({_filter_to_latest_pages(PLAYLIST_ITEMS)}) p
        ON p.run_id = c.run_id AND p.playlist_id = c.uploads_playlist_id
    JOIN ({_filter_to_latest_pages(VIDEO_RECORDS)}) v ON v.run_id = c.run_id AND v.video_id = p.video_id
    WHERE c.channel_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.run_id, c.channel_id, v.video_id
                               ORDER BY v.fetched_at DESC, v.response_id DESC, v.item_no) = 1"""

UPLOADS_WITHOUT_DETAILS = f"""
    SELECT c.run_id, c.channel_id, p.video_id
    FROM ({_filter_to_latest_pages(CHANNEL_RECORDS)}) c
    JOIN ({_filter_to_latest_pages(PLAYLIST_ITEMS)}) p
        ON p.run_id = c.run_id AND p.playlist_id = c.uploads_playlist_id
    WHERE c.channel_id IS NOT NULL AND p.video_id IS NOT NULL
    EXCEPT SELECT run_id, channel_id, video_id FROM ({CHANNEL_UPLOADS})"""

RESPONSE_OUTCOMES = f"""
    SELECT run_id, endpoint, count(*) AS responses, count(*) FILTER (is_page) AS usable,
           count(*) FILTER (is_json AND NOT is_page) AS refused,
           count(*) FILTER (NOT is_json) AS unreadable, count(DISTINCT request) AS requests,
           count(DISTINCT request) FILTER (response_id > request) AS retried,
           requests - count(DISTINCT request) FILTER (is_page) AS unanswered
    FROM (SELECT *, try_cast(body AS JSON) IS NOT NULL AS is_json,
                 response_id IN (SELECT response_id FROM ({_PAGES})) AS is_page,
                 min(response_id) OVER (PARTITION BY run_id, endpoint, request_key, page_token)
                     AS request
          FROM api_responses)
    GROUP BY run_id, endpoint"""

TOP_VIDEO_COMMENTS = f"""
    WITH top_videos AS (
        SELECT run_id, video_id FROM ({CHANNEL_UPLOADS})
        QUALIFY row_number() OVER (
            PARTITION BY run_id, channel_id ORDER BY view_count DESC NULLS LAST, video_id) <= 100)
    SELECT run_id, video_id, item_no, comment_id, author_display_name, published_at, text_display,
           like_count
    FROM ({COMMENT_RECORDS}) SEMI JOIN top_videos USING (run_id, video_id)
    WHERE item_no <= 100
      AND response_id IN (SELECT response_id FROM ({_latest_pages()}) WHERE page_token IS NULL)"""

PLAYLIST_ENDINGS = f"""
    WITH RECURSIVE stored AS MATERIALIZED (
        SELECT run_id, request_key, page_token, next_page_token,
               json_array_length(doc, '$.items') AS items
        FROM ({_latest_pages()}) WHERE endpoint = 'playlistItems'),
    reached AS (
        SELECT * FROM stored WHERE page_token IS NULL
        UNION
        SELECT s.* FROM reached r JOIN stored s ON s.run_id = r.run_id
            AND s.request_key = r.request_key AND s.page_token = r.next_page_token),
    chains AS (
        SELECT r.run_id, r.request_key, count(*) AS reached, sum(r.items) AS items,
               CASE WHEN bool_or(r.next_page_token IS NULL) THEN 'complete'
                    WHEN bool_and(s.page_token IS NOT NULL) THEN 'loop' END AS ending
        FROM reached r LEFT JOIN stored s ON s.run_id = r.run_id
            AND s.request_key = r.request_key AND s.page_token = r.next_page_token
        GROUP BY r.run_id, r.request_key)
    SELECT run_id, request_key AS playlist_id, coalesce(ending, 'missing') AS ending,
           coalesce(reached, 0) AS pages_reached, coalesce(items, 0)::BIGINT AS items_reached,
           coalesce(held, 0) - coalesce(reached, 0) AS pages_unreached
    FROM (SELECT DISTINCT run_id, request_key FROM api_responses WHERE endpoint = 'playlistItems')
    LEFT JOIN chains USING (run_id, request_key)
    LEFT JOIN (SELECT run_id, request_key, count(*) AS held FROM stored GROUP BY ALL)
        USING (run_id, request_key)"""

_LANDED_CHANNELS = f"""
    SELECT * FROM ({CHANNEL_RECORDS})
    WHERE response_id IN (SELECT response_id FROM ({_latest_pages("run_id, endpoint, request_key")}))"""

# Excludes the ``location`` column, which changes on every call.
LANDED_TOTALS = " UNION ALL ".join(
    f"""SELECT run_id, '{dataset}' AS dataset, count(present) AS row_count,
               count(DISTINCT {dataset}_id) AS distinct_ids,
               coalesce(sum({counter_col}), 0)::BIGINT AS counter_sum,
               coalesce(sum(length({text_col})), 0)::BIGINT AS text_chars
        FROM (SELECT DISTINCT run_id FROM api_responses)
        LEFT JOIN (SELECT *, 1 AS present FROM ({records_sql})) USING (run_id)
        GROUP BY run_id"""
    for dataset, records_sql, counter_col, text_col in [
        ("channel", _LANDED_CHANNELS, "total_views", "channel_name"),
        ("video", CHANNEL_UPLOADS, "view_count", "title"),
        ("comment", TOP_VIDEO_COMMENTS, "like_count", "text_display"),
    ]
)

REFRESHED_VIDEOS = f"""
    SELECT v.run_id, v.video_id, v.channel_id, h.channel_name, v.title, v.published_at,
           v.view_count, v.total_seconds, count(c.comment_id) AS collected_comments,
           coalesce(sum(c.like_count), 0)::BIGINT AS comment_likes
    FROM ({curated("video", f"({CHANNEL_UPLOADS})")}) v
    LEFT JOIN ({curated("channel", f"({_LANDED_CHANNELS})")}) h
        ON h.run_id = v.run_id AND h.channel_id = v.channel_id
    LEFT JOIN ({curated("comment", f"({TOP_VIDEO_COMMENTS})")}) c
        ON c.run_id = v.run_id AND c.video_id = v.video_id
    GROUP BY ALL"""
