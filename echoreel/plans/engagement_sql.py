"""DuckDB reference SQL for the engagement queries."""

from echoreel.plans.curation_sql import (
    CURATED_CHANNELS,
    CURATED_COMMENTS,
    CURATED_VIDEOS,
    CURRENT_COMMENTS,
    CURRENT_VIDEOS,
    STRICT_SECONDS,
)
from echoreel.plans.text_sql import stripped

_BASE_CTES = f"""
    v AS ({CURRENT_VIDEOS}),
    c AS ({CURRENT_COMMENTS}),
    texts AS (
        SELECT video_id, count(*) AS texts FROM c WHERE text_display IS NOT NULL GROUP BY video_id),
    metrics(metric, place) AS (
        VALUES ('view_count', 1), ('like_count', 2), ('comment_count', 3), ('total_seconds', 4)),
    measures AS (
        SELECT video_id, metric, place,
               [view_count, like_count, comment_count, total_seconds][place] AS x,
               CASE WHEN x > 0 THEN ln(1 + x::DOUBLE) END AS log_x
        FROM v, metrics)"""

VIDEOS_WITH_COMMENTS = f"""
    WITH {_BASE_CTES}
    SELECT video_id, comment_id, channel_id, title, v.published_at AS published_at_x, view_count,
           v.like_count AS like_count_x, comment_count, duration, tags, total_seconds,
           author_display_name, c.published_at AS published_at_y, text_display,
           c.like_count AS like_count_y
    FROM v LEFT JOIN c USING (video_id)"""

VIDEOS_WITHOUT_COMMENTS = f"""
    WITH {_BASE_CTES}
    SELECT video_id, channel_id, title, view_count, comment_count,
           coalesce(comment_count > 0, false) AS claims_comments
    FROM v ANTI JOIN c USING (video_id)"""

TOP_VIDEOS = f"""
    WITH {_BASE_CTES}
    SELECT video_id,
           (row_number() OVER (ORDER BY view_count DESC NULLS LAST, video_id))::INT AS view_rank,
           title, view_count, total_seconds,
           (SELECT count(*) FROM c WHERE c.video_id = v.video_id) AS collected_comments
    FROM v QUALIFY view_rank <= 100"""

TOP_VIDEOS_PER_CHANNEL = f"""
    SELECT run_id, video_id, channel_id,
           (row_number() OVER (PARTITION BY run_id, channel_id
                               ORDER BY view_count DESC NULLS LAST, video_id))::INT AS view_rank,
           title, view_count
    FROM ({CURATED_VIDEOS}) WHERE channel_id IS NOT NULL QUALIFY view_rank <= 100"""

HIT_VIDEO_COMMENTS = f"""
    WITH {_BASE_CTES}
    SELECT comment_id, video_id, title, view_count, v.like_count AS video_likes, text_display,
           c.like_count AS comment_likes
    FROM c JOIN v USING (video_id) WHERE text_display IS NOT NULL AND v.like_count >= 400000"""

TITLE_SUMMARIES = f"""
    WITH {_BASE_CTES}
    SELECT title, count(*) AS videos, any_value(view_count ORDER BY video_id) AS view_count,
           any_value(comment_count ORDER BY video_id) AS comment_count,
           any_value(like_count ORDER BY video_id) AS like_count,
           any_value(total_seconds ORDER BY video_id) AS total_seconds
    FROM v JOIN texts USING (video_id) WHERE title IS NOT NULL GROUP BY title"""

TOP_TITLES = f"""
    SELECT title,
           (row_number() OVER (ORDER BY comment_count DESC NULLS LAST, title))::INT AS title_rank,
           * EXCLUDE (title)
    FROM ({TITLE_SUMMARIES}) QUALIFY title_rank <= 10"""

LENGTH_CLASSES = f"""
    SELECT channel_id,
           CASE WHEN coalesce(seconds, 0) = 0 THEN 'unknown' WHEN seconds < 60 THEN 'short'
                WHEN seconds < 3600 THEN 'regular' ELSE 'long' END AS length_class,
           count(*) AS videos, coalesce(sum(view_count), 0)::BIGINT AS views,
           coalesce(sum(like_count), 0)::BIGINT AS likes
    FROM (SELECT *, {STRICT_SECONDS} AS seconds FROM ({CURRENT_VIDEOS}))
    WHERE channel_id IS NOT NULL GROUP BY ALL"""

COMMENT_DISTRIBUTION = f"""
    SELECT video_id, count(*) AS comments, count(DISTINCT author_display_name) AS authors,
           count(text_display) AS texts, avg(length(text_display)) AS mean_length,
           median(length(text_display)) AS median_length,
           max(length(text_display))::INT AS max_length
    FROM ({CURRENT_COMMENTS}) WHERE video_id IS NOT NULL GROUP BY video_id"""

MONTHLY_ACTIVITY = f"""
    WITH {_BASE_CTES}
    SELECT *,
           (sum(comments) OVER (PARTITION BY channel_id ORDER BY month_start))::BIGINT
               AS comments_to_date
    FROM (
        SELECT channel_id,
               date_trunc('month', make_timestamp(epoch_us(c.published_at)))::DATE AS month_start,
               count(*) AS comments, count(DISTINCT video_id) AS videos,
               count(DISTINCT author_display_name) AS authors,
               coalesce(sum(c.like_count), 0)::BIGINT AS likes
        FROM c JOIN v USING (video_id) WHERE channel_id IS NOT NULL GROUP BY ALL)"""

METRIC_SUMMARIES = f"""
    WITH {_BASE_CTES}
    SELECT metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3, max(x) AS maximum
    FROM metrics LEFT JOIN measures USING (metric) GROUP BY metric"""

METRIC_HISTOGRAMS = f"""
    WITH {_BASE_CTES},
    present AS (SELECT * FROM measures JOIN texts USING (video_id) WHERE x IS NOT NULL),
    bounds AS (SELECT metric, min(x)::HUGEINT AS lo, max(x) AS hi FROM present GROUP BY metric),
    bins AS (SELECT *, unnest(range(if(lo = hi, 1, 30))) AS bin FROM bounds),
    placed AS (
        SELECT metric, texts, if(lo = hi, 0, least(30 * (x - lo) // nullif(hi - lo, 0), 29)) AS bin
        FROM present JOIN bounds USING (metric))
    SELECT metric, bin::INT AS bin, lo + bin * (hi - lo) / 30 AS bin_start,
           lo + (bin + 1) * (hi - lo) / 30 AS bin_end, count(texts) AS videos,
           coalesce(sum(texts), 0)::BIGINT AS comments
    FROM bins LEFT JOIN placed USING (metric, bin) GROUP BY metric, bin, lo, hi"""

METRIC_PAIR_CELLS = f"""
    WITH {_BASE_CTES},
    bounded AS (
        SELECT *, (min(x) OVER m)::HUGEINT AS lo, max(x) OVER m AS hi,
               min(log_x) OVER m AS log_lo, max(log_x) OVER m AS log_hi
        FROM measures JOIN texts USING (video_id) WINDOW m AS (PARTITION BY metric)),
    placed AS (
        SELECT *, 'raw' AS scale, coalesce(30 * (x - lo) // nullif(hi - lo, 0), 0) AS bin
        FROM bounded WHERE x IS NOT NULL
        UNION ALL
        SELECT *, 'log', coalesce(floor(30 * (log_x - log_lo) / nullif(log_hi - log_lo, 0)), 0)
        FROM bounded WHERE log_x IS NOT NULL)
    SELECT scale, a.metric AS metric_x, b.metric AS metric_y, least(a.bin, 29)::INT AS bin_x,
           least(b.bin, 29)::INT AS bin_y, count(*) AS videos, sum(a.texts)::BIGINT AS comments
    FROM placed a JOIN placed b USING (video_id, scale) WHERE a.place < b.place GROUP BY ALL"""

LOG_METRIC_CORRELATIONS = f"""
    WITH {_BASE_CTES},
    observations AS (
        SELECT 'video' AS grain, video_id FROM v
        UNION ALL SELECT 'comment', video_id FROM c WHERE text_display IS NOT NULL),
    found AS (
        SELECT grain, a.metric AS metric_x, b.metric AS metric_y, count(*) AS n,
               CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x)
                    THEN corr(a.log_x, b.log_x) END AS correlation
        FROM observations JOIN measures a USING (video_id) JOIN measures b USING (video_id)
        WHERE a.x > 0 AND b.x > 0 GROUP BY grain, a.metric, b.metric)
    SELECT grain, metric_x, metric_y, coalesce(n, 0) AS n, correlation
    FROM (SELECT unnest(['video', 'comment']) AS grain, a.metric AS metric_x, b.metric AS metric_y
          FROM metrics a, metrics b)
    LEFT JOIN found USING (grain, metric_x, metric_y)"""

RUN_HEADLINES = f"""
    WITH joined AS (
        SELECT v.*, comment_id, text_display IS NOT NULL AS saved,
               saved AND view_count > 0 AND v.like_count > 0 AS measured,
               CASE WHEN measured THEN ln(1 + view_count::DOUBLE) END AS x,
               CASE WHEN measured THEN ln(1 + v.like_count::DOUBLE) END AS y
        FROM ({CURATED_VIDEOS}) v LEFT JOIN ({CURATED_COMMENTS}) c USING (run_id, video_id))
    SELECT run_id, count(DISTINCT video_id) AS videos,
           count(*) FILTER (comment_id IS NULL) AS videos_without_comments,
           count(*) AS joined_rows, count(*) FILTER (saved) AS saved_rows,
           count(DISTINCT video_id) FILTER (saved AND like_count >= 400000) AS hit_videos,
           any_value(title ORDER BY comment_count DESC, title)
               FILTER (saved AND comment_count IS NOT NULL) AS top_title,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END
               AS views_likes_correlation
    FROM joined GROUP BY run_id"""

TAG_ENGAGEMENT = f"""
    WITH v AS ({CURRENT_VIDEOS}),
    tagged AS (
        SELECT DISTINCT video_id, {stripped("piece")} AS tag
        FROM (SELECT video_id, unnest(string_split(tags, ',')) AS piece FROM v)),
    typical AS (SELECT channel_id, median(view_count) AS channel_median_views FROM v GROUP BY ALL)
    SELECT channel_id, tag, count(*) AS videos, coalesce(sum(view_count), 0)::BIGINT AS views,
           coalesce(sum(like_count), 0)::BIGINT AS likes,
           coalesce(sum(comment_count), 0)::BIGINT AS comments,
           median(view_count) AS median_views, channel_median_views,
           if(channel_median_views > 0, median_views / channel_median_views, NULL) AS view_lift
    FROM v JOIN tagged USING (video_id) JOIN typical USING (channel_id)
    WHERE tag <> ''
    GROUP BY channel_id, tag, channel_median_views"""

VIDEO_VERSIONS = f"""
    WITH v AS ({CURATED_VIDEOS}), ch AS ({CURATED_CHANNELS}), c AS ({CURATED_COMMENTS}),
    starts AS (
        SELECT video_id, run_id AS valid_from,
               to_json([title, tags, total_seconds::VARCHAR, channel_id])::VARCHAR AS description
        FROM v
        QUALIFY description IS DISTINCT FROM
            lag(description) OVER (PARTITION BY video_id ORDER BY run_id)),
    spans AS (
        SELECT video_id, (row_number() OVER later)::INT AS version_no, valid_from,
               lead(valid_from) OVER later AS valid_to
        FROM starts WINDOW later AS (PARTITION BY video_id ORDER BY valid_from)),
    ends AS (
        FROM spans JOIN v USING (video_id)
        WHERE run_id < valid_to OR valid_to IS NULL
        QUALIFY row_number() OVER (PARTITION BY video_id, version_no ORDER BY run_id DESC) = 1)
    SELECT video_id, version_no, valid_from, valid_to, title, tags, total_seconds, channel_id,
           (SELECT arg_max_null(channel_name, ch.run_id) FROM ch
            WHERE ch.channel_id = ends.channel_id AND ch.run_id <= ends.run_id) AS channel_name,
           view_count, like_count,
           (SELECT count(DISTINCT comment_id) FROM c
            WHERE c.video_id = ends.video_id AND c.run_id >= valid_from
                  AND (c.run_id < valid_to OR valid_to IS NULL)) AS comments
    FROM ends"""
