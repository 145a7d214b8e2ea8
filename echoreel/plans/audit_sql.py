"""DuckDB reference SQL for the audit queries."""

from echoreel.plans.curation_sql import (
    CURATED_CHANNELS,
    CURATED_COMMENTS,
    CURATED_VIDEOS,
    CURRENT_COMMENTS,
    CURRENT_VIDEOS,
    STRICT_SECONDS,
)
from echoreel.plans.engagement_sql import VIDEOS_WITH_COMMENTS

TABLE_SHAPES = " UNION ALL ".join(
    f"""SELECT run_id, '{name}' AS dataset, count(*) AS row_count, {column_count} AS column_count,
               count(*) - count(id) AS null_keys, count(DISTINCT id) AS distinct_keys,
               count(DISTINCT id) FILTER (copies > 1) AS repeated_keys
        FROM (SELECT run_id, {name}_id AS id,
                     count(*) OVER (PARTITION BY run_id, {name}_id) AS copies
              FROM raw_{name}s)
        GROUP BY run_id"""
    for name, column_count in [("channel", 6), ("video", 9), ("comment", 6)]
)

NULL_PROFILE = f"""
    WITH joined AS ({VIDEOS_WITH_COMMENTS}),
    counts AS (
        UNPIVOT (SELECT count(COLUMNS(*)) FROM joined) ON COLUMNS(*)
        INTO NAME column_name VALUE filled)
    SELECT column_name, n - filled AS null_count, (n - filled) / nullif(n, 0) AS null_share,
           (row_number() OVER (ORDER BY filled, column_name))::INT AS null_rank
    FROM counts, (SELECT count(*) AS n FROM joined)"""

COMMENT_PREVIEW = f"""
    SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY comment_id))::INT AS row_no,
           * EXCLUDE (run_id)
    FROM ({CURATED_COMMENTS}) QUALIFY row_no <= 5"""

VIDEO_COUNT_DIFFERENCES = f"""
    SELECT *, collected - declared AS difference,
           CASE sign(collected - declared) WHEN 0 THEN 'match' WHEN 1 THEN 'surplus'
                WHEN -1 THEN 'shortfall' ELSE 'unknown' END AS status
    FROM (SELECT run_id, channel_id, video_count AS declared, count(video_id) AS collected
          FROM ({CURATED_CHANNELS}) LEFT JOIN ({CURATED_VIDEOS}) USING (run_id, channel_id)
          GROUP BY ALL)"""

COMMENT_COVERAGE = f"""
    SELECT *, collected - declared AS difference,
           CASE WHEN declared > 0 THEN collected / declared END AS coverage
    FROM (SELECT video_id, comment_count AS declared, count(comment_id) AS collected
          FROM ({CURRENT_VIDEOS}) LEFT JOIN ({CURRENT_COMMENTS}) USING (video_id) GROUP BY ALL)"""

ORPHAN_COMMENTS = f"""
    SELECT run_id, comment_id, video_id,
           CASE WHEN video_id IS NULL THEN 'no_video_id'
                WHEN EXISTS (FROM raw_videos r
                             WHERE r.video_id = c.video_id AND r.run_id = c.run_id)
                    THEN 'video_rejected'
                WHEN EXISTS (FROM raw_videos r WHERE r.video_id = c.video_id) THEN 'other_run'
                ELSE 'unknown_video' END AS reason
    FROM ({CURATED_COMMENTS}) c ANTI JOIN ({CURATED_VIDEOS}) USING (run_id, video_id)"""

DURATION_PROBLEMS = f"""
    SELECT *, CASE WHEN coalesce(duration, '') = '' THEN 'missing'
                   WHEN strict_seconds IS NULL THEN 'malformed' ELSE 'days_ignored' END AS problem
    FROM (SELECT video_id, duration, total_seconds, {STRICT_SECONDS} AS strict_seconds
          FROM ({CURRENT_VIDEOS}))
    WHERE strict_seconds IS DISTINCT FROM total_seconds"""

VIDEO_CHANGES = f"""
    WITH videos AS ({CURATED_VIDEOS}),
    steps AS (
        SELECT run_id AS later, lag(run_id) OVER (ORDER BY run_id) AS earlier
        FROM (SELECT DISTINCT run_id FROM raw_videos) QUALIFY earlier IS NOT NULL)
    SELECT later AS run_id, video_id, earlier AS previous_run_id,
           CASE WHEN a.run_id IS NULL THEN 'added' WHEN b.run_id IS NULL THEN 'removed'
                WHEN (a.title, a.view_count, a.like_count, a.comment_count) IS DISTINCT FROM
                     (b.title, b.view_count, b.like_count, b.comment_count) THEN 'changed'
                ELSE 'same' END AS change,
           b.view_count - a.view_count AS views_gained, b.like_count - a.like_count AS likes_gained,
           b.comment_count - a.comment_count AS comments_gained
    FROM (SELECT * FROM steps JOIN videos ON run_id = earlier) a
    FULL JOIN (SELECT * FROM steps JOIN videos ON run_id = later) b
        USING (later, earlier, video_id)"""
