"""DuckDB reference SQL for the curation queries."""

_PUBLISHED_AT = """
    CASE WHEN regexp_matches(published_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(published_at AS TIMESTAMPTZ) END"""

# A curated video's duration in seconds, including days; NULL unless the duration is well formed.
STRICT_SECONDS = """
    CASE WHEN regexp_full_match(regexp_replace(duration, '[0-9]{1,9}', '9', 'g'),
                                'P(9D)?(T(9H)?(9M)?(9S)?)?')
              AND right(duration, 1) NOT IN ('P', 'T')
         THEN total_seconds + 86400 * ('0' || regexp_extract(duration, '([0-9]+)D', 1))::BIGINT
    END"""

_TIE_BREAKERS = {
    "channel": "total_views subscriber_count video_count channel_name",
    "video": "view_count like_count comment_count title duration tags channel_id",
    "comment": "like_count text_display video_id author_display_name",
}


def _duration_part(letter: str) -> str:
    digits = f"regexp_extract(duration, '([0-9]+){letter}', 1)"
    return (
        f"CASE WHEN length({digits}) BETWEEN 1 AND 15 THEN {digits}::BIGINT ELSE 0 END"
    )


def typed(dataset: str, source: str) -> str:
    """Build SQL that converts the raw columns of ``source`` to their curated types."""
    hours, minutes, seconds = map(_duration_part, "HMS")
    duration_column = f", 3600 * {hours} + 60 * {minutes} + {seconds} AS total_seconds"
    extra_columns = duration_column if dataset == "video" else ""
    return f"SELECT * REPLACE ({_PUBLISHED_AT} AS published_at){extra_columns} FROM {source}"


def curated(dataset: str, source: str, per: str = "run_id") -> str:
    """Build SQL that casts, filters and deduplicates ``source`` within each ``per`` partition."""
    order = ", ".join(
        f"{name} DESC NULLS LAST" for name in _TIE_BREAKERS[dataset].split()
    )
    return f"""
        SELECT {per}, * EXCLUDE ({per}) FROM ({typed(dataset, source)})
        WHERE {dataset}_id IS NOT NULL AND (published_at IS NOT NULL OR '{dataset}' = 'channel')
        QUALIFY row_number() OVER (
            PARTITION BY {per}, {dataset}_id ORDER BY published_at DESC NULLS LAST, {order}) = 1"""


def current(dataset: str, source: str) -> str:
    """Build SQL that selects the latest curated record per ID across all runs of ``source``."""
    return f"""
        SELECT * EXCLUDE (run_id), run_id FROM ({curated(dataset, source)})
        QUALIFY row_number() OVER (
            PARTITION BY {dataset}_id ORDER BY published_at DESC, run_id DESC) = 1"""


def rule_results(dataset: str, source_sql: str, runs_table: str) -> str:
    """Build SQL that checks default quality rules on ``source_sql`` per run in ``runs_table``."""
    key = f"{dataset}_id"
    completeness_sql = "count({}) / nullif(count(present), 0)".format
    rules = [
        ("is_complete", key, completeness_sql(key), 1),
        ("is_unique", key, f"count(DISTINCT {key}) / nullif(count({key}), 0)", 1),
        ("completeness", "published_at", completeness_sql("published_at"), 0.9),
    ]
    if dataset == "video":
        rules.append(
            ("completeness", "total_seconds", completeness_sql("total_seconds"), 0.9)
        )
    return " UNION ALL ".join(
        f"""SELECT run_id, '{dataset}' AS dataset, '{rule}' AS rule, '{column}' AS column_name,
                   {metric} AS metric, {threshold}::DOUBLE AS threshold,
                   coalesce({metric} >= {threshold}::DOUBLE, false) AS passed
            FROM (SELECT DISTINCT run_id FROM {runs_table})
            LEFT JOIN (SELECT *, 1 AS present FROM ({source_sql})) USING (run_id)
            GROUP BY run_id"""
        for rule, column, metric, threshold in rules
    )


CURATED_CHANNELS = curated("channel", "raw_channels")
CURATED_VIDEOS = curated("video", "raw_videos")
CURATED_COMMENTS = curated("comment", "raw_comments")
CURRENT_VIDEOS = current("video", "raw_videos")
CURRENT_COMMENTS = current("comment", "raw_comments")

RAW_RULE_RESULTS = " UNION ALL ".join(
    rule_results(name, typed(name, f"raw_{name}s"), f"raw_{name}s")
    for name in _TIE_BREAKERS
)

CURATED_RULE_RESULTS = " UNION ALL ".join(
    rule_results(name, curated(name, f"raw_{name}s"), f"raw_{name}s")
    for name in _TIE_BREAKERS
)

QUALITY_VERDICTS = f"""
    SELECT *, bool_and(passed) OVER (PARTITION BY run_id, stage) AS run_passed
    FROM (
        SELECT run_id, dataset, stage, count(*)::INT AS rules,
               (count(*) FILTER (NOT r.passed))::INT AS failed_rules,
               coalesce(list_sort(list(rule || ':' || column_name) FILTER (NOT r.passed)), [])
                   AS failures,
               bool_and(r.passed) AS passed
        FROM (SELECT *, 'raw' AS stage FROM ({RAW_RULE_RESULTS})
              UNION ALL SELECT *, 'curated' FROM ({CURATED_RULE_RESULTS})) r
        GROUP BY run_id, dataset, stage)"""


def _row_counts(dataset: str) -> str:
    raw = f"raw_{dataset}s"
    return f"""
        SELECT run_id, '{dataset}' AS dataset, rows_read, rows_incomplete,
               rows_read - rows_incomplete - coalesce(kept, 0) AS rows_repeated,
               coalesce(kept, 0) AS rows_written
        FROM (SELECT run_id, count(*) AS rows_read,
                     count(*) FILTER ({dataset}_id IS NULL
                         OR published_at IS NULL AND '{dataset}' <> 'channel') AS rows_incomplete
              FROM ({typed(dataset, raw)}) GROUP BY run_id)
        LEFT JOIN (SELECT run_id, count(*) AS kept FROM ({curated(dataset, raw)}) GROUP BY run_id)
            USING (run_id)"""


CURATION_ROW_COUNTS = f"""
    SELECT counts.*, failed_rules
    FROM ({" UNION ALL ".join(map(_row_counts, _TIE_BREAKERS))}) counts
    JOIN ({QUALITY_VERDICTS}) USING (run_id, dataset)
    WHERE stage = 'curated'"""

CHANNEL_TOTALS = f"""
    SELECT run_id, channel_id, channel_name, subscriber_count, count(video_id) AS videos,
           coalesce(sum(view_count), 0)::BIGINT AS views,
           coalesce(sum(like_count), 0)::BIGINT AS likes,
           coalesce(sum(total_seconds), 0)::BIGINT AS seconds
    FROM ({CURATED_CHANNELS}) LEFT JOIN ({CURATED_VIDEOS}) USING (run_id, channel_id)
    GROUP BY ALL"""
