"""Streaming jobs that aggregate raw records and upsert the results into tables.

Every weekly run redelivers old records, and a comment may arrive years after it was written.
These jobs therefore use no watermark and never drop late records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoreel.datasets import COMMENT, VIDEO
from echoreel.functions.times import cast_timestamp, utc_day
from echoreel.operators.curation import (
    filter_complete_records,
    latest_record_agg,
    precedence_columns,
    with_total_seconds,
)
from echoreel.streaming.queries import start_upsert_query

CURRENT_VIDEO_KEYS = ("video_id",)
DAILY_COMMENT_KEYS = ("video_id", "comment_day")
QUALITY_ALARM_KEYS = ("run_id",)

# A run triggers the alarm when more than one row in this many has a null or unparseable timestamp.
_ROWS_PER_ALLOWED_INVALID_TIMESTAMP = 10


def stream_current_videos(
    raw_videos: DataFrame, table_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each video's highest-precedence record along with its ``first_run_id``."""
    records = filter_complete_records(raw_videos, VIDEO)
    latest_records = records.groupBy(*CURRENT_VIDEO_KEYS).agg(
        latest_record_agg(records, CURRENT_VIDEO_KEYS, precedence_columns(VIDEO)).alias(
            "winner"
        ),
        F.min("run_id").alias("first_run_id"),
    )
    videos = with_total_seconds(latest_records.select("*", "winner.*"))
    updates = videos.select(*VIDEO.curated_schema.names, "run_id", "first_run_id")
    return start_upsert_query(
        updates, table_path, CURRENT_VIDEO_KEYS, checkpoint, interval
    )


def stream_daily_comments(
    raw_comments: DataFrame,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the distinct comment count and first and last timestamps per video and UTC day."""
    records = filter_complete_records(raw_comments, COMMENT).filter(
        F.col("video_id").isNotNull()
    )
    records = records.withColumn("comment_day", utc_day(F.col("published_at")))
    updates = (
        _with_first_occurrences(records, DAILY_COMMENT_KEYS)
        .groupBy(*DAILY_COMMENT_KEYS)
        .agg(
            F.count("first_sighting").alias("comments"),
            F.min("published_at").alias("first_at"),
            F.max("published_at").alias("last_at"),
        )
    )
    return start_upsert_query(
        updates, table_path, DAILY_COMMENT_KEYS, checkpoint, interval
    )


def stream_quality_alarms(
    raw_comments: DataFrame,
    table_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each run's null id, duplicate id and invalid timestamp counts, and ``alarm`` flag."""
    records = raw_comments.select(
        "run_id",
        "comment_id",
        cast_timestamp(F.col("published_at")).isNull().alias("bad_time"),
    )
    row_count = F.count("bad_time")
    id_count = F.count("comment_id")
    metrics = (
        _with_first_occurrences(records, QUALITY_ALARM_KEYS)
        .groupBy(*QUALITY_ALARM_KEYS)
        .agg(
            row_count.alias("rows_seen"),
            (row_count - id_count).alias("null_ids"),
            (id_count - F.count("first_sighting")).alias("repeated_ids"),
            F.count_if("bad_time").alias("bad_times"),
        )
    )
    failures = (
        F.col("null_ids") > 0,
        F.col("repeated_ids") > 0,
        F.col("bad_times") * _ROWS_PER_ALLOWED_INVALID_TIMESTAMP > F.col("rows_seen"),
    )
    failed_rules = sum(failure.cast("int") for failure in failures)
    updates = metrics.withColumns(
        {"failed_rules": failed_rules, "alarm": failed_rules > 0}
    )
    return start_upsert_query(
        updates, table_path, QUALITY_ALARM_KEYS, checkpoint, interval
    )


def _with_first_occurrences(records: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Append one ``first_sighting`` marker row per distinct comment id in each group.

    Structured Streaming does not support distinct aggregations. Counting the markers gives an exact
    distinct count with one small state entry per id rather than a growing set per group, so large
    groups do not skew the state.
    """
    ids = records.filter(F.col("comment_id").isNotNull()).select(*keys, "comment_id")
    markers = ids.dropDuplicates().select(*keys, F.lit(True).alias("first_sighting"))
    return records.unionByName(markers, allowMissingColumns=True)
