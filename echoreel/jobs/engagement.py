"""Build the engagement report: an analysis table and summary metrics for each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import COMMENT, VIDEO
from echoreel.functions.numbers import log_metric, or_zero, pearson
from echoreel.jobs.curate import curated_store
from echoreel.operators.engagement import HIT_MIN_LIKES, join_video_comments
from echoreel.session import checkpoint_dataframe
from echoreel.sources.runs import RunStore
from echoreel.sources.tables import validate_row_counts

_VIDEO_RUN_KEY = ("video_id", "run_id")


def engagement_report(
    spark: SparkSession,
    curated_root: str,
    analysis_path: str,
    hit_min_likes: int = HIT_MIN_LIKES,
) -> DataFrame:
    """Join curated videos and comments per run, save rows with comment text, and summarize them.

    For each run, the report includes comment coverage, the number of hit videos with comments, the
    most commented title, and the log-scale Pearson correlation between views and likes.
    """
    video_store = curated_store(spark, curated_root, VIDEO)
    videos = video_store.read(VIDEO.curated_schema)
    comments = curated_store(spark, curated_root, COMMENT).read(COMMENT.curated_schema)
    validate_row_counts(comments)

    counts = checkpoint_dataframe(comments.groupBy(*_VIDEO_RUN_KEY).count())
    joined = join_video_comments(videos, comments, _VIDEO_RUN_KEY, counts)
    analysis_store = RunStore(spark, analysis_path)
    # Without rebalancing, every task would write a file for every run.
    rebalanced = joined.dropna(subset="text_display").hint("rebalance", "run_id")
    analysis_store.replace(rebalanced, video_store.run_ids())

    num_comments = or_zero("count")
    coverage = (
        videos.join(counts, list(_VIDEO_RUN_KEY), "left")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("videos"),
            F.count_if(num_comments == 0).alias("videos_without_comments"),
            F.sum(F.greatest(num_comments, F.lit(1))).alias("joined_rows"),
        )
    )
    summary = _summarize_runs(analysis_store.read(joined.schema), hit_min_likes)
    return coverage.join(summary, "run_id", "left").fillna(
        0, ["saved_rows", "hit_videos"]
    )


def _summarize_runs(analysis: DataFrame, hit_min_likes: int) -> DataFrame:
    likes = F.col("like_count_x")
    comment_count = F.col("comment_count")
    title_sort_key = F.when(
        comment_count.isNotNull() & F.col("title").isNotNull(),
        F.struct(F.bitwise_not(comment_count).alias("most_first"), "title"),
    )
    correlation = pearson(log_metric(F.col("view_count")), log_metric(likes))
    return analysis.groupBy("run_id").agg(
        F.count("*").alias("saved_rows"),
        F.count_distinct(F.when(likes >= hit_min_likes, F.col("video_id"))).alias(
            "hit_videos"
        ),
        F.min(title_sort_key)["title"].alias("top_title"),
        correlation.alias("views_likes_correlation"),
    )
