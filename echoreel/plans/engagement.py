"""Queries that analyze video engagement: views, likes and comments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import COMMENT, DATASETS, VIDEO, Dataset
from echoreel.jobs import engagement as report
from echoreel.jobs import likes
from echoreel.jobs.curate import curated_store
from echoreel.jobs.mart import load_video_mart
from echoreel.operators import engagement, statistics, tags
from echoreel.operators.engagement import VIDEO_METRICS
from echoreel.operators.sketches import approx_quartiles
from echoreel.plans.inputs import (
    comment_counts,
    curated,
    load_current,
    load_videos_and_comments,
)
from echoreel.session import run_in_parallel, new_scratch_path
from echoreel.sources.catalog import create_scratch_database
from echoreel.sources.runs import list_runs
from echoreel.sources.tables import load_raw


def join_video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the analysis table by left joining current videos to their comments."""
    counts = comment_counts(spark, data_dir)
    return engagement.join_video_comments(
        *load_videos_and_comments(spark, data_dir), counts=counts
    )


def videos_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos with no collected comments, flagging those with a positive declared count."""
    unmatched_df = engagement.videos_without_comments(
        *load_videos_and_comments(spark, data_dir)
    )
    return unmatched_df.select(
        "video_id",
        "channel_id",
        "title",
        "view_count",
        "comment_count",
        "claims_comments",
    )


def top_videos_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed videos with their duration and collected comment count."""
    return engagement.top_videos_overview(*load_videos_and_comments(spark, data_dir))


def top_videos_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed videos per run and channel."""
    channel_videos = curated(spark, data_dir, VIDEO).filter(
        F.col("channel_id").isNotNull()
    )
    top_videos = engagement.top_videos(channel_videos, per=("run_id", "channel_id"))
    return top_videos.select(
        "run_id", "video_id", "channel_id", "view_rank", "title", "view_count"
    )


def hit_video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments on videos with at least 400,000 likes."""
    counts = comment_counts(spark, data_dir)
    return engagement.hit_video_comments(
        *load_videos_and_comments(spark, data_dir), counts=counts
    )


def summary_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate commented videos by title, since the same video is often re-uploaded."""
    summary = engagement.summary_by_title(_load_commented_videos(spark, data_dir))
    return summary.select(
        "title", "videos", "view_count", "comment_count", "like_count", "total_seconds"
    )


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by declared comment count among commented videos."""
    summary = summary_by_title(spark, data_dir)
    return engagement.top_titles(summary).select(
        "title", "title_rank", *summary.columns[1:]
    )


def video_length_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate videos, views and likes by channel and length class (short, regular or long)."""
    return engagement.length_classes(load_current(spark, data_dir, VIDEO))


def comment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment counts and comment length statistics per video."""
    return engagement.comment_distribution(load_current(spark, data_dir, COMMENT))


def monthly_comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly comment volume and distinct author counts per channel."""
    counts = comment_counts(spark, data_dir)
    return engagement.monthly_comment_activity(
        *load_videos_and_comments(spark, data_dir), counts=counts
    )


def describe_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for views, likes, comments and duration."""
    return statistics.describe_numeric(
        load_current(spark, data_dir, VIDEO), VIDEO_METRICS
    )


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the video metrics per run."""
    return approx_quartiles(
        curated(spark, data_dir, VIDEO), VIDEO_METRICS, per=["run_id"]
    )


def metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric histograms for commented videos, with video and comment counts per bin."""
    return statistics.histogram(
        _load_commented_videos(spark, data_dir), VIDEO_METRICS, _bin_weights()
    )


def metric_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram per metric pair for commented videos, in place of scatter plots."""
    return statistics.pair_density(
        _load_commented_videos(spark, data_dir), VIDEO_METRICS, _bin_weights()
    )


def log_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of log-transformed metrics at video grain and comment grain."""
    videos = engagement.with_comment_counts(*load_videos_and_comments(spark, data_dir))
    weights_by_grain = {"video": F.lit(1), "comment": F.col("collected_texts")}
    log_metrics = statistics.log_transform_metrics(videos, VIDEO_METRICS)
    return statistics.correlation_matrix(log_metrics, VIDEO_METRICS, weights_by_grain)


def fit_like_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on views, comments and duration, then compare actual and predicted likes."""
    videos = load_current(spark, data_dir, VIDEO)
    path = new_scratch_path(spark, "like_model")
    likes.fit_like_model(videos, path)
    return likes.score_likes(videos, path)


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated runs, build the analysis table and return summary metrics per run."""
    root = new_scratch_path(spark, "engagement")

    def write_curated(dataset: Dataset) -> None:
        run_ids = list_runs(load_raw(spark, data_dir, dataset))
        curated_store(spark, root, dataset).replace(
            curated(spark, data_dir, dataset), run_ids
        )

    run_in_parallel(spark, write_curated, (VIDEO, COMMENT))
    return report.engagement_report(spark, root, f"{root}/analysis")


def tag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement per channel and tag, including view lift over the channel median."""
    return tags.tag_engagement(load_current(spark, data_dir, VIDEO))


def build_video_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier runs and then the latest run into the video mart, and return all versions."""
    root = new_scratch_path(spark, "mart")
    database = create_scratch_database(spark, "mart")
    run_ids = list_runs(*(load_raw(spark, data_dir, dataset) for dataset in DATASETS))
    tables = {dataset.name: curated(spark, data_dir, dataset) for dataset in DATASETS}
    load_video_mart(tables, run_ids[:-1], root, database)
    return load_video_mart(tables, run_ids[-1:], root, database)


def _load_commented_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.commented_videos(*load_videos_and_comments(spark, data_dir))


def _bin_weights() -> dict[str, Column]:
    return {"videos": F.lit(1), "comments": F.col("collected_texts")}
