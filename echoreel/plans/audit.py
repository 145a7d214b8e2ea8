"""Audit queries that profile and reconcile the collected data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echoreel.datasets import CHANNEL, COMMENT, DATASETS, VIDEO
from echoreel.jobs.cardinality import estimate_key_cardinality, record_key_sketches
from echoreel.operators import audit
from echoreel.operators.engagement import join_video_comments
from echoreel.operators.frames import union_by_name
from echoreel.plans.inputs import curated, load_current, load_videos_and_comments
from echoreel.session import new_scratch_path
from echoreel.sources.runs import list_runs
from echoreel.sources.tables import load_raw


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, column counts and exact key cardinality for each raw dataset."""
    return union_by_name(
        audit.table_shape(load_raw(spark, data_dir, d), d) for d in DATASETS
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null rate for each column of the analysis table."""
    videos, comments = load_videos_and_comments(spark, data_dir)
    videos = audit.to_null_mask(videos, keep=["video_id"])
    comments = audit.to_null_mask(comments, keep=["video_id", "comment_id"])
    return audit.null_profile(join_video_comments(videos, comments))


def preview_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of five curated comments per run."""
    return audit.preview_rows(curated(spark, data_dir, COMMENT), COMMENT.key)


def reconcile_video_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's declared video count with the number collected in the same run."""
    channels = curated(spark, data_dir, CHANNEL)
    videos = curated(spark, data_dir, VIDEO)
    counts = audit.reconcile_counts(
        channels, videos, ["run_id", "channel_id"], "video_count"
    )
    return counts.drop("coverage")


def reconcile_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each video's declared comments that has been collected."""
    videos, comments = load_videos_and_comments(spark, data_dir)
    return audit.reconcile_counts(videos, comments, ["video_id"], "comment_count").drop(
        "status"
    )


def orphan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments with no matching curated video in the same run, with a reason for each."""
    comments = curated(spark, data_dir, COMMENT)
    return audit.orphan_comments(comments, load_raw(spark, data_dir, VIDEO))


def duration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos whose duration is missing, malformed or incorrectly parsed."""
    return audit.duration_audit(load_current(spark, data_dir, VIDEO))


def video_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify videos as added, removed, changed or unchanged between consecutive runs."""
    run_ids = list_runs(load_raw(spark, data_dir, VIDEO))
    return audit.video_changes_between_runs(curated(spark, data_dir, VIDEO), run_ids)


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct comments, videos and authors per run and to date from stored sketches."""
    path = new_scratch_path(spark, "key_sketches")
    record_key_sketches(load_raw(spark, data_dir, COMMENT), path)
    return estimate_key_cardinality(spark, path)
