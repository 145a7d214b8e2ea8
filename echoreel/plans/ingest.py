"""Queries over stored API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echoreel.datasets import DATASETS
from echoreel.jobs import ingest, weekly
from echoreel.jobs.curate import curated_store
from echoreel.operators import collection, paging, responses
from echoreel.session import new_scratch_path
from echoreel.sources.catalog import create_scratch_database
from echoreel.sources.tables import load_repartitioned


def flatten_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid channel response into a channel record."""
    return responses.flatten_channels(_load_pages(spark, data_dir, responses.CHANNELS))


def flatten_playlist_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the video IDs from each valid playlist page."""
    return responses.flatten_playlist_items(
        _load_pages(spark, data_dir, responses.PLAYLIST_ITEMS)
    )


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid video responses into video records."""
    return responses.flatten_videos(
        _load_pages(spark, data_dir, responses.VIDEOS)
    ).drop("fetched_at")


def flatten_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid comment responses into top-level comments, in relevance order."""
    return responses.flatten_comments(
        _load_pages(spark, data_dir, responses.COMMENT_THREADS)
    )


def resolve_channel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's channels to their video details."""
    return responses.resolve_channel_uploads(_load_responses(spark, data_dir))


def comments_of_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most relevant comments per video for each channel's 100 most viewed videos."""
    responses_df = _load_responses(spark, data_dir)
    return responses.comments_of_top_videos(
        responses_df, responses.resolve_channel_uploads(responses_df)
    )


def follow_playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pagination completed for each playlist."""
    return paging.follow_playlist_pages(_load_responses(spark, data_dir))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed responses and requests with no valid response, per run and endpoint."""
    return collection.response_health(_load_responses(spark, data_dir))


def uploads_without_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlist videos dropped from each run because their details were never fetched."""
    return collection.uploads_without_details(_load_responses(spark, data_dir))


def ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's raw files to the landing zone and return their control totals."""
    raw_root = new_scratch_path(spark, "ingest")
    landed_runs = ingest.ingest_run(_load_responses(spark, data_dir), raw_root)
    return ingest.summarize_landed(spark, raw_root, [run.run_id for run in landed_runs])


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs, resume the pipeline at curation, and return videos with comment totals."""
    responses_df = _load_responses(spark, data_dir)
    root = new_scratch_path(spark, "weekly")
    weekly.weekly_refresh(responses_df, root, stages=[weekly.INGEST])
    weekly.weekly_refresh(responses_df, root, create_scratch_database(spark, "weekly"))
    tables = (
        curated_store(spark, f"{root}/curated", d).read(d.curated_schema)
        for d in DATASETS
    )
    return weekly.collected_videos(*tables)


def _load_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "api_responses", "response_id")


def _load_pages(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return responses.usable_pages(_load_responses(spark, data_dir), endpoint)
