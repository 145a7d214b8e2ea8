"""Queries that curate the raw tables, run data quality checks and write the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import CHANNEL, COMMENT, DATASETS, VIDEO, Dataset
from echoreel.jobs import curate
from echoreel.jobs.current import merge_runs
from echoreel.jobs.ingest import land_raw, raw_store
from echoreel.jobs.reports import QUALITY
from echoreel.operators.curation import convert_types, get_current_records
from echoreel.operators.frames import union_by_name
from echoreel.operators.quality import evaluate_rules, summarize_rule_results
from echoreel.plans.inputs import curated
from echoreel.session import run_in_parallel, new_scratch_path
from echoreel.sources.catalog import register_external_table, create_scratch_database
from echoreel.sources.runs import list_runs
from echoreel.sources.tables import load_raw

_CHANNEL_TOTALS = """
    SELECT run_id, channel_id, channel_name, subscriber_count,
           coalesce(videos, 0) AS videos, coalesce(views, 0) AS views,
           coalesce(likes, 0) AS likes, coalesce(seconds, 0) AS seconds
    FROM IDENTIFIER(:channels)
    LEFT JOIN (
        SELECT run_id, channel_id, count(*) AS videos, sum(view_count) AS views,
               sum(like_count) AS likes, sum(total_seconds) AS seconds
        FROM IDENTIFIER(:videos)
        GROUP BY run_id, channel_id
    ) USING (run_id, channel_id)
"""


def curate_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per run and channel."""
    return curated(spark, data_dir, CHANNEL)


def curate_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per run and video, with its duration in seconds."""
    return curated(spark, data_dir, VIDEO)


def curate_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed record per run and comment."""
    return curated(spark, data_dir, COMMENT)


def current_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current video table from earlier runs, then upsert the latest run."""
    return _merge_dataset_runs(spark, data_dir, VIDEO)


def current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current comment table from earlier runs, then upsert the latest run."""
    return _merge_dataset_runs(spark, data_dir, COMMENT)


def curate_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw tables as JSON Lines, curate each landed run and reconcile row counts."""
    root = new_scratch_path(spark, "curate")
    raw_tables = {
        dataset.name: load_raw(spark, data_dir, dataset) for dataset in DATASETS
    }
    run_ids = list_runs(*raw_tables.values())
    land_raw(raw_tables, f"{root}/raw", run_ids)
    paths = (raw_store(spark, f"{root}/raw", dataset).path for dataset in DATASETS)
    database = create_scratch_database(spark, "curated")
    return curate.curate_run(
        spark, *paths, f"{root}/curated", f"{root}/reports", run_ids, database
    )


def catalog_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register earlier runs as external tables, add the latest run and query channel totals."""
    root = new_scratch_path(spark, "catalog")
    database = create_scratch_database(spark, "catalog")
    run_ids = list_runs(
        load_raw(spark, data_dir, CHANNEL), load_raw(spark, data_dir, VIDEO)
    )

    def publish_table(dataset: Dataset) -> str:
        store = curate.curated_store(spark, root, dataset)
        table = f"{database}.{dataset.name}"
        curated_df = curated(spark, data_dir, dataset)
        for batch_run_ids in (run_ids[:-1], run_ids[-1:]):
            store.replace(curated_df, batch_run_ids)
            register_external_table(store, table, dataset.curated_schema)
        return table

    channel_table, video_table = run_in_parallel(spark, publish_table, (CHANNEL, VIDEO))
    return spark.sql(
        _CHANNEL_TOTALS, args={"channels": channel_table, "videos": video_table}
    )


def quality_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate quality rules on each raw run, before curation drops invalid and duplicate rows."""
    return union_by_name(
        evaluate_rules(convert_types(load_raw(spark, data_dir, dataset)), dataset.name)
        for dataset in DATASETS
    )


def quality_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish quality reports for each run's curated tables and read the results back."""
    root = new_scratch_path(spark, "quality")

    def publish_report(dataset: Dataset) -> None:
        run_ids = list_runs(load_raw(spark, data_dir, dataset))
        QUALITY.publish(
            _evaluate_curated_rules(spark, data_dir, dataset), root, dataset, run_ids
        )

    run_in_parallel(spark, publish_report, DATASETS)
    return QUALITY.read(spark, root)


def quality_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pass/fail summary per run and dataset for the ``raw`` and ``curated`` stages."""
    checks = union_by_name(
        _evaluate_curated_rules(spark, data_dir, d) for d in DATASETS
    )
    stages = {"raw": quality_raw(spark, data_dir), "curated": checks}
    results = union_by_name(
        df.withColumn("stage", F.lit(stage)) for stage, df in stages.items()
    )
    summary = summarize_rule_results(results, per=("run_id", "stage"))
    return summary.select("run_id", "dataset", "stage", *summary.columns[3:])


def _evaluate_curated_rules(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    raw_df = load_raw(spark, data_dir, dataset)
    return evaluate_rules(
        curated(spark, data_dir, dataset), dataset.name, expected=raw_df
    )


def _merge_dataset_runs(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    path = new_scratch_path(spark, f"current_{dataset.name}s")
    raw_df = load_raw(spark, data_dir, dataset)
    is_latest_run = F.col("run_id").isin(list_runs(raw_df)[-1:])
    merge_runs(
        get_current_records(raw_df.filter(~is_latest_run), dataset), path, dataset
    )
    return merge_runs(
        get_current_records(raw_df.filter(is_latest_run), dataset), path, dataset
    )
