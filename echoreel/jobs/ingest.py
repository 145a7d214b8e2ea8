"""Ingest stored API responses into raw JSON Lines files partitioned by run."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import DATASETS, Dataset
from echoreel.functions.text import text_array
from echoreel.operators.frames import union_by_name
from echoreel.operators.responses import (
    comments_of_top_videos,
    latest_channels,
    resolve_channel_uploads,
)
from echoreel.session import cached, run_in_parallel
from echoreel.sources.runs import RunStore, list_runs


@dataclass(frozen=True)
class LandedRun:
    """Paths to a run's raw files. The fields match the parameters of ``curate_run``."""

    run_id: str
    channel_path: str
    video_path: str
    comment_path: str


def raw_store(spark: SparkSession, raw_root: str, dataset: Dataset) -> RunStore:
    """Return the raw JSON Lines store at ``<raw_root>/<dataset>/run_id=<id>``."""
    return RunStore(spark, f"{raw_root}/{dataset.name}", "json")


def ingest_run(
    responses: DataFrame, raw_root: str, run_id: str | Sequence[str] | None = None
) -> list[LandedRun]:
    """Ingest channels, their videos, and the comments on their most viewed videos.

    ``run_id`` selects one or more runs; by default all runs in ``responses`` are ingested in one
    pass. Failed and superseded responses are skipped. A rerun overwrites only its own partitions.
    """
    if run_id is None:
        run_ids = list_runs(responses)
    else:
        run_ids = [run_id] if isinstance(run_id, str) else list(run_id)
    responses = responses.filter(F.col("run_id").isin(run_ids))
    videos = resolve_channel_uploads(responses)
    with cached(videos):
        records = {
            "channel": latest_channels(responses),
            "video": videos,
            "comment": comments_of_top_videos(responses, videos),
        }
        return land_raw(records, raw_root, run_ids)


def land_raw(
    records: Mapping[str, DataFrame], raw_root: str, run_ids: Sequence[str]
) -> list[LandedRun]:
    """Write each dataset's records for the given runs; empty runs get an empty partition folder."""
    spark = records["channel"].sparkSession

    def write_dataset(dataset: Dataset) -> RunStore:
        store = raw_store(spark, raw_root, dataset)
        store.replace(records[dataset.name].select(*dataset.run_schema.names), run_ids)
        return store

    stores = run_in_parallel(spark, write_dataset, DATASETS)
    return [
        LandedRun(run, *(store.location(run) for store in stores)) for run in run_ids
    ]


def summarize_landed(
    spark: SparkSession, raw_root: str, run_ids: Sequence[str]
) -> DataFrame:
    """Return control totals and the ``location`` of the landed files, per run and dataset."""

    def summarize_dataset(dataset: Dataset) -> DataFrame:
        store = raw_store(spark, raw_root, dataset)
        locations = F.map_from_arrays(
            text_array(run_ids), text_array(map(store.location, run_ids))
        )
        expected_runs = spark.range(1, numPartitions=1).select(
            F.explode(locations).alias("run_id", "location"),
            F.lit(dataset.name).alias("dataset"),
        )
        records = store.read(dataset.schema, run_ids)
        totals = records.groupBy("run_id").agg(
            F.count("*").alias("row_count"),
            F.count_distinct(dataset.key).alias("distinct_ids"),
            F.sum(dataset.counter).alias("counter_sum"),
            F.sum(F.length(dataset.text)).alias("text_chars"),
        )
        summary = expected_runs.join(totals, "run_id", "left").fillna(0)
        return summary.select("run_id", "dataset", *totals.columns[1:], "location")

    return union_by_name(map(summarize_dataset, DATASETS))
