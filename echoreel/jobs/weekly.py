"""Weekly refresh job: ingestion followed by curation, resumable after any interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import DATASETS
from echoreel.jobs.curate import curate_run, curated_store
from echoreel.jobs.ingest import ingest_run, raw_store
from echoreel.operators.joins import salted_join
from echoreel.operators.quality import DEFAULT_RULES, RuleSets
from echoreel.sources.folders import Folder
from echoreel.sources.runs import list_runs, run_partition_name

logger = logging.getLogger(__name__)

INGEST = "ingest"
CURATE = "curate"


@dataclass(frozen=True)
class StageFailure:
    """A stage that failed for a run."""

    stage: str
    run_id: str
    error: str


class RefreshFailed(RuntimeError):
    """Raised once all other runs are done, so that the scheduler can alert and retry."""

    def __init__(self, failures: Sequence[StageFailure]):
        lines = (f"{f.stage} failed for run {f.run_id}: {f.error}" for f in failures)
        super().__init__("\n".join(lines))
        self.failures = list(failures)


def weekly_refresh(
    responses: DataFrame,
    root: str,
    database: str | None = None,
    stages: Sequence[str] = (INGEST, CURATE),
    rules: RuleSets = DEFAULT_RULES,
) -> None:
    """Update ``raw``, ``curated`` and ``reports`` under ``root`` from the responses.

    A stage is marked complete under ``<root>/progress`` only after it finishes for a run, and
    rerunning it overwrites its output. Restarts therefore never lose or duplicate rows, and a run
    is only curated once it is fully ingested. Use ``stages`` to schedule the two stages separately.
    """
    spark = responses.sparkSession
    run_ids = list_runs(responses)
    raw_root = f"{root}/raw"
    curated_root = f"{root}/curated"
    for dataset in DATASETS:
        curated_store(spark, curated_root, dataset).create()

    def ingest(runs: Sequence[str]) -> None:
        ingest_run(responses, raw_root, runs)

    def curate(runs: Sequence[str]) -> None:
        paths = (raw_store(spark, raw_root, dataset).path for dataset in DATASETS)
        curate_run(
            spark, *paths, curated_root, f"{root}/reports", runs, database, rules
        )

    progress = _ProgressTracker(spark, f"{root}/progress")
    failures = []
    if INGEST in stages:
        failures += progress.advance(INGEST, ingest, run_ids)
    if CURATE in stages:
        ingested = [run for run in run_ids if progress.finished(INGEST, run)]
        failures += progress.advance(CURATE, curate, ingested)
    if failures:
        raise RefreshFailed(failures)


@dataclass(frozen=True)
class _ProgressTracker:
    spark: SparkSession
    path: str

    def finished(self, stage: str, run_id: str) -> bool:
        return self._folder(run_id).has(f"{stage}.done")

    def advance(
        self,
        stage: str,
        stage_fn: Callable[[Sequence[str]], None],
        run_ids: Sequence[str],
    ) -> list[StageFailure]:
        """Process pending runs in one batch; on error, retry each run to isolate the failures."""
        pending = [run for run in run_ids if not self.finished(stage, run)]
        if not pending:
            return []
        try:
            stage_fn(pending)
        except Exception as error:
            if len(pending) > 1:
                return [
                    failure
                    for run in pending
                    for failure in self.advance(stage, stage_fn, [run])
                ]
            logger.exception("%s failed for run %s", stage, pending[0])
            failure = StageFailure(
                stage, pending[0], f"{type(error).__name__}: {error}"
            )
            self._folder(failure.run_id).write(f"{stage}.last-error", failure.error)
            return [failure]
        for run in pending:
            self._folder(run).write(f"{stage}.done")
            logger.info("%s finished for run %s", stage, run)
        return []

    def _folder(self, run_id: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{run_partition_name(run_id)}")


def collected_videos(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return each run's curated videos with their channel name and collected comment totals."""
    video_keys = ["video_id", "run_id"]
    comment_stats = comments.groupBy(*video_keys).agg(
        F.count("*").alias("collected_comments"),
        F.sum("like_count").alias("comment_likes"),
    )
    channel_names = channels.select("channel_id", "run_id", "channel_name")
    enriched_videos = salted_join(
        videos, channel_names, ["channel_id", "run_id"], ["video_id"], "left"
    )
    metadata_columns = [
        "channel_id",
        "channel_name",
        "title",
        "published_at",
        "view_count",
    ]
    count_columns = ["collected_comments", "comment_likes"]
    return (
        enriched_videos.join(comment_stats, video_keys, "left")
        .select(
            "run_id", "video_id", *metadata_columns, "total_seconds", *count_columns
        )
        .fillna(0, count_columns)
    )
