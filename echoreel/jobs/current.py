"""Merge weekly snapshots into current-state tables with one row per video or comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import Dataset
from echoreel.operators.curation import dedup_latest, precedence_columns
from echoreel.sources.versioned import KeyedTable


def current_table(spark: SparkSession, path: str, dataset: Dataset) -> KeyedTable:
    """Return the current-state table for a dataset."""
    return KeyedTable(spark, path, [dataset.key])


def merge_runs(curated: DataFrame, path: str, dataset: Dataset) -> DataFrame:
    """Upsert curated rows from one or more runs into the current-state table and return it.

    Keeps the row with the latest ``published_at`` per key, breaking ties by the latest run. Only
    rows that are new or supersede the stored row are written, so the merge is idempotent and runs
    can be merged in any order. A re-curated run also overwrites any of its own rows whose content
    has changed.
    """
    table = current_table(curated.sparkSession, path, dataset)
    upserts = dedup_latest(curated, [dataset.key], precedence_columns(dataset))
    upserts = upserts.select(*dataset.curated_schema.names, "run_id")
    if table.exists():
        recency = F.struct("published_at", "run_id")
        row_hash = F.md5(F.to_json(F.struct(*upserts.columns)))
        existing = table.read().select(
            dataset.key, recency.alias("stored"), row_hash.alias("digest")
        )
        is_correction = (F.col("run_id") == F.col("stored.run_id")) & (
            row_hash != F.col("digest")
        )
        should_upsert = (
            F.col("stored").isNull() | (recency > F.col("stored")) | is_correction
        )
        upserts = (
            upserts.join(existing, dataset.key, "left")
            .filter(should_upsert)
            .select(*upserts.columns)
        )
    table.apply(upserts)
    table.optimize_for_reading()
    return table.read()
