"""Estimate distinct comment, video and author counts without rescanning earlier runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echoreel.operators.sketches import key_cardinality, key_sketches
from echoreel.sources.runs import RunStore, list_runs

COMMENT_KEYS = ("comment_id", "video_id", "author_display_name")

_SKETCH_SCHEMA = "column_name string, filled_rows long, sketch binary"


def record_key_sketches(
    raw_df: DataFrame, path: str, columns: Sequence[str] = COMMENT_KEYS
) -> None:
    """Write fixed-size sketches for each run in ``raw_df``, leaving other runs unchanged."""
    RunStore(raw_df.sparkSession, path).replace(
        key_sketches(raw_df, columns), list_runs(raw_df)
    )


def estimate_key_cardinality(spark: SparkSession, path: str) -> DataFrame:
    """Estimate per-run and cumulative distinct counts using only the stored sketches."""
    return key_cardinality(
        RunStore(spark, path).read(StructType.fromDDL(_SKETCH_SCHEMA))
    )
