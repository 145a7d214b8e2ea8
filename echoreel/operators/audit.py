"""Data quality checks: row counts, missing data, count reconciliation and changes between runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.datasets import Dataset
from echoreel.functions.numbers import or_zero, total
from echoreel.functions.text import or_empty, text_array
from echoreel.functions.times import cast_timestamp, duration_seconds
from echoreel.operators.frames import top_per_group, top_rows
from echoreel.operators.joins import salted_join

_DELTA_COLUMNS = {
    "view_count": "views_gained",
    "like_count": "likes_gained",
    "comment_count": "comments_gained",
}


def table_shape(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count a raw dataset's rows, columns, and null, distinct and duplicate keys per run."""
    key = F.col(dataset.key)
    rows_per_key = F.col("count")
    return (
        raw.groupBy("run_id", key)
        .count()
        .groupBy("run_id")
        .agg(
            F.lit(dataset.name).alias("dataset"),
            total(rows_per_key).alias("row_count"),
            F.lit(len(raw.columns) - 1).alias("column_count"),
            total(F.when(key.isNull(), rows_per_key)).alias("null_keys"),
            F.count(key).alias("distinct_keys"),
            F.count(F.when(rows_per_key > 1, key)).alias("repeated_keys"),
        )
    )


def comment_totals_per_video(raw_comments: DataFrame) -> DataFrame:
    """Compute control totals per video over appended comment files: rows, comments, runs, likes."""
    return raw_comments.groupBy("video_id").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("comment_id").alias("distinct_comments"),
        # run_id has low cardinality; a second count_distinct would expand rows before the shuffle.
        F.size(F.collect_set("run_id")).cast("long").alias("runs"),
        total("like_count").alias("likes"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's null count and null fraction, ranked by descending null count."""
    non_null_counts = F.map_from_arrays(
        F.lit(df.columns), F.array(*map(F.count, df.columns))
    )
    null_count = F.col("rows") - F.col("filled")
    profile = (
        df.agg(F.count("*").alias("rows"), non_null_counts.alias("by_column"))
        .select("rows", F.explode("by_column").alias("column_name", "filled"))
        .withColumns(
            {"null_count": null_count, "null_share": F.try_divide(null_count, "rows")}
        )
        .drop("rows", "filled")
    )
    return top_rows(
        profile, [F.desc("null_count"), "column_name"], len(df.columns), "null_rank"
    )


def to_null_mask(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replace non-null values with true in every column except those in ``keep``.

    This preserves null counts while reducing shuffle size.
    """
    mask_cols = (name for name in df.columns if name not in keep)
    return df.withColumns(
        {name: F.when(F.col(name).isNotNull(), True) for name in mask_cols}
    )


def preview_rows(
    df: DataFrame, key: str, n: int = 5, group_by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Return each group's first ``n`` rows by ``key``. Unlike ``head``, this is deterministic."""
    top = top_per_group(df, group_by, [key], n, "row_no")
    return top.select(
        *group_by, "row_no", *(name for name in df.columns if name not in group_by)
    )


def reconcile_counts(
    parents: DataFrame, children: DataFrame, keys: Sequence[str], declared_col: str
) -> DataFrame:
    """Compare each parent's declared child count with the number of child rows collected.

    Returns ``declared``, ``collected``, their ``difference``, ``coverage`` (collected / declared),
    and a ``status`` of match, surplus, shortfall or unknown.
    """
    declared = F.col(declared_col)
    collected = or_zero("count")
    status = (
        F.when(declared.isNull(), "unknown")
        .when(collected == declared, "match")
        .when(collected > declared, "surplus")
        .otherwise("shortfall")
    )
    return parents.join(children.groupBy(*keys).count(), list(keys), "left").select(
        *keys,
        declared.alias("declared"),
        collected.alias("collected"),
        (collected - declared).alias("difference"),
        F.when(declared > 0, collected / declared).alias("coverage"),
        status.alias("status"),
    )


def orphan_comments(comments: DataFrame, raw_videos: DataFrame) -> DataFrame:
    """Return curated comments that have no curated video in the same run, with a ``reason``."""
    run_id = F.col("run_id")
    is_valid = cast_timestamp(F.col("published_at")).isNotNull()
    # Each set has at most one entry per run.
    video_runs = raw_videos.groupBy("video_id").agg(
        F.collect_set(run_id).alias("landed_in"),
        F.collect_set(F.when(is_valid, run_id)).alias("kept_in"),
    )
    reason = (
        F.when(F.col("video_id").isNull(), "no_video_id")
        .when(F.col("landed_in").isNull(), "unknown_video")
        .when(~F.array_contains("landed_in", run_id), "other_run")
        .when(~F.array_contains("kept_in", run_id), "video_rejected")
    )
    comment_keys = comments.select("run_id", "comment_id", "video_id")
    joined = salted_join(comment_keys, video_runs, ["video_id"], ["comment_id"], "left")
    return joined.select(*comment_keys.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def duration_audit(videos: DataFrame) -> DataFrame:
    """Return videos with unreliable ``total_seconds``, with the correct duration if parseable."""
    strict_seconds = F.col("strict_seconds")
    problem = (
        F.when(or_empty("duration") == "", "missing")
        .when(strict_seconds.isNull(), "malformed")
        .otherwise("days_ignored")
    )
    return (
        videos.select("video_id", "duration", "total_seconds")
        .withColumn("strict_seconds", duration_seconds(F.col("duration"), strict=True))
        .filter(~strict_seconds.eqNullSafe(F.col("total_seconds")))
        .withColumn("problem", problem)
    )


def video_changes_between_runs(videos: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Compare each run's curated videos with those of the previous run in ``run_ids``."""

    def shift_run_id(offset: int) -> Column:
        runs = text_array(run_ids)
        return F.get(
            runs, F.array_position(runs, F.col("run_id")).cast("int") - 1 + offset
        )

    snapshot = F.struct("title", *_DELTA_COLUMNS)
    old = F.col("old")
    new = F.col("new")
    current = videos.select("video_id", "run_id", snapshot.alias("new"))
    previous = videos.select(
        "video_id", shift_run_id(1).alias("run_id"), snapshot.alias("old")
    )
    changes = current.join(previous, ["video_id", "run_id"], "full").select(
        "run_id",
        "video_id",
        shift_run_id(-1).alias("previous_run_id"),
        _change_type(old, new).alias("change"),
        *(
            (new[metric] - old[metric]).alias(delta)
            for metric, delta in _DELTA_COLUMNS.items()
        ),
    )
    return changes.dropna(subset="previous_run_id")


def _change_type(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old.eqNullSafe(new), "same")
        .otherwise("changed")
    )
