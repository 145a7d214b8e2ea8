"""The video mart: warehouse tables that track video attribute history (SCD Type 2).

Runs are loaded into one narrow table per dataset, partitioned by run. ``video_versions`` is derived
only from those tables, so loads are idempotent and runs may be loaded in any order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.numbers import or_zero
from echoreel.operators.joins import salted_join
from echoreel.session import checkpoint_dataframe, run_in_parallel
from echoreel.sources.catalog import register_external_table
from echoreel.sources.runs import RunStore

# A change in any of these starts a new version.
VIDEO_ATTRIBUTES = ("title", "tags", "total_seconds", "channel_id")

_SOURCE_COLUMNS = {
    "channel": ("channel_id", "channel_name"),
    "video": ("video_id", *VIDEO_ATTRIBUTES, "view_count", "like_count"),
    "comment": ("video_id", "comment_id"),
}
_VERSION_KEY = ["video_id", "version_no"]


class MartValidationError(ValueError):
    """Raised when the new video versions fail validation and are not published."""


def load_video_mart(
    curated: Mapping[str, DataFrame], run_ids: Sequence[str], root: str, database: str
) -> DataFrame:
    """Load the given runs of the three curated datasets and rebuild ``video_versions``.

    The runs are stored under ``root`` and registered in ``database`` as ``channel_runs``,
    ``video_runs`` and ``comment_runs``. If ``check_versions`` fails, the existing
    ``video_versions`` table is left unchanged.
    """
    spark = curated["video"].sparkSession

    def load_dataset(name: str) -> DataFrame:
        store = RunStore(spark, f"{root}/{name}")
        table = f"{database}.{name}_runs"
        df = curated[name].select("run_id", *_SOURCE_COLUMNS[name])
        store.replace(df, run_ids)
        register_external_table(store, table, df.schema)
        return store.read(df.schema)

    versions = checkpoint_dataframe(
        video_versions(*run_in_parallel(spark, load_dataset, _SOURCE_COLUMNS))
    )
    check_versions(versions)
    versions.write.format("parquet").mode("overwrite").saveAsTable(
        f"{database}.video_versions"
    )
    return spark.table(f"{database}.video_versions")


def video_versions(
    channels: DataFrame, videos: DataFrame, comments: DataFrame
) -> DataFrame:
    """Return one row per video for each range of runs with unchanged ``VIDEO_ATTRIBUTES``.

    A version is valid from ``valid_from`` until ``valid_to`` (exclusive; null for the current
    version). A video's absence from a run does not close its version. Counters and ``channel_name``
    are as of the version's last run, and ``comments`` counts the distinct comments collected while
    it was valid.
    """
    version_ranges = checkpoint_dataframe(_build_version_ranges(videos))
    versions = version_ranges.join(
        _comments_by_version(version_ranges, comments), _VERSION_KEY, "left"
    )
    name_history = channels.groupBy("channel_id").agg(
        F.collect_list(F.struct("run_id", "channel_name")).alias("names")
    )
    key_counts = version_ranges.groupBy("channel_id").count()
    names_as_of_run = F.filter(
        "names", lambda entry: entry["run_id"] <= F.col("run_id")
    )
    return salted_join(
        versions, name_history, ["channel_id"], ["video_id"], "left", counts=key_counts
    ).select(
        *_VERSION_KEY,
        "valid_from",
        "valid_to",
        *VIDEO_ATTRIBUTES,
        F.array_max(names_as_of_run)["channel_name"].alias("channel_name"),
        "view_count",
        "like_count",
        or_zero("comments").alias("comments"),
    )


def check_versions(versions: DataFrame) -> None:
    """Raise ``MartValidationError`` on duplicate keys or invalid or overlapping validity ranges."""
    version_window = Window.partitionBy("video_id").orderBy("version_no")
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("next_from")
    is_valid_range = F.coalesce(
        (start < end) & (end <= next_start), next_start.isNull()
    )
    violations = (
        versions.withColumn("next_no", F.lead("version_no").over(version_window))
        .withColumn("next_from", F.lead(start).over(version_window))
        .agg(
            F.count_if(F.col("next_no") == F.col("version_no")).alias("repeated keys"),
            F.count_if(~is_valid_range).alias("overlapping versions"),
        )
        .first()
    )
    if any(violations):
        raise MartValidationError(
            f"The video versions were not published: {violations.asDict()}"
        )


def _build_version_ranges(videos: DataFrame) -> DataFrame:
    """Return each version's validity range and latest row, including that row's ``run_id``."""
    video_window = Window.partitionBy("video_id")
    attributes = F.struct(*VIDEO_ATTRIBUTES)
    running_window = video_window.orderBy("run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    has_changed = ~attributes.eqNullSafe(
        F.lag(attributes).over(video_window.orderBy("run_id"))
    )
    latest_row = F.max(
        F.struct("run_id", *VIDEO_ATTRIBUTES, "view_count", "like_count")
    )
    return (
        videos.withColumn("changed", has_changed)
        .withColumn(
            "version_no", F.count_if("changed").over(running_window).cast("int")
        )
        .groupBy(*_VERSION_KEY)
        .agg(F.min("run_id").alias("valid_from"), latest_row.alias("last"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(video_window.orderBy("version_no"))
        )
        .select(*_VERSION_KEY, "valid_from", "valid_to", "last.*")
    )


def _comments_by_version(version_ranges: DataFrame, comments: DataFrame) -> DataFrame:
    """Count distinct comments per version, pre-aggregating by video and run set before the join."""
    comment_runs = comments.groupBy("video_id", "comment_id").agg(
        F.sort_array(F.collect_set("run_id")).alias("runs")
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    in_range = F.exists(
        "runs", lambda run: (run >= start) & (end.isNull() | (run < end))
    )
    matched = (
        comment_runs.groupBy("video_id", "runs")
        .count()
        .join(version_ranges, "video_id")
        .filter(in_range)
    )
    return matched.groupBy(*_VERSION_KEY).agg(F.sum("count").alias("comments"))
