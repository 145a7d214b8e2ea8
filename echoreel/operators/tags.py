"""Engagement metrics per tag, including view lift over the channel's median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.numbers import total
from echoreel.functions.text import or_empty, strip_space
from echoreel.operators.joins import salted_join
from echoreel.operators.medians import exact_medians
from echoreel.session import checkpoint_dataframe

_TAG_KEYS = ["channel_id", "tag"]
# Sentinel tag for all of a channel's videos. Real tags are never empty, so it cannot collide.
_ALL_VIDEOS = ""


def tag_engagement(videos: DataFrame) -> DataFrame:
    """Compute the video count, engagement totals and median views per channel and tag.

    ``view_lift`` is the tag's median divided by the median of all the channel's videos, tagged or
    not; it is null unless the channel median is positive. Tags are matched exactly and counted once
    per video.
    """
    parsed_tags = F.transform(
        F.split(or_empty("tags"), ","), lambda raw_tag: strip_space(raw_tag)
    )
    tag = F.explode(F.array_union(parsed_tags, F.array(F.lit(_ALL_VIDEOS)))).alias(
        "tag"
    )
    metrics = ("view_count", "like_count", "comment_count")
    video_tags = checkpoint_dataframe(
        videos.dropna(subset="channel_id").select("channel_id", tag, *metrics)
    )
    totals = video_tags.groupBy(*_TAG_KEYS).agg(
        F.count("*").alias("videos"),
        total("view_count").alias("views"),
        total("like_count").alias("likes"),
        total("comment_count").alias("comments"),
    )
    medians = exact_medians(video_tags, _TAG_KEYS, "view_count").withColumnRenamed(
        "median", "median_views"
    )
    tag_stats = checkpoint_dataframe(totals.join(medians, _TAG_KEYS, "left"))

    is_channel_total = F.col("tag") == _ALL_VIDEOS
    channel_median = F.col("channel_median_views")
    baselines = tag_stats.filter(is_channel_total).select("channel_id", "median_views")
    baselines = baselines.withColumnRenamed("median_views", "channel_median_views")
    joined = salted_join(
        tag_stats.filter(~is_channel_total), baselines, ["channel_id"], ["tag"]
    )
    return joined.withColumn(
        "view_lift", F.when(channel_median > 0, F.col("median_views") / channel_median)
    )
