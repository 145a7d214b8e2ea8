"""Video and comment engagement: the analysis table, rankings and activity metrics.

The inputs are curated or current tables, with one row per key. Comments can be heavily skewed
towards one video, so they are either aggregated per video before a join or joined with salted keys.
If the comments are expensive to compute, pass precomputed ``counts`` for ``salted_join``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.numbers import or_zero, total
from echoreel.functions.times import duration_seconds, utc_month
from echoreel.operators.frames import top_per_group, top_rows
from echoreel.operators.joins import is_broadcastable, salted_join
from echoreel.session import checkpoint_dataframe

VIDEO_METRICS = ("view_count", "like_count", "comment_count", "total_seconds")
# Minimum number of likes for a video to count as a hit.
HIT_MIN_LIKES = 400_000
# A video is short below the first threshold, and long at or above the second.
SHORT_VIDEO_SECONDS = 60
LONG_VIDEO_SECONDS = 3_600

_VIDEO_KEYS = ("video_id",)
_SHARED_COLUMNS = ("published_at", "like_count")


def with_video_columns(
    comments: DataFrame,
    videos: DataFrame,
    *columns: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join the given video columns onto comments, dropping comments with no matching video."""
    lookup = videos.select("video_id", *columns)
    if not columns and is_broadcastable(lookup := checkpoint_dataframe(lookup)):
        return comments.join(F.broadcast(lookup), "video_id", "left_semi")
    return salted_join(comments, lookup, _VIDEO_KEYS, ["comment_id"], counts=counts)


def join_video_comments(
    videos: DataFrame,
    comments: DataFrame,
    keys: Sequence[str] = _VIDEO_KEYS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build the analysis table by joining videos to comments, keeping videos that have none.

    Columns present on both sides are suffixed ``_x`` for the video and ``_y`` for the comment.
    """
    if "run_id" not in keys:
        videos, comments = videos.drop("run_id"), comments.drop("run_id")
    videos = videos.withColumnsRenamed({name: f"{name}_x" for name in _SHARED_COLUMNS})
    comments = comments.withColumnsRenamed(
        {name: f"{name}_y" for name in _SHARED_COLUMNS}
    )
    id_columns = [*keys, "comment_id", *({"channel_id"} & set(videos.columns))]
    other_columns = [
        name for name in (*videos.columns, *comments.columns) if name not in id_columns
    ]
    joined = salted_join(comments, videos, keys, ["comment_id"], "right", counts=counts)
    return joined.select(*id_columns, *other_columns)


def with_comment_counts(
    videos: DataFrame, comments: DataFrame, keys: Sequence[str] = _VIDEO_KEYS
) -> DataFrame:
    """Add per-video counts: ``collected_comments``, and ``collected_texts`` for non-null text."""
    counts = comments.groupBy(*keys).agg(
        F.count("*").alias("collected_comments"),
        F.count("text_display").alias("collected_texts"),
    )
    joined = videos.join(counts, list(keys), "left")
    return joined.fillna(0, ["collected_comments", "collected_texts"])


def commented_videos(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return videos that have a comment with text, with the counts from ``with_comment_counts``."""
    return with_comment_counts(videos, comments).filter(F.col("collected_texts") > 0)


def videos_without_comments(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return videos with no collected comments; ``claims_comments`` flags those reporting some."""
    unmatched = videos.join(
        comments.select("video_id").distinct(), "video_id", "left_anti"
    )
    return unmatched.withColumn("claims_comments", or_zero("comment_count") > 0)


def top_videos(videos: DataFrame, n: int = 100, per: Sequence[str] = ()) -> DataFrame:
    """Return the ``n`` most viewed videos, overall or ``per`` group, ranked in ``view_rank``."""
    order_by = [F.desc_nulls_last("view_count"), "video_id"]
    if per:
        return top_per_group(videos, per, order_by, n, "view_rank")
    return top_rows(videos, order_by, n, "view_rank")


def top_videos_overview(
    videos: DataFrame, comments: DataFrame, n: int = 100
) -> DataFrame:
    """Return the most viewed videos with their duration and collected comment count."""
    top = top_videos(
        videos.select("video_id", "title", "view_count", "total_seconds"), n
    )
    # The limit lets Spark broadcast ``top``, so other comments are filtered out without a shuffle.
    top_video_comments = comments.join(top, "video_id", "left_semi")
    return with_comment_counts(top, top_video_comments).select(
        "video_id",
        "view_rank",
        "title",
        "view_count",
        "total_seconds",
        "collected_comments",
    )


def hit_video_comments(
    videos: DataFrame,
    comments: DataFrame,
    min_likes: int = HIT_MIN_LIKES,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return comments with non-null text on videos that have at least ``min_likes`` likes."""
    hits = videos.filter(F.col("like_count") >= min_likes)
    hits = hits.withColumnRenamed("like_count", "video_likes")
    texts = comments.filter(F.col("text_display").isNotNull()).select(
        "comment_id",
        "video_id",
        "text_display",
        F.col("like_count").alias("comment_likes"),
    )
    video_columns = ("title", "view_count", "video_likes")
    joined = with_video_columns(texts, hits, *video_columns, counts=counts)
    return joined.select(
        "comment_id", "video_id", *video_columns, "text_display", "comment_likes"
    )


def summary_by_title(videos: DataFrame) -> DataFrame:
    """Count ``videos`` per title and take each metric's first non-null value in video id order."""
    first_values = (
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("video_id"))).alias(name)
        for name in VIDEO_METRICS
    )
    titled_videos = videos.filter(F.col("title").isNotNull())
    return titled_videos.groupBy("title").agg(
        F.count("*").alias("videos"), *first_values
    )


def top_titles(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` rows of ``summary_by_title`` with the highest reported comment count."""
    return top_rows(
        summary, [F.desc_nulls_last("comment_count"), "title"], n, "title_rank"
    )


def length_classes(videos: DataFrame) -> DataFrame:
    """Aggregate ``videos``, ``views`` and ``likes`` per channel and ``length_class``.

    Short clips and recorded streams are watched differently from regular videos, and a channel's
    reported video count may exclude them. Durations include their day component here.
    """
    seconds = duration_seconds(F.col("duration"), strict=True)
    with_seconds = videos.dropna(subset="channel_id").withColumn("seconds", seconds)
    length_class = (
        F.when(F.col("seconds") >= LONG_VIDEO_SECONDS, "long")
        .when(F.col("seconds") >= SHORT_VIDEO_SECONDS, "regular")
        .when(F.col("seconds") > 0, "short")
        .otherwise("unknown")
    )
    return with_seconds.groupBy("channel_id", length_class.alias("length_class")).agg(
        F.count("*").alias("videos"),
        total("view_count").alias("views"),
        total("like_count").alias("likes"),
    )


def comment_distribution(comments: DataFrame) -> DataFrame:
    """Compute comment, author and text counts and exact text length statistics per video.

    The median is derived from a cumulative histogram of text lengths. Its size is bounded by the
    length of the longest comment, regardless of how many comments the video has.
    """
    comments = comments.filter(F.col("video_id").isNotNull())
    comment_stats = comments.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.count_distinct("author_display_name").alias("authors"),
    )
    video_window = Window.partitionBy("video_id")
    length, text_count, running_count, total_count = map(
        F.col, ("length", "texts", "up_to", "overall")
    )
    histogram = (
        comments.groupBy("video_id", F.length("text_display").alias("length"))
        .agg(F.count("text_display").alias("texts"))
        .withColumn("up_to", F.sum(text_count).over(video_window.orderBy(length)))
        .withColumn("overall", F.sum(text_count).over(video_window))
    )
    lower_median = F.min(F.when(running_count * 2 >= total_count, length))
    upper_median = F.min(F.when(running_count * 2 > total_count, length))
    length_stats = histogram.groupBy("video_id").agg(
        F.sum(text_count).alias("texts"),
        F.try_divide(F.sum(length * text_count), F.sum(text_count)).alias(
            "mean_length"
        ),
        (lower_median / 2 + upper_median / 2).alias("median_length"),
        F.max(length).alias("max_length"),
    )
    return comment_stats.join(length_stats, "video_id")


def monthly_comment_activity(
    videos: DataFrame, comments: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Count comments, videos, authors, likes and cumulative comments per channel and UTC month."""
    channel_videos = videos.filter(F.col("channel_id").isNotNull())
    monthly_stats = (
        with_video_columns(comments, channel_videos, "channel_id", counts=counts)
        .groupBy("channel_id", utc_month(F.col("published_at")).alias("month_start"))
        .agg(
            F.count("*").alias("comments"),
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct("author_display_name").alias("authors"),
            total("like_count").alias("likes"),
        )
    )
    running_window = Window.partitionBy("channel_id").orderBy("month_start")
    return monthly_stats.withColumn(
        "comments_to_date", F.sum("comments").over(running_window)
    )
