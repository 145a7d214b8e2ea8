"""Schemas, keys and deduplication tie-breakers for the three collected datasets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Dataset:
    """Dataset metadata used by the generic ingestion, curation and data quality code.

    Attributes:
        name: Directory, table and report name.
        schema: Raw record schema, in which ``published_at`` is still a string.
        key: Primary key column.
        required: Required columns; records missing any of them are dropped.
        tie_breakers: Columns that rank duplicates with the same timestamp, in descending order.
        text: Main descriptive text column.
        counter: Main popularity metric column.
        added_by_ingest: Fields populated only by our ingestion job and absent from delivered files.
    """

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...]
    tie_breakers: tuple[str, ...]
    text: str
    counter: str
    added_by_ingest: tuple[str, ...] = ()

    @property
    def run_schema(self) -> StructType:
        """The raw schema plus the ``run_id`` of the collection run."""
        return StructType([*self.schema, StructField("run_id", TEXT)])

    @property
    def delivered_schema(self) -> StructType:
        """The schema of delivered files, which excludes fields added during ingestion."""
        return StructType(
            [f for f in self.schema if f.name not in self.added_by_ingest]
        )

    @property
    def curated_schema(self) -> StructType:
        """The schema with ``published_at`` as a timestamp, plus ``total_seconds`` for a duration."""
        types = {f.name: f.dataType for f in self.schema} | {
            "published_at": TimestampType()
        }
        if "duration" in types:
            types["total_seconds"] = COUNT
        return _build_schema(**types)


CHANNEL = Dataset(
    name="channel",
    schema=_build_schema(
        channel_id=TEXT,
        channel_name=TEXT,
        published_at=TEXT,
        subscriber_count=COUNT,
        total_views=COUNT,
        video_count=COUNT,
    ),
    key="channel_id",
    required=("channel_id",),
    tie_breakers=("total_views", "subscriber_count", "video_count", "channel_name"),
    text="channel_name",
    counter="total_views",
)

VIDEO = Dataset(
    name="video",
    schema=_build_schema(
        video_id=TEXT,
        title=TEXT,
        published_at=TEXT,
        view_count=COUNT,
        like_count=COUNT,
        comment_count=COUNT,
        duration=TEXT,
        tags=TEXT,
        channel_id=TEXT,
    ),
    key="video_id",
    required=("video_id", "published_at"),
    tie_breakers=(
        "view_count",
        "like_count",
        "comment_count",
        "title",
        "duration",
        "tags",
        "channel_id",
    ),
    text="title",
    counter="view_count",
    added_by_ingest=("channel_id",),
)

COMMENT = Dataset(
    name="comment",
    schema=_build_schema(
        comment_id=TEXT,
        video_id=TEXT,
        author_display_name=TEXT,
        published_at=TEXT,
        text_display=TEXT,
        like_count=COUNT,
    ),
    key="comment_id",
    required=("comment_id", "published_at"),
    tie_breakers=("like_count", "text_display", "video_id", "author_display_name"),
    text="text_display",
    counter="like_count",
)

DATASETS = (CHANNEL, VIDEO, COMMENT)
