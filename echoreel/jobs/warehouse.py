"""Load the warehouse vector tables: wide (one column per dimension) and array (one array per row)."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.text import clean_text_light, has_text
from echoreel.functions.vectors import WAREHOUSE_DIMENSIONS, vector_length
from echoreel.jobs.corpus import Cleaner
from echoreel.models import Encoder
from echoreel.models.encoders import HashingEncoder
from echoreel.operators.embedding import (
    SERVICE_BATCH_SIZE,
    columns_to_vector,
    embed_text,
    vector_to_columns,
    replace_embedding,
)
from echoreel.operators.engagement import with_video_columns
from echoreel.operators.frames import drop_blank_text
from echoreel.operators.search import FIRST_OF_TEXT
from echoreel.operators.signatures import (
    with_encoder_signature,
    get_signature_dimensions,
)
from echoreel.session import cached
from echoreel.sources.catalog import overwrite_vector_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseLoad:
    """The loaded array table, with text counts before and after dropping blank texts."""

    table: DataFrame
    before: dict[str, int]
    after: dict[str, int]


def replace_vector_tables(
    vectors: DataFrame, dimensions: int, wide_table: str, array_table: str
) -> DataFrame:
    """Overwrite the wide table with ``vectors``, then rebuild the array table from it.

    Every ``embedding`` must have ``dimensions`` values. Returns the array table.
    """
    flattened = vector_to_columns(_validate_dimensions(vectors, dimensions), dimensions)
    wide_df = overwrite_vector_table(flattened, wide_table)
    return overwrite_vector_table(columns_to_vector(wide_df), array_table)


def build_warehouse_embeddings(
    videos: DataFrame,
    comments: DataFrame,
    wide_table: str,
    array_table: str,
    encoder: Encoder = HashingEncoder(WAREHOUSE_DIMENSIONS),
    dimensions: int | None = None,
    cleaner: Cleaner = clean_text_light,
    batch_size: int = SERVICE_BATCH_SIZE,
) -> WarehouseLoad:
    """Lightly clean and embed the comments of known videos, and overwrite both vector tables.

    The wide table is built from the stored array table, so each text is encoded only once. The
    encoder may have any output size; set ``dimensions`` to enforce one. The array table also records
    its encoder and flags the first row of each text, so searches can skip deduplication.
    """
    text = F.col("text_display")
    texts = with_video_columns(comments, videos).select(
        "comment_id", F.when(text.isNotNull(), cleaner(text)).alias("clean_text")
    )
    with cached(texts):
        counts_before = _text_counts(texts)
        non_blank = drop_blank_text(texts, "clean_text")
        vectors = with_encoder_signature(
            embed_text(_with_flags(non_blank), "clean_text", encoder, batch_size),
            encoder,
        )
        dimensions = dimensions or get_signature_dimensions(vectors)
        validated = _cast_embeddings(
            _validate_dimensions(vectors, dimensions), "double"
        )
        array_df = overwrite_vector_table(validated, array_table).drop(FIRST_OF_TEXT)
    overwrite_vector_table(
        vector_to_columns(_cast_embeddings(array_df, "float"), dimensions), wide_table
    )
    result = WarehouseLoad(array_df, counts_before, _text_counts(array_df))
    logger.info(
        "Texts before dropping blank ones: %s; after: %s", result.before, result.after
    )
    return result


def _with_flags(texts: DataFrame) -> DataFrame:
    first_occurrences = texts.groupBy("clean_text").agg(
        F.min("comment_id").alias("comment_id")
    )
    flags = first_occurrences.select("comment_id", F.lit(True).alias(FIRST_OF_TEXT))
    return texts.join(flags, "comment_id", "left").fillna(False)


def _validate_dimensions(vectors: DataFrame, dimensions: int) -> DataFrame:
    vector = F.col("embedding")
    dimension_error = F.raise_error(f"Expected vectors of {dimensions} values.")
    validated = F.when(vector_length(vector) == dimensions, vector).otherwise(
        dimension_error
    )
    return replace_embedding(vectors, validated)


def _cast_embeddings(vectors: DataFrame, element_type: str) -> DataFrame:
    return replace_embedding(vectors, F.col("embedding").cast(f"array<{element_type}>"))


def _text_counts(texts: DataFrame) -> dict[str, int]:
    text = F.col("clean_text")
    counts = texts.agg(
        F.count("*").alias("rows"),
        F.count_if(text.isNull()).alias("null_texts"),
        F.count_if(text.isNotNull() & ~has_text(text)).alias("blank_texts"),
    )
    return counts.first().asDict()
