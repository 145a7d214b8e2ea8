"""Build and search the corpus of cleaned comments, video titles and embeddings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.functions.text import clean_text_strict
from echoreel.models import Encoder
from echoreel.models.encoders import HashingEncoder
from echoreel.operators.embedding import LOCAL_BATCH_SIZE, embed_text, unpack_vectors
from echoreel.operators.engagement import with_video_columns
from echoreel.operators.frames import drop_blank_text, with_column_no_pushdown
from echoreel.operators.joins import prefilter_by_ids
from echoreel.operators.search import DEFAULT_K, nearest_neighbors
from echoreel.operators.signatures import require_same_encoder, with_encoder_signature
from echoreel.session import checkpoint_dataframe, materialize
from echoreel.sources.catalog import as_vector_table
from echoreel.sources.versioned import KeyedTable

Cleaner = Callable[[Column], Column]

_METADATA_COLUMNS = ("video_id", "title", "clean_text")


def corpus_texts(
    videos: DataFrame,
    comments: DataFrame,
    cleaner: Cleaner = clean_text_strict,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return comments that have a matching video and non-empty text after cleaning."""
    joined = with_video_columns(comments, videos, "title", counts=counts)
    cleaned = with_column_no_pushdown(
        joined, "clean_text", cleaner(F.col("text_display"))
    )
    return cleaned.filter(F.col("clean_text") != "").select(
        "comment_id", *_METADATA_COLUMNS
    )


def build_comment_corpus(
    videos: DataFrame,
    comments: DataFrame,
    path: str,
    encoder: Encoder = HashingEncoder(),
    cleaner: Cleaner = clean_text_strict,
    batch_size: int = LOCAL_BATCH_SIZE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Clean and embed the current comments, overwriting any existing corpus."""
    table = _table(comments.sparkSession, path)
    texts = corpus_texts(videos, comments, cleaner, counts)
    embedded = embed_text(texts, "clean_text", encoder, batch_size, packed=True)
    table.replace(with_encoder_signature(embedded, encoder))
    return unpack_vectors(table.read())


def load_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Load a corpus: ``comment_id``, ``video_id``, ``title``, ``clean_text`` and ``embedding``."""
    return unpack_vectors(_table(spark, path).read())


def refresh_corpus(
    videos: DataFrame,
    comments: DataFrame,
    path: str,
    encoder: Encoder = HashingEncoder(),
    cleaner: Cleaner = clean_text_strict,
    batch_size: int = LOCAL_BATCH_SIZE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Incrementally update a corpus to match a full rebuild, embedding and writing only changes.

    Returns the ``action`` taken for each ``comment_id``: insert, delete, reembed (text changed),
    update (only the video or title changed) or keep. Raises if the encoder differs from the one
    that built the corpus. Pass approximate per-video ``counts`` to avoid a second comment scan.
    """
    table = _table(comments.sparkSession, path)
    existing = table.read()
    require_same_encoder(with_encoder_signature(existing, encoder), existing)
    old = F.col("old")
    new = F.col("new")
    action = F.col("action")
    action_expr = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old["clean_text"] != new["clean_text"], "reembed")
        .when(~old.eqNullSafe(new), "update")
        .otherwise("keep")
    )
    metadata = F.struct(*_METADATA_COLUMNS)
    texts = corpus_texts(videos, comments, cleaner, counts)
    incoming = texts.select("comment_id", metadata.alias("new"))
    changes = materialize(
        existing.select("comment_id", metadata.alias("old"))
        .join(incoming, "comment_id", "full")
        .withColumn("action", action_expr)
        .select("comment_id", action, F.when(action != "keep", new).alias("new")),
        "corpus_changes",
    )

    def get_changes(*actions: str) -> DataFrame:
        return changes.filter(action.isin(*actions)).select("comment_id", "new.*")

    embedded = embed_text(
        get_changes("insert", "reembed"), "clean_text", encoder, batch_size, packed=True
    )
    reused = prefilter_by_ids(
        existing.select("comment_id", "embedding"), get_changes("update"), "comment_id"
    )
    # Force a sort-merge join: Spark underestimates vector sizes and might broadcast them.
    metadata_updates = get_changes("update").join(reused.hint("merge"), "comment_id")
    table.apply(embedded.unionByName(metadata_updates), deletes=get_changes("delete"))
    table.optimize_for_reading()
    return changes.select("comment_id", "action")


def embed_questions(
    questions: DataFrame, encoder: Encoder = HashingEncoder()
) -> DataFrame:
    """Drop blank questions, add an ``embedding`` column and checkpoint to avoid re-encoding."""
    embedded = embed_text(drop_blank_text(questions, "question"), "question", encoder)
    return with_encoder_signature(checkpoint_dataframe(embedded), encoder)


def load_vector_table(spark: SparkSession, path: str) -> DataFrame:
    """Load a corpus with packed vectors and the column names the answering jobs expect."""
    return as_vector_table(_table(spark, path).read())


def search_corpus(
    questions: DataFrame,
    path: str,
    encoder: Encoder = HashingEncoder(),
    k: int | Column = DEFAULT_K,
    with_vectors: bool = False,
) -> DataFrame:
    """Return the ``k`` most similar corpus comments for each question, with their video titles.

    Only the questions are encoded, and no text model is needed. A sentence encoder gives semantic
    matches. ``with_vectors`` adds the ``question_vector`` and each hit's ``embedding``.
    Raises if the corpus is missing or was built with a different encoder.
    """
    corpus = _table(questions.sparkSession, path).read()
    queries = embed_questions(questions, encoder)
    if not with_vectors:
        return nearest_neighbors(queries, corpus, k, corpus_keys=["comment_id"])
    corpus_with_vectors = corpus.withColumn("saved", F.col("embedding"))
    hits = nearest_neighbors(
        queries, corpus_with_vectors, k, corpus_keys=["comment_id"]
    )
    vectors = queries.select("question_id", F.col("embedding").alias("question_vector"))
    return unpack_vectors(
        hits.join(vectors, "question_id").withColumnRenamed("saved", "embedding")
    )


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ["comment_id"])
