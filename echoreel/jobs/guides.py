"""Guide chatbot jobs: index CSV guides and answer chat turns using retrieved chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.models import ChatModel, Encoder, ImageModel
from echoreel.models.encoders import HashingEncoder
from echoreel.models.stand_ins import fingerprint_image, quote_context
from echoreel.operators.chat import (
    TURN_KEYS,
    chat_messages,
    conversation_history,
    expand_query_with_image,
    requests,
)
from echoreel.operators.chunking import CHUNK_OVERLAP, CHUNK_SIZE, chunk_at_boundaries
from echoreel.operators.embedding import embed_text, unpack_vectors
from echoreel.operators.model_calls import generate_responses
from echoreel.operators.prompts import build_context
from echoreel.operators.scoring import SquaredDistance
from echoreel.operators.search import nearest_neighbors
from echoreel.operators.signatures import with_encoder_signature
from echoreel.session import checkpoint_dataframe
from echoreel.sources.guides import scan_csv_documents
from echoreel.sources.versioned import load_snapshot, save_snapshot

CHUNKS_PER_ANSWER = 3


def build_document_index(
    spark: SparkSession,
    csv_path: str,
    index_path: str,
    encoder: Encoder = HashingEncoder(),
    encoding: str = "UTF-8",
) -> DataFrame:
    """Index the rows of the CSV guides under ``csv_path``, and return the saved index."""
    # Multiline CSV files are not splittable, so repartition to parallelize embedding.
    documents = scan_csv_documents(spark, csv_path, encoding).repartition(
        "guide_file", "row_id"
    )
    return index_documents(documents, index_path, encoder)


def index_documents(
    documents: DataFrame,
    index_path: str,
    encoder: Encoder = HashingEncoder(),
    chunk_size: int = CHUNK_SIZE,
    chunk_overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Chunk and embed each ``document``, overwriting any existing index."""
    chunks = chunk_at_boundaries(documents, "document", chunk_size, chunk_overlap)
    chunks = chunks.select("row_id", "chunk_no", "guide_file", "chunk_text")
    embedded = embed_text(chunks, "chunk_text", encoder, packed=True)
    return unpack_vectors(
        save_snapshot(with_encoder_signature(embedded, encoder), index_path)
    )


def embed_requests(
    turns: DataFrame,
    encoder: Encoder = HashingEncoder(),
    describer: ImageModel = fingerprint_image,
    concurrency: int = 1,
) -> DataFrame:
    """Return user turns with ``query_text`` and ``embedding``, checkpointed to compute once."""
    expanded = expand_query_with_image(requests(turns), describer, concurrency)
    return with_encoder_signature(
        checkpoint_dataframe(embed_text(expanded, "query_text", encoder)), encoder
    )


def retrieve_chunks(
    queries: DataFrame, index_path: str, k: int = CHUNKS_PER_ANSWER
) -> DataFrame:
    """Return the ``k`` chunks nearest to each query's ``embedding`` within that query's guide."""
    return nearest_neighbors(
        queries,
        load_snapshot(queries.sparkSession, index_path),
        k,
        SquaredDistance,
        question_keys=TURN_KEYS,
        corpus_keys=("row_id", "chunk_no"),
        within="guide_file",
    )


def answer_chat_turns(
    turns: DataFrame,
    index_path: str,
    replies_path: str,
    encoder: Encoder = HashingEncoder(),
    describer: ImageModel = fingerprint_image,
    model: ChatModel = quote_context,
    concurrency: int = 1,
) -> DataFrame:
    """Answer every user turn in a chat log, then save and return the replies.

    If a turn has an image, its description is added to the retrieval query. The model receives the
    retrieved chunks, then the logged history, then the message and image. Image descriptions are
    excluded from the history. Raises if the encoder differs from the one that built the index.
    """
    queries = embed_requests(turns, encoder, describer, concurrency)
    hits = retrieve_chunks(queries, index_path)
    contexts = build_context(hits, TURN_KEYS, "chunk_text", separator="\n\n").select(
        *TURN_KEYS, F.size("hits").alias("chunk_count"), "context"
    )
    enriched = queries.join(contexts, list(TURN_KEYS), "left").fillna(
        {"chunk_count": 0, "context": ""}
    )
    enriched = conversation_history(enriched, turns)
    messages = chat_messages(F.col("context"), F.col("query_text"))
    replies = generate_responses(enriched, messages, model, concurrency).select(
        *TURN_KEYS,
        "has_image",
        "query_text",
        F.col("embedding").alias("query_vector"),
        "chunk_count",
        "context",
        "history_turns",
        "reply",
        "error",
        "image_error",
    )
    return save_snapshot(replies, replies_path)
