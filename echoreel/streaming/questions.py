"""Streaming similarity search of incoming questions against a static corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoreel.operators.search import cosine_top_k
from echoreel.streaming.queries import start_query, write_batch

QUESTION_SCHEMA = "question_id long, question string, top_k int, asked_at timestamp, embedding array<float>"


def stream_question_search(
    questions: DataFrame,
    corpus: DataFrame,
    hits_path: str,
    checkpoint: str,
    default_k: int = 5,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each question's ``top_k`` most similar comments to the table at ``hits_path``.

    The corpus is scanned once per micro-batch.
    """
    candidates = corpus.select("vector_id", "video_id", "comment_text", "embedding")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hits = cosine_top_k(batch_df, candidates, F.coalesce("top_k", F.lit(default_k)))
        results = hits.join(
            batch_df.select("question_id", "asked_at"), "question_id"
        ).select(
            "question_id",
            "hit_rank",
            "asked_at",
            "vector_id",
            "video_id",
            F.round("score", 4).alias("similarity"),
        )
        write_batch(results, hits_path, batch_id)

    return start_query(questions, process_batch, checkpoint, interval)
