"""Batch retrieval-augmented generation (RAG): answer questions using the most similar comments.

Each job retrieves evidence, calls a text model and saves the replies with that evidence, so reading
the results does not call the model again. Questions with no hits skip the call, and a failed call
sets a null ``reply`` and an ``error`` on that row only. See ``render_prompts`` for input columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.faqs import parse_faqs
from echoreel.functions.text import strip_space
from echoreel.models import TextModel
from echoreel.operators.embedding import embedding_size
from echoreel.operators.frames import with_column_no_pushdown
from echoreel.operators.model_calls import generate_responses, repartition_for_calls
from echoreel.operators.prompts import APPS, AppConfig, render_prompts
from echoreel.operators.search import FIRST_OF_TEXT, snippet
from echoreel.sources.catalog import scan_vector_table
from echoreel.sources.versioned import save_snapshot

_LLM_CALL_COLUMNS = ("context", "prompt", "reply", "error")


@dataclass(frozen=True)
class Assistant:
    """A text model with its retrieval, prompt and concurrency settings.

    Attributes:
        model: Model that generates a reply from a prompt.
        concurrency: Number of concurrent model calls per task.
        apps: Prompt template and default number of hits for each app.
        dimensions: Embedding dimension, if different from the ``cosine_top_k`` default.
    """

    model: TextModel
    concurrency: int = 1
    apps: Mapping[str, AppConfig] = field(default_factory=lambda: APPS)
    dimensions: int | None = None

    def ask(self, questions: DataFrame, corpus: DataFrame, *apps: str) -> DataFrame:
        """Run the requests for the given apps, adding ``evidence_ids``, ``reply`` and ``error``."""
        app_configs = {name: self.apps[name] for name in apps}
        prompts = render_prompts(questions, corpus, app_configs, self.dimensions)
        repartitioned_df = repartition_for_calls(prompts, "question_id")
        replies = generate_responses(
            repartitioned_df, "prompt", self.model, self.concurrency
        )
        return replies.withColumn("evidence_ids", F.col("hits.vector_id"))


def answer_questions(
    questions: DataFrame, corpus: DataFrame, assistant: Assistant, path: str
) -> DataFrame:
    """Generate replies to questions for the ``answer`` and ``ideas`` apps."""
    replies = assistant.ask(
        questions, _select_corpus_columns(corpus), "answer", "ideas"
    )
    return save_snapshot(
        replies.select("question_id", "app", "evidence_ids", *_LLM_CALL_COLUMNS), path
    )


def generate_faqs(
    questions: DataFrame, corpus: DataFrame, assistant: Assistant, path: str
) -> DataFrame:
    """Generate ``faqs`` for each ``faq`` app topic, keeping replies even if ``parsed`` is false."""
    replies = assistant.ask(questions, _select_corpus_columns(corpus), "faq")
    parsed_df = with_column_no_pushdown(
        replies, "faqs", parse_faqs(F.col("reply"), F.col("faq_limit"))
    )
    faqs = parsed_df.select(
        "question_id",
        "faq_limit",
        "evidence_ids",
        *_LLM_CALL_COLUMNS,
        F.col("faqs").isNotNull().alias("parsed"),
        F.coalesce("faqs", F.array()).alias("faqs"),
    )
    return save_snapshot(faqs, path)


def suggest_improvements(
    questions: DataFrame, corpus: DataFrame, assistant: Assistant, path: str
) -> DataFrame:
    """Generate suggestions for ``suggest`` app requests, including the evidence's video IDs."""
    replies = assistant.ask(
        questions, _select_corpus_columns(corpus, "video_id"), "suggest"
    )
    video_ids = F.col("hits.video_id").alias("evidence_videos")
    return save_snapshot(
        replies.select("question_id", "evidence_ids", video_ids, *_LLM_CALL_COLUMNS),
        path,
    )


def summarize_similar_comments(
    questions: DataFrame,
    table: str,
    assistant: Assistant,
    path: str,
    limit: int | None = None,
) -> DataFrame:
    """Summarise distinct similar comments from a named vector table for the ``summary`` app.

    The table can be an archive of embedded comments or the warehouse array table.
    """
    corpus = candidates_from_table(
        questions.filter(F.col("app") == "summary"), table, limit
    )
    replies = assistant.ask(questions, corpus, "summary")
    summaries = replies.withColumn("reply", strip_space(F.col("reply"))).select(
        "question_id",
        "evidence_ids",
        F.transform("hits.score", lambda score: F.round(score, 6)).alias("scores"),
        F.transform("hits.comment_text", snippet).alias("snippets"),
        *_LLM_CALL_COLUMNS,
    )
    return save_snapshot(summaries, path)


def candidates_from_table(
    questions: DataFrame, table: str, limit: int | None = None
) -> DataFrame:
    """Load a table's texts and vectors where the dimension matches any question's embedding."""
    dimensions = questions.agg(F.collect_set(embedding_size(questions))).first()[0]
    vectors_df = scan_vector_table(questions.sparkSession, table, dimensions, limit)
    return _select_corpus_columns(
        vectors_df, *({FIRST_OF_TEXT} & set(vectors_df.columns))
    )


def _select_corpus_columns(corpus: DataFrame, *extra_columns: str) -> DataFrame:
    return corpus.select("vector_id", "comment_text", "embedding", *extra_columns)
