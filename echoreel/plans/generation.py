"""Queries that build prompts, call models and parse responses, using deterministic model stubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.functions.vectors import WAREHOUSE_DIMENSIONS
from echoreel.jobs import answers, corpus, guides
from echoreel.jobs.warehouse import build_warehouse_embeddings
from echoreel.models.encoders import HashingEncoder
from echoreel.models.stand_ins import (
    fingerprint_image,
    quote_lines_as_faqs,
    quote_longest_line,
)
from echoreel.operators import chat, prompts
from echoreel.operators.evidence import verify_evidence
from echoreel.plans.inputs import (
    comment_counts,
    load_guide_documents,
    load_questions_and_vectors,
    save_current_corpus,
    get_sentence_encoder,
    load_text_questions,
    register_vector_table,
    load_videos_and_comments,
    allocate_warehouse_tables,
)
from echoreel.session import new_scratch_path
from echoreel.sources.tables import load_repartitioned, load_table

_ANSWER_ASSISTANT = answers.Assistant(quote_longest_line)
_FAQ_ASSISTANT = answers.Assistant(quote_lines_as_faqs)


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the context and prompt for each question with search hits."""
    requests = prompts.render_prompts(*load_questions_and_vectors(spark, data_dir))
    hit_count = F.size("hits").alias("hit_count")
    return requests.select(
        "question_id", "app", hit_count, "context", "truncated", "prompt"
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate answers and ideas from the most similar comments, with supporting evidence."""
    questions, vectors = load_questions_and_vectors(spark, data_dir)
    return answers.answer_questions(
        questions, vectors, _ANSWER_ASSISTANT, new_scratch_path(spark, "answers")
    )


def answer_typed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the comment and question text, then generate answers as in ``answer_questions``."""
    encoder = get_sentence_encoder(spark)
    vectors = corpus.load_vector_table(
        spark, save_current_corpus(spark, data_dir, encoder)
    )
    questions = corpus.embed_questions(load_text_questions(spark, data_dir), encoder)
    return answers.answer_questions(
        questions, vectors, _ANSWER_ASSISTANT, new_scratch_path(spark, "answers")
    )


def generate_faqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate FAQ entries for each theme, parsed from the model response."""
    questions, vectors = load_questions_and_vectors(spark, data_dir)
    faqs = answers.generate_faqs(
        questions, vectors, _FAQ_ASSISTANT, new_scratch_path(spark, "faqs")
    )
    return faqs.drop("error")


def suggest_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate suggestions for each stated channel problem, with supporting comments and videos."""
    questions, vectors = load_questions_and_vectors(spark, data_dir)
    return answers.suggest_improvements(
        questions, vectors, _ANSWER_ASSISTANT, new_scratch_path(spark, "advice")
    )


def summarize_similar_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distinct comments most similar to each question."""
    questions = load_table(spark, data_dir, "search_questions")
    table = register_vector_table(spark, data_dir)
    path = new_scratch_path(spark, "summaries")
    return answers.summarize_similar_comments(
        questions, table, _ANSWER_ASSISTANT, path
    ).drop("scores")


def summarize_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build warehouse comment embeddings and summarize array table hits for each text question."""
    encoder, (wide_table, array_table) = HashingEncoder(
        WAREHOUSE_DIMENSIONS
    ), allocate_warehouse_tables(spark)
    build_warehouse_embeddings(
        *load_videos_and_comments(spark, data_dir), wide_table, array_table, encoder
    )
    text_questions = load_text_questions(spark, data_dir).filter(
        F.col("app") == "summary"
    )
    questions = corpus.embed_questions(text_questions, encoder)
    path = new_scratch_path(spark, "summaries")
    vector = F.col("embedding").cast("array<double>").alias("question_vector")
    summaries = answers.summarize_similar_comments(
        questions, array_table, _ANSWER_ASSISTANT, path
    )
    return questions.select("question_id", vector).join(summaries, "question_id")


def extract_faqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numbered FAQ entries from all stored model responses."""
    return prompts.extract_faqs(
        load_repartitioned(spark, data_dir, "faq_replies", "reply_id")
    )


def verify_faq_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each quote in the stored FAQs appears in a collected comment."""
    counts = comment_counts(spark, data_dir)
    texts = corpus.corpus_texts(
        *load_videos_and_comments(spark, data_dir), counts=counts
    )
    return verify_evidence(extract_faqs(spark, data_dir), texts)


def conversation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user turn with all preceding turns in the same chat."""
    turns = _load_chat_turns(spark, data_dir)
    return chat.conversation_history(
        chat.requests(turns).select(*chat.TURN_KEYS, "message"), turns
    )


def transcript_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each chat as a transcript in reverse chronological order."""
    return chat.transcript_newest_first(_load_chat_turns(spark, data_dir))


def build_chat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat model messages for each user turn, with the guide's file name as context."""
    return chat.build_chat_messages(
        _load_chat_turns(spark, data_dir), F.col("guide_file")
    )


def expand_query_with_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a description of the attached image, if any, to each user message."""
    requests = chat.requests(_load_chat_turns(spark, data_dir))
    expanded = chat.expand_query_with_image(requests, fingerprint_image)
    return expanded.select(
        *chat.TURN_KEYS, "message", "has_image", "description", "query_text"
    )


def retrieve_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the guide chunks that ground each chat answer, with their distance to the query."""
    path = new_scratch_path(spark, "guide_index")
    guides.index_documents(load_guide_documents(spark, data_dir), path)
    hits = guides.retrieve_chunks(
        guides.embed_requests(_load_chat_turns(spark, data_dir)), path
    )
    return hits.withColumnRenamed("score", "distance")


def answer_chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the guides and answer each user turn from the nearest chunks of its guide."""
    root = new_scratch_path(spark, "chatbot")
    guides.index_documents(load_guide_documents(spark, data_dir), f"{root}/index")
    replies = guides.answer_chat_turns(
        _load_chat_turns(spark, data_dir), f"{root}/index", f"{root}/replies"
    )
    return replies.drop("error", "image_error")


def _load_chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "chat_turns")
