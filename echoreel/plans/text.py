"""Text processing queries over comments and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import COMMENT
from echoreel.functions import text as cleaners
from echoreel.jobs import sentiment, topics
from echoreel.jobs import words as word_jobs
from echoreel.operators import chunking, words
from echoreel.operators.nouns import extract_terms
from echoreel.operators.sketches import approx_frequent_words
from echoreel.plans.inputs import (
    load_current,
    load_guide_documents,
    load_videos_and_comments,
    get_word_analyzer,
)
from echoreel.session import checkpoint_dataframe, new_scratch_path
from echoreel.sources.tables import load_repartitioned, load_table


def clean_text_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean current comments, keeping only letters, numbers and spaces."""
    cleaned = cleaners.clean_text_strict(F.col("text_display"))
    return load_current(spark, data_dir, COMMENT).select(
        "comment_id", cleaned.alias("clean_text")
    )


def clean_text_light(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup and boilerplate from current comments, preserving punctuation and emoji."""
    cleaned = cleaners.clean_text_light(F.col("text_display"))
    return load_current(spark, data_dir, COMMENT).select(
        "comment_id", cleaned.alias("clean_text")
    )


def cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each cleaner reduces text volume and the number of distinct texts."""
    raw = F.col("text_display")
    stages = {
        "raw": raw,
        "strict": cleaners.clean_text_strict(raw),
        "light": cleaners.clean_text_light(raw),
    }
    return words.blank_text_counts(load_current(spark, data_dir, COMMENT), stages)


def extract_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lemmatized nouns from each current comment using the lexicon."""
    return _extract_comment_nouns(spark, data_dir).select(
        "comment_id", "nouns", "token_count"
    )


def analyze_morphology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comment nouns with the configured analyzer, including out-of-vocabulary words."""
    return extract_terms(
        clean_text_strict(spark, data_dir), "clean_text", get_word_analyzer(spark)
    )


def noun_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each noun, including stop words."""
    return words.term_frequency(_extract_comment_nouns(spark, data_dir))


def trending_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's ten nouns with the largest month-over-month increase in usage."""
    return words.trending_nouns(_extract_comment_nouns(spark, data_dir))


def approx_top_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nouns with at least 0.5% of all noun occurrences, using a bounded-memory sketch."""
    return approx_frequent_words(
        words.word_occurrences(_extract_comment_nouns(spark, data_dir))
    )


def comment_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most frequent nouns with their word-cloud weights."""
    videos, comments = load_videos_and_comments(spark, data_dir)
    lexicon = load_table(spark, data_dir, "lexicon")
    return word_jobs.comment_word_report(
        videos, comments, lexicon, new_scratch_path(spark, "words")
    )


def term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and word-cloud weight of each noun, excluding stop words."""
    videos, comments = load_videos_and_comments(spark, data_dir)
    return word_jobs.word_cloud(
        videos, comments, load_table(spark, data_dir, "lexicon")
    )


def discover_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's topic distribution with the top terms for each topic."""
    return topics.discover_topics(
        _extract_comment_nouns(spark, data_dir), new_scratch_path(spark, "topics")
    )


def classify_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's predicted sentiment and its manual label, if any."""
    predictions = _predict_sentiments(spark, data_dir)
    return predictions.select(
        "comment_id", "fold", "sentiment", "predicted", "confidence"
    )


def video_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment sentiment by video."""
    return sentiment.sentiment_by_video(_predict_sentiments(spark, data_dir))


def chunk_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into overlapping fixed-size chunks."""
    documents = load_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
    return chunking.chunk_fixed(documents, "text")


def chunk_at_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split guide rows into overlapping chunks, preferring paragraph, line or word boundaries."""
    documents = load_guide_documents(spark, data_dir).drop("guide_file")
    return chunking.chunk_at_boundaries(documents, "document")


def _predict_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a sentiment model, then score current comments, retaining labels."""
    comments = load_current(spark, data_dir, COMMENT).select(
        "comment_id", "video_id", "text_display"
    )
    labels = load_table(spark, data_dir, "comment_labels")
    path = new_scratch_path(spark, "sentiment")
    comments_with_labels = checkpoint_dataframe(
        comments.join(labels, "comment_id", "left")
    )
    sentiment.train_sentiment_model(comments_with_labels, path)
    return sentiment.SentimentModel.load(spark, path).predict(comments_with_labels)


def _extract_comment_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = load_table(spark, data_dir, "lexicon")
    return word_jobs.comment_nouns(load_current(spark, data_dir, COMMENT), lexicon)
