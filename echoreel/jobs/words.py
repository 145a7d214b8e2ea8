"""Word frequency report for the nouns in viewer comments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.text import STOP_WORDS, clean_text_strict
from echoreel.operators.engagement import with_video_columns
from echoreel.operators.nouns import extract_nouns
from echoreel.operators.words import term_weights, top_terms, word_occurrences
from echoreel.sources.versioned import save_snapshot


def comment_nouns(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the ``nouns`` and ``token_count`` of each comment's strictly cleaned text."""
    cleaned = comments.withColumn(
        "clean_text", clean_text_strict(F.col("text_display"))
    )
    return extract_nouns(cleaned, "clean_text", lexicon).drop("clean_text")


def word_cloud(
    videos: DataFrame,
    comments: DataFrame,
    lexicon: DataFrame,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``occurrences`` and ``weight`` of every noun in the comments of known videos."""
    nouns = comment_nouns(with_video_columns(comments, videos), lexicon)
    return term_weights(word_occurrences(nouns, stop_words))


def comment_word_report(
    videos: DataFrame,
    comments: DataFrame,
    lexicon: DataFrame,
    weights_path: str,
    n: int = 30,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the ``n`` most frequent nouns in the comments of known videos, excluding stop words.

    The counts and weights of all words are saved to ``weights_path`` for rendering a word cloud.
    """
    weights = save_snapshot(
        word_cloud(videos, comments, lexicon, stop_words), weights_path
    )
    return top_terms(weights, n).select("word", "word_rank", "occurrences", "weight")
