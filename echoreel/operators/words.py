"""Term frequencies for comment ``nouns``, and text quality metrics for each cleaning stage."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.numbers import or_zero
from echoreel.functions.text import (
    STOP_WORDS,
    distinct_words,
    has_text,
    remove_stopwords,
)
from echoreel.functions.times import utc_month
from echoreel.operators.frames import strings_to_dataframe, top_per_group, top_rows
from echoreel.session import checkpoint_dataframe


def word_occurrences(
    df: DataFrame, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Explode ``nouns`` into one ``word`` row per occurrence, excluding stop words."""
    return df.select(
        F.explode(remove_stopwords(F.col("nouns"), stop_words)).alias("word")
    )


def term_frequency(df: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Count ``occurrences`` and ``comments`` per noun, and add ``share`` and ``is_stop_word``."""
    # Also explode a deduplicated copy of the nouns, to count comments without shuffling their IDs.
    noun_arrays = F.posexplode(F.array("nouns", F.array_distinct("nouns"))).alias(
        "once", "list"
    )
    counts = checkpoint_dataframe(
        df.select(noun_arrays)
        .select("once", F.explode("list").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("once") == 0).alias("occurrences"),
            F.sum("once").alias("comments"),
        )
    )
    share = F.col("occurrences") / counts.agg(F.sum("occurrences")).scalar()
    is_stop_word = F.col("word").isin(list(stop_words))
    return counts.withColumns({"share": share, "is_stop_word": is_stop_word})


def term_weights(words: DataFrame) -> DataFrame:
    """Count ``occurrences`` per ``word``, with a word-cloud ``weight`` relative to the maximum."""
    counts = checkpoint_dataframe(
        words.groupBy("word").agg(F.count("*").alias("occurrences"))
    )
    max_occurrences = counts.agg(F.max("occurrences")).scalar()
    return counts.withColumn("weight", F.col("occurrences") / max_occurrences)


def top_terms(counts: DataFrame, n: int = 30) -> DataFrame:
    """Return the top ``n`` words by ``occurrences``, ranked in ``word_rank``."""
    return top_rows(counts, [F.desc("occurrences"), "word"], n, "word_rank")


def trending_nouns(
    df: DataFrame, n: int = 10, stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Return the top ``n`` nouns per UTC month by month-over-month increase in comment count."""
    month = F.col("month_start")
    comments = F.col("comments")
    word = F.explode(distinct_words(F.col("nouns"), stop_words)).alias("word")
    monthly_counts = (
        df.select(utc_month(F.col("published_at")).alias("month_start"), word)
        .groupBy(month, "word")
        .agg(F.count("*").alias("comments"))
    )
    word_window = Window.partitionBy("word").orderBy(month)
    is_consecutive_month = F.lag(month).over(word_window) == F.add_months(month, -1)
    previous_comments = or_zero(
        F.when(is_consecutive_month, F.lag(comments).over(word_window))
    )
    trending = (
        monthly_counts.withColumn("previous_comments", previous_comments)
        .withColumn("rise", comments - F.col("previous_comments"))
        .filter(F.col("rise") > 0)
    )
    ranked = top_per_group(
        trending, ["month_start"], [F.desc("rise"), "word"], n, "trend_rank"
    )
    return ranked.select(
        month, "word", "trend_rank", comments, "previous_comments", "rise"
    )


def blank_text_counts(df: DataFrame, stages: Mapping[str, Column]) -> DataFrame:
    """Profile null, blank and duplicate texts at each processing stage, such as raw and cleaned."""
    text, text_count = F.col("text"), F.col("count")
    text_by_stage = F.map_from_arrays(F.lit(list(stages)), F.array(*stages.values()))
    stage_stats = (
        df.select(F.explode(text_by_stage).alias("stage", "text"))
        .groupBy("stage", text)
        .count()
        .groupBy("stage")
        .agg(
            F.sum(text_count).alias("comments"),
            F.sum(F.when(text.isNull(), text_count)).alias("null_texts"),
            F.sum(F.when(text.isNotNull() & ~has_text(text), text_count)).alias(
                "blank_texts"
            ),
            F.count_if(has_text(text)).alias("distinct_texts"),
            F.max(F.when(has_text(text), text_count)).alias("commonest_text_count"),
            F.sum(F.length(text) * text_count).alias("characters"),
        )
    )
    all_stages = strings_to_dataframe(df.sparkSession, "stage", list(stages))
    return all_stages.join(stage_stats, "stage", "left").fillna(0)
