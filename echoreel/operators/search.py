"""Exact nearest-neighbour search of a table of questions in a table of vectors.

Tasks score blocks of both by matrix products and pass on only their own best hits, so what is
shuffled grows with the number of questions and tasks, not with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoreel.functions.text import strip_space
from echoreel.functions.vectors import SENTENCE_DIMENSIONS
from echoreel.operators.embedding import embedding_size, filter_by_dimensions
from echoreel.operators.frames import drop_blank_text
from echoreel.operators.joins import broadcast_if_small
from echoreel.operators.scoring import (
    GROUP,
    TopKScorer,
    Cosine,
    CosineSummary,
    K_COLUMN,
    Metric,
    SquaredDistance,
)
from echoreel.operators.signatures import require_same_encoder, get_signature_dimensions
from echoreel.operators.tiling import (
    SearchLimits,
    count_blocks,
    meet_in_tiles,
    scan_in_blocks,
)
from echoreel.session import checkpoint_dataframe

DEFAULT_K = 5
SNIPPET_LENGTH = 80
# A stored table may say in this column which row represents each text.
FIRST_OF_TEXT = "first_of_text"


def nearest_neighbors(
    questions: DataFrame,
    corpus: DataFrame,
    k: int | Column,
    metric: Metric = Cosine,
    question_keys: Sequence[str] = ("question_id",),
    corpus_keys: Sequence[str] = ("vector_id",),
    within: str | None = None,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Each question's ``k`` nearest corpus rows; ties go to the lower ``corpus_keys``.

    A question only meets rows whose ``embedding`` is as long as its own and, if ``within`` is
    given, that have the same value in that column. Vectors with a null, NaN or infinite value take
    no part, nor do zero vectors in a cosine search. ``k`` may be a column of the questions; below 1
    it gives no hits. The result has the question keys, ``hit_rank`` from 1, the other columns of
    the corpus, and ``score``. Tables that were signed by different encoders are refused.
    """
    require_same_encoder(questions, corpus)
    asked = _select_with_group_key(
        questions, [*question_keys, F.lit(k).alias(K_COLUMN)], within
    ).filter(F.col(K_COLUMN) > 0)
    described = [name for name in corpus.columns if name not in ("embedding", within)]
    scorer = TopKScorer(metric, [*question_keys, K_COLUMN], corpus_keys)

    def schema(carried: Sequence[str]) -> StructType:
        fields = [
            *asked.select(*question_keys, K_COLUMN).schema,
            *corpus.select(*carried).schema,
        ]
        return StructType(fields).add("score", "double")

    def best(candidates: DataFrame) -> DataFrame:
        best_first = F.desc("score") if metric.descending else F.asc("score")
        in_order = Window.partitionBy(*question_keys).orderBy(best_first, *corpus_keys)
        ranked = candidates.withColumn("hit_rank", F.row_number().over(in_order))
        return ranked.filter(F.col("hit_rank") <= F.col(K_COLUMN))

    blocks = count_blocks(asked, limits)
    if within and blocks > 1:
        # Tiles are shuffled, so they carry only keys and vectors. The rest is joined to the hits.
        bare = _select_with_group_key(corpus, corpus_keys, within)
        hits = best(meet_in_tiles(asked, bare, scorer, schema(corpus_keys), limits))
        if len(described) > len(corpus_keys):
            hits = hits.join(corpus.select(*described), list(corpus_keys))
    else:
        rows = _select_with_group_key(corpus, described, within).coalesce(
            limits.scan_tasks
        )
        hits = scan_in_blocks(
            asked, question_keys, blocks, rows, scorer, schema(described), best
        )
    return hits.select(*question_keys, "hit_rank", *described, "score")


def filter_searchable(
    df: DataFrame, text: str, dimensions: int = SENTENCE_DIMENSIONS
) -> DataFrame:
    """The rows that have some text and a vector of the expected length."""
    return filter_by_dimensions(drop_blank_text(df, text), dimensions)


def cosine_top_k(
    questions: DataFrame,
    corpus: DataFrame,
    k: int | Column = DEFAULT_K,
    dimensions: int | None = None,
) -> DataFrame:
    """The comments most similar to each question. Blank texts and damaged vectors are left out.

    Vectors must have ``dimensions`` values: by default as many as the corpus's encoder gives, or
    as the sentence model does if the corpus is not signed.
    """
    dimensions = dimensions or get_signature_dimensions(corpus) or SENTENCE_DIMENSIONS
    asked = filter_searchable(questions, "question", dimensions)
    return nearest_neighbors(
        asked, filter_searchable(corpus, "comment_text", dimensions), k
    )


def retrieve_similar(
    questions: DataFrame, corpus: DataFrame, k: int | Column = 8
) -> DataFrame:
    """Like ``cosine_top_k``, for vectors of any length, and with each stripped text only once.

    A text is represented by its first row among the vectors of the question's length. If that
    row's vector is damaged, the text is not found. A table that has a ``FIRST_OF_TEXT`` column is
    searched where it lies. For any other, the repeats are first found from hashes of the texts.
    """
    texts = _strip_comment_text(corpus)
    if FIRST_OF_TEXT in corpus.columns:
        first_rows = texts.filter(FIRST_OF_TEXT).drop(FIRST_OF_TEXT)
    else:
        first_rows = texts.join(
            broadcast_if_small(_find_duplicate_ids(texts)), "vector_id", "left_anti"
        )
    return nearest_neighbors(drop_blank_text(questions, "question"), first_rows, k)


def nearest_by_distance(
    questions: DataFrame,
    corpus: DataFrame,
    k: int | Column = 3,
    dimensions: int = SENTENCE_DIMENSIONS,
) -> DataFrame:
    """The comments nearest to each question by squared distance. Zero vectors take part."""
    asked = filter_searchable(questions, "question", dimensions)
    return nearest_neighbors(
        asked, filter_searchable(corpus, "comment_text", dimensions), k, SquaredDistance
    )


def dedup_text(corpus: DataFrame) -> DataFrame:
    """The row with the lowest ``vector_id`` of each stripped text, and the text's ``copies``."""
    others = [name for name in corpus.columns if name != "comment_text"]
    first = F.min_by(F.struct(*others), "vector_id").alias("first")
    texts = (
        _strip_comment_text(corpus)
        .groupBy("comment_text")
        .agg(first, F.count("*").alias("copies"))
    )
    return texts.select("first.*", "comment_text", "copies").select(
        *corpus.columns, "copies"
    )


def snippet(text: Column) -> Column:
    """The start of a hit's text, for display."""
    return F.substring(text, 1, SNIPPET_LENGTH)


def similarity_distribution(
    questions: DataFrame,
    corpus: DataFrame,
    k: int = 8,
    dimensions: int = SENTENCE_DIMENSIONS,
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """How each question's cosines with the whole corpus are spread, and the mean of its ``k`` best.

    A ``top_mean`` close to the overall mean shows that search cannot tell comments apart.
    """
    questions = filter_searchable(questions, "question", dimensions)
    asked = _select_with_group_key(questions, ["question_id", F.lit(k).alias(K_COLUMN)])
    searched = _select_with_group_key(
        filter_searchable(corpus, "comment_text", dimensions), []
    )
    figures = "count double, mean double, squares double, lowest double, leading array<double>"
    schema = StructType([asked.schema["question_id"], *StructType.fromDDL(figures)])
    scorer = CosineSummary(["question_id"], k)
    blocks = count_blocks(asked, limits)
    searched = searched.coalesce(limits.scan_tasks)
    return scan_in_blocks(
        asked,
        ["question_id"],
        blocks,
        searched,
        scorer,
        schema,
        lambda parts: _merge_cosine_summaries(parts, k),
    )


def _merge_cosine_summaries(parts: DataFrame, k: int) -> DataFrame:
    """Merge the summaries that the tasks made of each question's cosines."""
    count = F.col("count")
    mean = F.col("mean")
    overall = F.col("overall_mean")
    question = Window.partitionBy("question_id")
    overall_mean = F.sum(count * mean).over(question) / F.sum(count).over(question)
    # The list holds k scores for each task that the question met.
    leading = F.array_remove(F.flatten(F.collect_list("leading")), -math.inf)
    best = F.slice(F.sort_array(leading, asc=False), 1, k)
    squares = F.sum(F.col("squares") + count * (mean - overall) ** 2)
    return (
        parts.withColumn("overall_mean", overall_mean)
        .groupBy("question_id")
        .agg(
            F.sum(count).cast("long").alias("candidates"),
            F.max(overall).alias("mean_similarity"),
            F.sqrt(squares / F.sum(count)).alias("std_similarity"),
            F.min("lowest").alias("min_similarity"),
            F.array_max(best).alias("max_similarity"),
            (F.aggregate(best, F.lit(0.0), lambda a, b: a + b) / F.size(best)).alias(
                "top_mean"
            ),
        )
    )


def _find_duplicate_ids(texts: DataFrame) -> DataFrame:
    """The ids of the rows that have the text and the vector length of an earlier one."""
    digest = F.unhex(F.md5("comment_text")).alias("digest")
    keys = checkpoint_dataframe(
        texts.select("vector_id", digest, embedding_size(texts).alias("dimensions"))
    )
    firsts = keys.groupBy("digest", "dimensions").agg(
        F.min("vector_id").alias("vector_id")
    )
    return checkpoint_dataframe(
        keys.select("vector_id").join(firsts, "vector_id", "left_anti")
    )


def _strip_comment_text(corpus: DataFrame) -> DataFrame:
    with_text = drop_blank_text(corpus, "comment_text")
    return with_text.withColumn("comment_text", strip_space(F.col("comment_text")))


def _select_with_group_key(
    df: DataFrame, keep: Sequence[Column | str], within: str | None = None
) -> DataFrame:
    """Some columns, the vector, and its group: what a question and a row must share to meet."""
    parts = [F.nullif(embedding_size(df), F.lit(0)).cast("string")]
    if within:
        parts += [F.lit(" "), F.col(within).cast("string")]
    return df.select(*keep, F.concat(*parts).alias(GROUP), "embedding").dropna(
        subset=GROUP
    )
