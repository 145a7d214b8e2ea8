"""Queries that build, search and diagnose embedded corpora."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import COMMENT, VIDEO
from echoreel.functions.vectors import SENTENCE_DIMENSIONS
from echoreel.jobs import corpus, vector_index, warehouse
from echoreel.jobs.answers import candidates_from_table
from echoreel.models.encoders import HashingEncoder
from echoreel.operators import embedding, geometry, search
from echoreel.operators.clustering import Clustering, fit_clusters, cluster_examples
from echoreel.operators.curation import get_current_records
from echoreel.plans.inputs import (
    comment_counts,
    load_questions_and_vectors,
    save_current_corpus,
    get_sentence_encoder,
    load_text_questions,
    register_vector_table,
    load_videos_and_comments,
    allocate_warehouse_tables,
)
from echoreel.session import new_scratch_path
from echoreel.sources.runs import list_runs
from echoreel.sources.tables import load_raw, load_table
from echoreel.sources.versioned import save_snapshot


def build_comment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and embed the current comments, then return the saved search corpus."""
    return corpus.load_corpus(
        spark, save_current_corpus(spark, data_dir, HashingEncoder())
    )


def refresh_corpus_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the corpus from earlier runs, refresh it with the latest, and return the changes."""
    path = new_scratch_path(spark, "corpus")
    raw_videos = load_raw(spark, data_dir, VIDEO)
    raw_comments = load_raw(spark, data_dir, COMMENT)
    is_earlier_run = ~F.col("run_id").isin(list_runs(raw_videos, raw_comments)[-1:])
    earlier_videos = get_current_records(raw_videos.filter(is_earlier_run), VIDEO)
    earlier_comments = get_current_records(raw_comments.filter(is_earlier_run), COMMENT)
    counts = comment_counts(spark, data_dir)
    corpus.build_comment_corpus(earlier_videos, earlier_comments, path, counts=counts)
    actions = corpus.refresh_corpus(
        *load_videos_and_comments(spark, data_dir), path, counts=counts
    )
    return actions.join(
        corpus.load_corpus(spark, path).drop("embedding"), "comment_id", "left"
    )


def build_warehouse_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed lightly cleaned comments, write both warehouse tables, and return the array table."""
    videos, comments = load_videos_and_comments(spark, data_dir)
    return warehouse.build_warehouse_embeddings(
        videos, comments, *allocate_warehouse_tables(spark)
    ).table


def wide_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stored vectors to a wide table (one column per dimension), then to an array table."""
    vectors = _load_sentence_vectors(spark, data_dir).select(
        "vector_id", "comment_text", "embedding"
    )
    return warehouse.replace_vector_tables(
        vectors, SENTENCE_DIMENSIONS, *allocate_warehouse_tables(spark)
    )


def dedup_corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate stored comments by text, keeping the first row and an occurrence count."""
    texts = _load_comment_vectors(spark, data_dir).select(
        "vector_id", "video_id", "comment_text"
    )
    return search.dedup_text(texts)


def normalize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the valid stored vectors and include their original norms."""
    vectors = _load_comment_vectors(spark, data_dir).select("vector_id", "embedding")
    return embedding.normalize_vectors(vectors, SENTENCE_DIMENSIONS)


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five comments per question by cosine similarity, with video metadata."""
    hits = search.cosine_top_k(*load_questions_and_vectors(spark, data_dir))
    similarity = F.round("score", 4).alias("similarity")
    return hits.select(
        "question_id",
        "hit_rank",
        "vector_id",
        similarity,
        "video_id",
        "title",
        "comment_text",
    )


def retrieve_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each question's eight most similar distinct texts from the named vector table."""
    questions = load_table(spark, data_dir, "search_questions")
    candidates = candidates_from_table(
        questions, register_vector_table(spark, data_dir)
    )
    return search.retrieve_similar(questions, candidates).select(
        "question_id",
        "hit_rank",
        "vector_id",
        F.round("score", 6).alias("score"),
        search.snippet(F.col("comment_text")).alias("snippet"),
    )


def nearest_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the vectors as an index and search it for each question's three nearest neighbors."""
    questions, vectors = load_questions_and_vectors(spark, data_dir)
    entries = search.filter_searchable(vectors, "comment_text").drop(
        "video_id", "title"
    )
    index = save_snapshot(
        embedding.pack_vectors(entries), new_scratch_path(spark, "index")
    )
    hits = search.nearest_by_distance(questions, index)
    distance = F.col("score").alias("distance")
    return hits.select("question_id", "hit_rank", "vector_id", distance, "comment_text")


def approx_nearest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an IVF index and probe a few cells for each question's five nearest neighbors."""
    questions, vectors = load_questions_and_vectors(spark, data_dir)
    path = new_scratch_path(spark, "vector_index")
    entries = search.filter_searchable(vectors, "comment_text").select(
        "vector_id", "embedding"
    )
    vector_index.build_vector_index(entries, path)
    hits = vector_index.search_vector_index(
        search.filter_searchable(questions, "question"), path
    )
    return hits.withColumnRenamed("score", "similarity")


def semantic_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed comments and text questions with the same encoder, then run a similarity search.

    ``matched_by`` indicates whether matching was semantic (sentence model configured) or lexical.
    """
    encoder = get_sentence_encoder(spark)
    path = save_current_corpus(spark, data_dir, encoder)
    hits = corpus.search_corpus(
        load_text_questions(spark, data_dir), path, encoder, _top_k_or_default()
    )
    matched_by = F.lit("wording" if isinstance(encoder, HashingEncoder) else "meaning")
    return hits.withColumnRenamed("score", "similarity").withColumn(
        "matched_by", matched_by
    )


def search_saved_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and search the corpus, returning hits with their question and comment embeddings."""
    encoder = get_sentence_encoder(spark)
    questions = load_text_questions(spark, data_dir)
    path = save_current_corpus(spark, data_dir, encoder)
    hits = corpus.search_corpus(
        questions, path, encoder, _top_k_or_default(), with_vectors=True
    )
    similarity = F.round("score", 4).alias("similarity")
    output_cols = (
        "comment_id",
        "video_id",
        "title",
        "clean_text",
        "question_vector",
        "embedding",
    )
    return hits.select("question_id", "hit_rank", similarity, *output_cols)


def embedding_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validity and anisotropy (directional collapse) metrics for the stored vectors."""
    return geometry.embedding_health(_load_comment_vectors(spark, data_dir))


def embedding_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by the top ten principal components of the stored vectors."""
    return geometry.principal_components(_load_comment_vectors(spark, data_dir))


def similarity_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each question's top hit scores with its overall similarity distribution."""
    return search.similarity_distribution(*load_questions_and_vectors(spark, data_dir))


def cluster_comment_vectors(
    spark: SparkSession, data_dir: str, clusters: int = 20
) -> DataFrame:
    """Cluster the stored comment vectors and save the centroids for assigning future comments."""
    vectors = _load_sentence_vectors(spark, data_dir)
    path = new_scratch_path(spark, "themes")
    fit_clusters(vectors, clusters).save(spark, path)
    return Clustering.load(spark, path).assign(vectors, keep=["vector_id"])


def comment_theme_examples(
    spark: SparkSession, data_dir: str, clusters: int = 20
) -> DataFrame:
    """Return the three most representative comments in each cluster."""
    vectors = _load_sentence_vectors(spark, data_dir)
    return cluster_examples(vectors, fit_clusters(vectors, clusters))


def _top_k_or_default() -> Column:
    return F.coalesce("top_k", F.lit(search.DEFAULT_K))


def _load_comment_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "comment_vectors")


def _load_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return embedding.filter_by_dimensions(
        _load_comment_vectors(spark, data_dir), SENTENCE_DIMENSIONS
    )
