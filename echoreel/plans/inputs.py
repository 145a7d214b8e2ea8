"""Input tables and models shared by the named queries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from echoreel.datasets import COMMENT, VIDEO, Dataset
from echoreel.jobs.corpus import build_comment_corpus
from echoreel.models import Analyzer, Encoder, named_model
from echoreel.models.analyzers import analyze_by_script
from echoreel.models.encoders import HashingEncoder, OnnxSentenceEncoder
from echoreel.operators.curation import curate, get_current_records
from echoreel.session import new_scratch_path
from echoreel.sources.catalog import create_scratch_database
from echoreel.sources.guides import rows_to_documents
from echoreel.sources.tables import load_raw, load_repartitioned, load_table

logger = logging.getLogger(__name__)

# Spark config key for the directory of a pretrained sentence embedding model.
SENTENCE_MODEL_SETTING = "spark.echoreel.sentenceModel"
# Spark config key for a morphological analyzer, specified as ``package.module:name``.
ANALYZER_SETTING = "spark.echoreel.analyzer"


def curated(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Load a dataset and curate each run independently."""
    return curate(load_raw(spark, data_dir, dataset), dataset)


def load_current(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Load a dataset deduplicated to one row per ID across all runs."""
    return get_current_records(load_raw(spark, data_dir, dataset), dataset)


def load_videos_and_comments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the current video and comment records."""
    return load_current(spark, data_dir, VIDEO), load_current(spark, data_dir, COMMENT)


def comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw comments per video to detect skewed keys. Reads one column and skips curation."""
    return load_raw(spark, data_dir, COMMENT).groupBy("video_id").count()


def save_current_corpus(spark: SparkSession, data_dir: str, encoder: Encoder) -> str:
    """Save the search corpus of current comments to a new scratch directory and return its path."""
    path = new_scratch_path(spark, "corpus")
    counts = comment_counts(spark, data_dir)
    build_comment_corpus(
        *load_videos_and_comments(spark, data_dir), path, encoder, counts=counts
    )
    return path


def allocate_warehouse_tables(spark: SparkSession) -> tuple[str, str]:
    """Create a scratch database and return qualified names for the wide and array vector tables."""
    database = create_scratch_database(spark, "warehouse")
    return f"{database}.vectors_wide", f"{database}.vectors"


def load_guide_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all guide rows as text documents."""
    return rows_to_documents(
        load_repartitioned(spark, data_dir, "guide_rows", "row_id")
    )


def load_questions_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the embedded analyst questions and the stored comment embeddings."""
    questions = load_table(spark, data_dir, "search_questions")
    return questions, load_table(spark, data_dir, "comment_vectors")


def load_text_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the analyst questions as raw text, without embeddings."""
    return load_table(spark, data_dir, "search_questions").drop("embedding")


def register_vector_table(spark: SparkSession, data_dir: str) -> str:
    """Register the comment embeddings as a temp view that stands in for a warehouse table."""
    view_name = "echoreel_comment_vectors"
    load_table(spark, data_dir, "comment_vectors").createOrReplaceTempView(view_name)
    return view_name


def get_sentence_encoder(spark: SparkSession) -> Encoder:
    """Return the configured sentence encoder, falling back to the model-free hashing encoder."""
    if model_dir := spark.conf.get(SENTENCE_MODEL_SETTING, None):
        return OnnxSentenceEncoder(model_dir)
    logger.warning(
        "%s is not set; matching by wording, not meaning.", SENTENCE_MODEL_SETTING
    )
    return HashingEncoder()


def get_word_analyzer(spark: SparkSession) -> Analyzer:
    """Return the configured analyzer, falling back to dictionary-free tokenization by script."""
    if import_path := spark.conf.get(ANALYZER_SETTING, None):
        return named_model(import_path)
    logger.warning(
        "%s is not set; words end where the script changes.", ANALYZER_SETTING
    )
    return analyze_by_script
