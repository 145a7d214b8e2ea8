"""Prepare training tokens from raw documents: filter, deduplicate, mix and tokenize.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
directory, so losing an executor never requires recomputing more than one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.llm.jaccard_join import drop_near_duplicates
from echoreel.llm.line_dedup import dedup_lines
from echoreel.llm.pieces import PieceModel, encode_pieces
from echoreel.llm.queries import fit_toxicity, standard_mix
from echoreel.llm.tables import unique_column_name
from echoreel.llm.texts import WORD_PATTERN
from echoreel.llm.toxicity import drop_toxic
from echoreel.session import build_session, materialize
from echoreel.sources.tables import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which the tagger finds a toxic span. Null and empty texts are kept."""
    return drop_toxic(docs, fit_toxicity(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line blocks seen in earlier documents, and drop documents this leaves with no words."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = dedup_lines(docs, removed_column=removed_col)
    should_keep = (F.size(removed_col) == 0) | F.col("text").rlike(WORD_PATTERN)
    return _refresh_char_counts(deduped_df.filter(should_keep), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Null and blank texts are all kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row each time the source mix samples a document, with the selected text blocks."""
    return _refresh_char_counts(standard_mix(docs).documents(), docs)


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its piece IDs using merge dropout, verified by round-trip decoding."""
    return encode_pieces(docs, PieceModel.load()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_counts(updated_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` and conform the result to the schema of ``docs``."""
    return updated_df.withColumn("n_chars", F.length("text")).to(
        docs.schema.toNullable()
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
