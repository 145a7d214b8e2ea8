"""Queries that run each corpus operator with its production settings on a data directory.

The directory contains the ``documents``, ``labels`` and ``embeddings`` tables.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.llm.embedding_dedup import dedup_embeddings
from echoreel.llm.jaccard_join import similar_documents
from echoreel.llm.line_dedup import dedup_lines
from echoreel.llm.mixing import Mix, mix_sources
from echoreel.llm.neighbours import build_code_index, search_code_index
from echoreel.llm.pieces import PieceModel, encode_pieces
from echoreel.llm.secret_scan import DETECTORS, OPAQUE, PLAIN_DETECTORS, scan_secrets
from echoreel.llm.sharding import assign_shards
from echoreel.llm.tables import deduplicate_by_key
from echoreel.llm.token_counts import WordPieceAutomaton, count_tokens
from echoreel.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_from_labels,
    score_toxicity,
)
from echoreel.session import materialize
from echoreel.sources.tables import load_repartitioned, load_table

NEIGHBOURS = 20
QUERY_EVERY = 20
SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5
MIX_EPOCHS = 2


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents outside the holdout split."""
    return fit_from_labels(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix that assigns ``SOURCE_WEIGHTS`` round-robin to the sorted sources."""
    return mix_sources(
        docs,
        lambda names: list(islice(cycle(SOURCE_WEIGHTS), len(names))),
        MIX_RATIO,
        MIX_EPOCHS,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    model = fit_toxicity(spark, _load_documents(spark, data_dir), data_dir)
    return score_toxicity(_load_repartitioned_texts(spark, data_dir), model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.to_json("toxic_spans").alias("spans"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials, treating each source as an owner and text as a repository.

    A span covers the full match, so for an assignment it runs from the keyword through the value.
    """
    docs = load_repartitioned(spark, data_dir, "documents", "doc_id")
    scanned_docs = scan_secrets(
        docs, owner=F.col("source"), repository=F.xxhash64("text")
    )

    def count_findings(field: str, value: str) -> Column:
        matches = F.filter("findings", lambda finding: finding[field] == value)
        return F.size(matches).cast("long").alias(f"n_{value}")

    def build_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        order = F.array_position(F.lit([detector.kind for detector in DETECTORS]), kind)
        return F.struct(
            start, order, F.concat_ws(":", kind, start, finding["end"]).alias("text")
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(findings, build_span))["text"], ","
        )

    plain_findings = F.filter(
        "findings", lambda finding: finding["kind"] != OPAQUE.kind
    )
    return scanned_docs.select(
        "doc_id",
        *(count_findings("kind", detector.kind) for detector in PLAIN_DETECTORS),
        F.sha2(format_spans(plain_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    vectors = load_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return search_code_index(build_code_index(vectors), queries, NEIGHBOURS)


def sampled_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids with BPE-dropout, and whether they round-trip."""
    encoded = encode_pieces(
        _load_repartitioned_texts(spark, data_dir), PieceModel.load()
    )
    n_pieces = F.array_size("piece_ids").cast("long").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "lossless", "piece_ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the standard mix, with its source's target."""
    return standard_mix(_load_documents(spark, data_dir)).report()


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    automaton = WordPieceAutomaton.from_sentencepiece()
    return count_tokens(_load_repartitioned_texts(spark, data_dir), automaton).drop(
        "text"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line blocks duplicated from earlier documents, and count the removed lines."""
    deduplicated = dedup_lines(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed")
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by source, language and size."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata = deduplicate_by_key(_load_documents(spark, data_dir)).select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        "source",
        "lang",
    )
    metadata = materialize(metadata, "document_sizes")
    sharded = metadata.join(
        assign_shards(metadata, ["source", "lang", "size"], SHARDS), "doc_id"
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a five-word shingle Jaccard similarity of at least 0.75."""
    return similar_documents(_load_documents(spark, data_dir))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, component and keep flag at cosine similarity >= 0.95."""
    return dedup_embeddings(load_table(spark, data_dir, "embeddings"))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def _load_repartitioned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "documents", "doc_id").select(
        "doc_id", "text"
    )
