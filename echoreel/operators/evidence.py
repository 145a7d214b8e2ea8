"""Verification of the quotes that a model cited as evidence against the collected comments."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.numbers import or_zero
from echoreel.functions.text import clean_text_strict
from echoreel.operators.frames import union_by_name
from echoreel.operators.joins import salted_join
from echoreel.session import materialize

BLOCK_BYTES = 64 * 2**20
# Approximate overhead per quote in the broadcast tables, excluding its text.
_ENTRY_BYTES = 96


def verify_evidence(
    faqs: DataFrame, corpus: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Match each string in the FAQs' ``evidence`` to the corpus comments that contain it.

    Each ``quote`` is cleaned like a comment. Its ``status`` is ``empty``, ``whole`` for an exact
    match, ``excerpt`` for a substring match, or ``not_found`` if the model fabricated or altered
    it. ``comment_id`` and ``video_id`` identify the first of the ``matching_comments``.

    Quotes are matched in blocks of about ``block_bytes``; block size does not affect the result.
    """
    quotes = faqs.select("reply_id", "faq_no", F.posexplode("evidence")).select(
        "reply_id",
        "faq_no",
        (F.col("pos") + 1).alias("evidence_no"),
        clean_text_strict(F.col("col")).alias("quote"),
    )
    quotes = materialize(quotes, "quotes")
    texts = corpus.groupBy(F.col("clean_text").alias("text")).agg(
        F.count("*").alias("copies"),
        F.min(F.struct("comment_id", "video_id")).alias("first"),
    )
    # Use a numeric surrogate key: min over it needs no sort, but min over ids sorts all matches.
    texts = texts.orderBy("first.comment_id", "first.video_id")
    texts = materialize(
        texts.withColumn("text_no", F.monotonically_increasing_id()), "texts"
    )
    matches = union_by_name(
        _aggregate_quote_matches(block, texts)
        for block in _split_quotes_into_blocks(quotes, block_bytes)
    )
    matches = matches.join(texts.select("text_no", "first"), "text_no")
    status = (
        F.when(F.col("quote") == "", "empty")
        .when(F.col("is_whole"), "whole")
        .when(~F.col("is_whole"), "excerpt")
        .otherwise("not_found")
    )
    return salted_join(quotes, matches, ["quote"], ["reply_id"], "left").select(
        *quotes.columns,
        status.alias("status"),
        or_zero("matching_comments").alias("matching_comments"),
        "first.*",
    )


def join_on_substring(quotes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each row of ``texts`` to every distinct, non-empty ``quote`` that it contains.

    The quotes are broadcast, so the texts are not shuffled. At each position in a text, the first
    character gives the prefix widths, all powers of two, to look up. Each prefix then gives the
    lengths, below twice its width, of the quotes that start with it. The work per position thus
    depends on the number of distinct lengths, not the number of quotes. Hashes only select
    candidates: a match is kept only at the quote's first actual occurrence in the text.
    """
    start = F.col("start")
    width = F.col("width")
    length = F.col("length")

    def hash_substring(size: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        return F.xxhash64(F.col("points").substr(4 * start - 3, 4 * size))

    initial_hash = hash_substring(F.lit(1))
    prefix_hash = hash_substring(width)
    full_hash = hash_substring(length)
    patterns = (
        quotes.distinct()
        .filter(F.col("quote") != "")
        .withColumns(
            {
                "points": F.encode("quote", "UTF-32"),
                "start": F.lit(1),
                "length": F.length("quote"),
                "width": F.pow(2, F.length(F.bin(F.length("quote"))) - 1).cast("int"),
            }
        )
    )
    widths = patterns.groupBy(initial_hash.alias("initial")).agg(
        F.collect_set(width).alias("widths")
    )
    lengths = patterns.groupBy(prefix_hash.alias("opening")).agg(
        F.collect_set(length).alias("lengths")
    )
    quote_hashes = patterns.select(full_hash.alias("whole"), "quote")
    remaining_chars = F.col("size") - start + 1
    return (
        texts.withColumns(
            {"points": F.encode("text", "UTF-32"), "size": F.length("text")}
        )
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size"))))
        .join(F.broadcast(widths), initial_hash == F.col("initial"))
        .withColumn("width", F.explode("widths"))
        .filter(width <= remaining_chars)
        .join(F.broadcast(lengths), prefix_hash == F.col("opening"))
        .withColumn("length", F.explode("lengths"))
        .filter(length.between(width, F.least(2 * width - 1, remaining_chars)))
        .join(F.broadcast(quote_hashes), full_hash == F.col("whole"))
        .filter(F.instr("text", F.col("quote")) == start)
        .select(*texts.columns, "quote")
    )


def _split_quotes_into_blocks(evidence: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Range-partition the distinct quotes into blocks, so each block matches few text positions."""
    quotes = evidence.select("quote").distinct()
    total_bytes = (
        quotes.agg(F.sum(F.octet_length("quote") + _ENTRY_BYTES)).first()[0] or 0
    )
    if total_bytes <= block_bytes:
        return [quotes]
    num_blocks = math.ceil(total_bytes / block_bytes)
    partitioned = quotes.repartitionByRange(num_blocks, "quote").withColumn(
        "block", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "quote_blocks")
    return [
        partitioned.filter(F.col("block") == i).drop("block") for i in range(num_blocks)
    ]


def _aggregate_quote_matches(quotes: DataFrame, texts: DataFrame) -> DataFrame:
    """Count matching comments per quote using partial aggregation, and materialize the block."""
    is_exact_match = F.octet_length("text") == F.octet_length("quote")
    match_counts = (
        join_on_substring(quotes, texts)
        .groupBy("quote")
        .agg(
            F.sum("copies").alias("matching_comments"),
            F.min("text_no").alias("text_no"),
            F.bool_or(is_exact_match).alias("is_whole"),
        )
    )
    return materialize(match_counts, "holders")
