"""Mix corpus sources to target weights, using shuffled blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. A schedule assigns a block to each
slot of each output shard, and the two are joined on block index. Blocks are stored as document
spans until text is requested, so planning a mix shuffles no text. No step groups by source alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.json_values import evaluate_once
from echoreel.llm.arrays import counts_to_offsets
from echoreel.llm.mix_schedule import capped_shares, schedule
from echoreel.llm.tables import (
    unique_column_name,
    deduplicate_by_key,
    skew_safe_join,
    with_offsets,
)
from echoreel.llm.texts import WHITE_SPACE, WORD_PATTERN
from echoreel.session import materialize

BLOCK_WORDS = 128
SHARD_BLOCKS = 8_192
# Maximum number of sources to broadcast. Above this, a skew-safe join is used instead.
BROADCAST_SOURCES = 10_000

# A mapping from source to weight, or a function from all sources (sorted, nulls last) to weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class Mix:
    """A sampling plan for mixing ``docs``.

    ``sizes`` has each ``doc_id`` with its ``size``, ``source_size`` and its source's ``target``, in
    words. Each row of ``spans`` maps ``words`` words of ``doc_id``, starting at ``first_word``, to
    word offset ``place`` of the block at ``shard`` and ``slot``, for one ``epoch`` of the source.
    """

    docs: DataFrame
    sizes: DataFrame
    spans: DataFrame

    def report(self) -> DataFrame:
        """Return ``sizes`` with the word count ``taken`` from each document, including repeats."""
        sampled_counts = self.spans.groupBy("doc_id").agg(F.sum("words").alias("taken"))
        return self.sizes.join(sampled_counts, "doc_id", "left").fillna(0, "taken")

    def documents(self) -> DataFrame:
        """Return each row of ``docs`` once per epoch that samples it, with the sampled text."""
        epoch_spans = self.spans.groupBy("doc_id", "epoch").agg(
            F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("spans")
        )
        spans_col = unique_column_name(self.docs, "readings")
        epoch_spans = epoch_spans.groupBy("doc_id").agg(
            F.collect_list("spans").alias(spans_col)
        )

        def build_epoch_texts(words: Column) -> Column:
            def concat_spans(spans: Column) -> Column:
                return F.array_join(
                    F.transform(spans, lambda span: _excerpt(words, span)), ""
                )

            return F.transform(spans_col, concat_spans)

        # Build a hash table on the smaller side to avoid sorting the texts.
        joined = self.docs.join(epoch_spans.hint("shuffle_hash"), "doc_id")
        return joined.withColumn(
            "text",
            F.explode(evaluate_once(_words_with_whitespace(), build_epoch_texts)),
        ).drop(spans_col)

    def blocks(self) -> DataFrame:
        """Return one row per block, with its ``shard``, ``slot``, ``doc_ids`` and ``texts``."""
        span = F.struct("shard", "slot", "place", "first_word", "words")
        spans = self.spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))

        def add_span_text(words: Column) -> Column:
            return F.transform(
                "spans", lambda span: span.withField("part", _excerpt(words, span))
            )

        return (
            self.docs.select("doc_id", "text")
            .join(spans, "doc_id")
            .select(
                "doc_id",
                F.inline(evaluate_once(_words_with_whitespace(), add_span_text)),
            )
            .groupBy("shard", "slot")
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "doc_id", "part"))).alias(
                    "parts"
                )
            )
            .select("shard", "slot", "parts.doc_id", "parts.part")
            .toDF("shard", "slot", "doc_ids", "texts")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_ratio: float = 1.0,
    most_epochs: int = 4,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``total_ratio`` times the corpus word count, allocated by ``weights``.

    Each source is capped at ``most_epochs`` epochs, and any shortfall is redistributed to the
    others by weight. Sources missing from ``weights`` are not sampled. The plan depends only on the
    rows and ``seed``, not on row order or partitioning. There is no limit on the number of sources,
    but their names and totals are collected to the driver, where ``weights`` is applied.

    A null ``source`` is treated as a separate source. Null or blank texts have size 0 and are never
    sampled, and long texts span multiple blocks. Rows with a null id are dropped, and duplicate ids
    keep the greatest text. Other columns do not affect the plan. Empty input yields an empty mix.
    """
    docs = deduplicate_by_key(docs)
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = docs.select(
        "doc_id", F.col("source").cast("string"), word_count.alias("size")
    )
    doc_sizes = materialize(doc_sizes, "word_counts")
    sources = _compute_source_targets(doc_sizes, weights, total_ratio, most_epochs)
    doc_sizes = _join_sources(doc_sizes, sources)

    sizes_and_targets = sources["source_size"].to_numpy(), sources["target"].to_numpy()
    slots = schedule(
        docs.sparkSession, *sizes_and_targets, block_words, shard_blocks, seed
    )
    # Force a sort-merge join: Spark would size the slots by their few input rows and broadcast them.
    spans = slots.hint("merge").join(
        _pack_blocks(doc_sizes, block_words, seed), ["source_no", "block"]
    )
    return Mix(
        docs,
        doc_sizes.select("doc_id", "size", "source_size", "target"),
        spans.drop("source_no", "block"),
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, total_ratio: float, most_epochs: int
) -> pa.Table:
    """Return each source's ``name``, index, size, starting word offset and target word count."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.toArrow().sort_by("source")
    names = totals["source"].to_pylist()
    sizes = totals["size"].to_numpy()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    return pa.table(
        {
            "name": totals["source"],
            "source_no": np.arange(len(names)),
            "source_size": sizes,
            "source_start": counts_to_offsets(sizes)[:-1],
            "target": capped_shares(
                total_ratio * sizes.sum(), source_weights, most_epochs * sizes
            ),
        }
    )


def _join_sources(doc_sizes: DataFrame, sources: pa.Table) -> DataFrame:
    """Join each document to its row in ``sources``."""
    sources_df = doc_sizes.sparkSession.createDataFrame(sources)
    if len(sources) <= BROADCAST_SOURCES:
        return doc_sizes.join(
            F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
        )
    # Wrap the join key in an array to make the comparison null-safe.
    sources_df = materialize(sources_df, "sources").withColumn("key", F.array("name"))
    joined = skew_safe_join(
        doc_sizes.withColumn("key", F.array("source")), sources_df, ["key"], ["doc_id"]
    )
    return materialize(joined.drop("key"), "sourced_counts")


def _pack_blocks(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack each source's documents into blocks, returning one span per document and ``block``."""
    shuffled = doc_sizes.filter("size > 0").withColumn(
        "turn", F.xxhash64(F.lit(seed), "doc_id")
    )
    shuffled = shuffled.select("source_no", "turn", "doc_id", "size", "source_start")
    doc_offsets = with_offsets(
        shuffled, ["source_no", "turn", "doc_id"], offset=F.col("size")
    )
    doc_offsets = doc_offsets.withColumn(
        "start", F.col("offset") - F.col("source_start")
    )
    doc_offsets = doc_offsets.withColumn("end", F.col("start") + F.col("size"))
    blocks = F.expr(
        f"sequence(start div {block_words:d}, (end - 1) div {block_words:d})"
    )
    block_start = F.col("block") * block_words
    span_start = F.greatest("start", block_start)
    span_end = F.least("end", block_start + block_words)
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "source_no",
        "block",
        (span_start - block_start).alias("place"),
        "doc_id",
        (span_start - F.col("start")).cast("int").alias("first_word"),
        (span_end - span_start).cast("int").alias("words"),
    )


def _words_with_whitespace() -> Column:
    """Split ``text`` into words, keeping whitespace so that concatenating them restores the text."""
    pattern = f"(?:^[{WHITE_SPACE}]++)?{WORD_PATTERN}[{WHITE_SPACE}]*"
    return F.regexp_extract_all("text", F.lit(pattern), 0)


def _excerpt(words: Column, span: Column) -> Column:
    return F.array_join(F.slice(words, span["first_word"] + 1, span["words"]), "")
