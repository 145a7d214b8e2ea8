"""Co-locate questions and corpus rows in tasks without materializing their cross join.

Questions are broadcast in blocks of bounded size, so the corpus is scanned without a shuffle. When
there are many questions, each limited to one corpus group, both can instead be cogrouped in tiles.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoreel.operators.embedding import embedding_size
from echoreel.operators.frames import empty_dataframe
from echoreel.operators.matrices import slice_batches
from echoreel.operators.scoring import GROUP, K_COLUMN
from echoreel.session import materialize, new_scratch_path

BlockScorer = Callable[[pa.Table, Iterable[pa.RecordBatch]], pa.Table | None]

_TILE_KEYS = ["slot", "band", "stripe"]


@dataclass(frozen=True)
class SearchLimits:
    """Limits on the memory usage of a search task. They do not affect the result.

    Attributes:
        broadcast_values: Approximate maximum number of vector elements per question block.
        broadcast_hits: Approximate maximum number of hits a task keeps per question block.
        scan_tasks: Maximum number of tasks whose hits are merged for a broadcast question.
        tile_questions: Average number of questions per tile.
        tile_vectors: Average number of corpus rows per tile.
        slots: Number of hash buckets for groups. Each bucket is tiled according to its size.
    """

    broadcast_values: int = 8_000_000
    broadcast_hits: int = 100_000
    scan_tasks: int = 20_000
    tile_questions: int = 2_048
    tile_vectors: int = 32_768
    slots: int = 65_536


def count_blocks(questions: DataFrame, limits: SearchLimits) -> int:
    """Return the number of question blocks needed to fit the broadcast limits, or 0 if empty."""
    total_values, total_hits = questions.agg(
        F.sum(embedding_size(questions)), F.sum(K_COLUMN)
    ).first()
    if not total_values:
        return 0
    return math.ceil(
        max(total_values / limits.broadcast_values, total_hits / limits.broadcast_hits)
    )


def scan_in_blocks(
    questions: DataFrame,
    keys: Sequence[str],
    num_blocks: int,
    corpus: DataFrame,
    scorer: BlockScorer,
    schema: StructType,
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run ``scorer`` over the corpus for each question block and ``merge`` the per-task results.

    Questions are hash-partitioned into blocks by ``keys``. Each block's merged result is written
    before the next block is broadcast, so only one block is held in memory at a time.
    """
    spark, schema = questions.sparkSession, schema.toNullable()

    def broadcast_block(block: DataFrame) -> Broadcast:
        # Combine chunks up front so that tasks do not make a second copy by concatenating them.
        return spark.sparkContext.broadcast(block.toArrow().combine_chunks())

    def scan_corpus(questions_bc: Broadcast) -> DataFrame:
        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if scored := scorer(questions_bc.value, batches):
                yield from slice_batches(scored.to_batches())

        return merge(corpus.mapInArrow(score_partition, schema))

    if num_blocks == 0:
        return merge(empty_dataframe(spark, schema))
    if num_blocks == 1:
        return scan_corpus(broadcast_block(questions))
    questions = materialize(questions, "questions")
    output_dir = new_scratch_path(spark, "hits")
    for block_id in range(num_blocks):
        block = questions.filter(
            F.pmod(F.xxhash64(*keys), F.lit(num_blocks)) == block_id
        )
        questions_bc = broadcast_block(block)
        scan_corpus(questions_bc).write.parquet(f"{output_dir}/{block_id}")
        questions_bc.destroy()
    return spark.read.parquet(output_dir, recursiveFileLookup=True)


def meet_in_tiles(
    questions: DataFrame,
    corpus: DataFrame,
    scorer: BlockScorer,
    schema: StructType,
    limits: SearchLimits,
) -> DataFrame:
    """Cogroup questions and corpus rows into tiles and run ``scorer`` on each tile.

    Each hash bucket (``slot``) is split into question partitions (``band``) and corpus partitions
    (``stripe``), with one tile per combination. A small group fits in one tile with no replication;
    a large group is spread across many tasks.
    """
    slot = F.pmod(F.xxhash64(GROUP), F.lit(limits.slots)).alias("slot")

    def count_partitions(
        df: DataFrame, rows_per_partition: int, axis: str
    ) -> DataFrame:
        return df.groupBy(slot).agg(
            F.ceil(F.count("*") / rows_per_partition).alias(f"{axis}s")
        )

    band_counts = count_partitions(questions, limits.tile_questions, "band")
    # Small enough to broadcast: at most one row per slot.
    grid = F.broadcast(
        band_counts.join(
            count_partitions(corpus, limits.tile_vectors, "stripe"), "slot"
        )
    )

    def group_by_tile(df: DataFrame, hash_axis: str, replica_axis: str) -> GroupedData:
        row_hash = F.xxhash64(*(name for name in df.columns if name != "embedding"))
        return (
            df.select("*", slot)
            .join(grid, "slot")
            .withColumn(hash_axis, F.pmod(row_hash, F.col(f"{hash_axis}s")))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_axis}s") - 1)),
            )
            .select(*df.columns, *_TILE_KEYS)
            .groupBy(*_TILE_KEYS)
        )

    def score_tile(question_rows: pa.Table, corpus_rows: pa.Table) -> pa.Table:
        scored = (
            scorer(question_rows, corpus_rows.drop_columns(_TILE_KEYS).to_batches())
            if len(question_rows)
            else None
        )
        return scored or pa.table({})

    tiles = group_by_tile(questions, "band", "stripe").cogroup(
        group_by_tile(corpus, "stripe", "band")
    )
    return tiles.applyInArrow(score_tile, schema.toNullable())
