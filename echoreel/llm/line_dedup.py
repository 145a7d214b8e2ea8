"""Line-level deduplication: remove blocks of lines that appear in an earlier document.

Candidate pairs are found by joining on the hashes of *seeds* (long lines, or short lines combined
with their neighbours), and each pair is aligned with patience diff. Only hashes are joined; the
texts are read once for hashing and once to remove lines.
Pairs are grouped by their longer document (``host``) and the shorter ones (``guest``) are batched,
so a long document with many matches is not shuffled or read once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.json_values import evaluate_once
from echoreel.llm.line_runs import LineRuns
from echoreel.llm.patience import IndexedSequence, common_blocks
from echoreel.llm.tables import deduplicate_by_key, skew_safe_join
from echoreel.llm.texts import WHITE_SPACE
from echoreel.session import materialize

BLOCK_BYTES = 32

# Target number of guest lines per alignment batch. The host's line count is used if it is larger.
_LINES_PER_BATCH = 2_000


def dedup_lines(
    docs: DataFrame,
    *,
    block_bytes: int = BLOCK_BYTES,
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Remove duplicate blocks from the documents and list the zero-based line numbers removed.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Documents are
    ordered by ``doc_id``, and each is aligned with the earliest document containing each of its
    seeds, regardless of seed frequency. Every block of at least ``block_bytes`` found in an earlier
    document is removed, regardless of its order or repetition in either document. A duplicate block
    that spans the whole document is removed at any size.

    Later documents never affect an earlier one's result. A line is never removed from the earliest
    document containing it, so every line remains in the corpus. Blocks repeated only within a
    single document are kept.

    Texts are never truncated for alignment. Null and blank texts are unchanged, and a full
    duplicate becomes empty. Rows with a null id are dropped, and duplicate ids resolve to the
    greatest text. Other columns pass through, but ``removed_column`` is overwritten. Empty input
    produces empty output.
    """
    docs = deduplicate_by_key(docs).drop(removed_column)
    line_hashes = materialize(_hash_lines(docs), "line_hashes")
    pairs = _find_candidate_pairs(line_hashes, block_bytes)
    removals = _find_duplicate_lines(
        _build_alignment_batches(materialize(pairs, "overlaps"), line_hashes),
        block_bytes,
    )
    removals = materialize(removals, "repeated_lines").toDF("doc_id", removed_column)

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_column
        )
        return F.array_join(F.transform(kept_indices, lambda index: lines[index]), "\n")

    is_unchanged = F.col(removed_column).isNull()
    updated_cols = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            evaluate_once(_lines(), rebuild_text)
        ),
        removed_column: F.coalesce(removed_column, F.array().cast("array<int>")),
    }
    # Use a shuffle hash join built on the small side to avoid sorting the texts.
    return docs.join(removals.hint("shuffle_hash"), "doc_id", "left").withColumns(
        updated_cols
    )


def _lines() -> Column:
    return F.split("text", "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the ``hash`` and size in ``bytes`` of each document's trimmed ``lines``."""

    def hash_line(line: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"), F.octet_length(line).alias("bytes")
        )

    trimmed = F.transform(_lines(), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    return docs.select(
        F.col("doc_id").cast("long"), F.transform(trimmed, hash_line).alias("lines")
    )


def _explode_run_hashes(line_hashes: DataFrame, block_bytes: int) -> DataFrame:
    """Return a row per ``doc_id`` and indexed run ``hash``, with the document ``length`` in lines.

    ``sought`` marks the runs to look up in earlier documents: seeds and whole short documents.
    Other short runs are only indexed so a short document with the same line count can match them.
    """
    hashed_docs = line_hashes.filter("lines is not null").select(
        "doc_id", "lines.hash", "lines.bytes"
    )
    doc_bytes = F.aggregate("bytes", F.lit(0).cast("long"), lambda acc, x: acc + x)
    lengths_df = (
        hashed_docs.filter(doc_bytes.between(1, block_bytes - 1))
        .select(F.size("bytes"))
        .distinct()
    )
    short_lengths = [length for (length,) in lengths_df.collect()]

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            lengths = batch["hash"].value_lengths().to_numpy()
            hashes, sizes = (
                batch[name].flatten().to_numpy() for name in ("hash", "bytes")
            )
            runs = LineRuns(hashes, sizes, lengths)
            seeds = runs.seeds(block_bytes)
            starts, stops = np.hstack(
                [seeds, *runs.short_runs(block_bytes, short_lengths)]
            )
            doc_indices = runs.owners[starts]
            is_seed = np.arange(len(starts)) < len(seeds[0])
            columns = {
                "doc_id": ids[doc_indices],
                "length": lengths[doc_indices].astype(np.int32),
                "hash": runs.hashes(starts, stops),
                "sought": is_seed | (stops - starts == lengths[doc_indices]),
            }
            distinct = (
                pa.table(columns)
                .group_by(list(columns), use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return hashed_docs.mapInArrow(
        hash_runs, "doc_id long, length int, hash long, sought boolean"
    )


def _find_candidate_pairs(line_hashes: DataFrame, block_bytes: int) -> DataFrame:
    """Return the (``host_id``, ``guest_id``) pairs to align, with each document's line count."""
    runs = materialize(_explode_run_hashes(line_hashes, block_bytes), "line_runs")
    run_stats = runs.groupBy("hash").agg(
        F.count("*").alias("count"),
        F.min("doc_id").alias("earlier_id"),
        F.min_by("length", "doc_id").alias("earlier_length"),
    )
    run_stats = materialize(run_stats.filter("count > 1"), "line_holders")
    matches = skew_safe_join(
        runs.filter("sought"), run_stats, ["hash"], ["doc_id"], counts=run_stats
    )
    earlier_cols = ("earlier_id", "earlier_length")
    later_cols = ("doc_id", "length")
    pairs = (
        matches.filter("earlier_id < doc_id")
        .select(*earlier_cols, *later_cols)
        .distinct()
    )

    def build_pair(*columns: str) -> Column:
        names = ("host_id", "host_length", "guest_id", "guest_length")
        return F.struct(
            *(F.col(column).alias(name) for column, name in zip(columns, names))
        )

    when_later_longer = F.when(
        F.col("length") > F.col("earlier_length"),
        build_pair(*later_cols, *earlier_cols),
    )
    pair = when_later_longer.otherwise(build_pair(*earlier_cols, *later_cols))
    return pairs.select(pair.alias("pair")).select("pair.*")


def _build_alignment_batches(pairs: DataFrame, line_hashes: DataFrame) -> DataFrame:
    """Pair each ``host`` with batches of ``guests``, all as (``doc_id``, ``hash``, ``bytes``)."""
    batch_lines = F.greatest(F.max("host_length"), F.lit(_LINES_PER_BATCH))
    host_stats = pairs.groupBy("host_id").agg(
        F.count("*").alias("count"),
        F.ceil(F.sum("guest_length") / batch_lines).alias("parties"),
    )
    batched_pairs = skew_safe_join(
        pairs, host_stats, ["host_id"], ["guest_id"], counts=host_stats
    ).select(
        "host_id", "guest_id", F.pmod(F.xxhash64("guest_id"), "parties").alias("party")
    )
    hashed_docs = line_hashes.select("doc_id", "lines.hash", "lines.bytes")
    hashed_docs = hashed_docs.select("doc_id", F.struct(*hashed_docs.columns))
    guest_docs = hashed_docs.toDF("guest_id", "guest")
    pair_counts = pairs.groupBy("guest_id").count()
    guest_batches = (
        skew_safe_join(
            batched_pairs, guest_docs, ["guest_id"], ["host_id"], counts=pair_counts
        )
        .groupBy("host_id", "party")
        .agg(F.collect_list("guest").alias("guests"))
    )
    return (
        host_stats.join(hashed_docs.toDF("host_id", "host"), "host_id")
        .withColumn("party", F.explode(F.sequence(F.lit(0), F.col("parties") - 1)))
        .join(guest_batches.hint("merge"), ["host_id", "party"])
        .select("host", "guests")
    )


def _find_duplicate_lines(alignment_batches: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``doc_id`` and sorted ``removed_lines`` for each document with lines to remove."""
    schema = pa.schema({"doc_id": pa.int64(), "numbers": pa.list_(pa.int32())})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["host"], batch["guests"])
            removals = [
                removal
                for host, guests in rows
                for removal in _iter_line_removals(host, guests, block_bytes)
            ]
            yield pa.RecordBatch.from_pylist(removals, schema)

    return (
        alignment_batches.mapInArrow(align, "doc_id long, numbers array<int>")
        .select("doc_id", F.explode("numbers").alias("number"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("number")).alias("removed_lines"))
    )


class _HashedDocument(IndexedSequence):
    """The line hashes of one document, with its ``doc_id`` and line ``sizes`` in bytes."""

    def __init__(self, record: pa.StructScalar, block_bytes: int):
        super().__init__(record["hash"].values.to_numpy().tolist())
        self.doc_id = record["doc_id"].as_py()
        self.sizes = record["bytes"].values.to_numpy().tolist()
        self._block_bytes, self._is_short = block_bytes, sum(self.sizes) < block_bytes
        self._lost_seeds: set[int] = set()

    def lines_lost_to(self, earlier: _HashedDocument) -> list[int]:
        """Return line numbers of blocks shared with ``earlier``; may omit ones already returned."""
        if self._is_short:
            # A document without seeds is only paired with one that fully contains it.
            return list(range(len(self.items)))
        blocks = common_blocks(earlier, self)
        long_blocks = (
            b for b in blocks if sum(self.sizes[b.start : b.stop]) >= self._block_bytes
        )
        line_numbers = [number for block in long_blocks for number in block]
        if len(line_numbers) == self.count_shared(earlier):
            return line_numbers
        # Patience diff misses blocks that are reordered, repeated, or have no unique line.
        return list({*line_numbers, *self._lines_in_seeds_of(earlier)})

    def _lines_in_seeds_of(self, earlier: _HashedDocument) -> Iterator[int]:
        shared_seeds = (self._seeds.keys() & earlier._seeds.keys()) - self._lost_seeds
        self._lost_seeds |= shared_seeds
        max_stop = 0
        for start, stop in sorted(
            run for seed in shared_seeds for run in self._seeds[seed]
        ):
            yield from range(max(start, max_stop), stop)
            max_stop = max(max_stop, stop)

    @cached_property
    def _seeds(self) -> dict[int, list[tuple[int, int]]]:
        """Mapping from each seed hash to its (start, stop) line ranges."""
        runs = LineRuns(
            np.array(self.items), np.array(self.sizes), np.array([len(self.items)])
        )
        starts, stops = runs.seeds(self._block_bytes)
        ranges_by_seed: dict[int, list[tuple[int, int]]] = {}
        for seed, start, stop in np.c_[
            runs.hashes(starts, stops), starts, stops
        ].tolist():
            ranges_by_seed.setdefault(seed, []).append((start, stop))
        return ranges_by_seed


def _iter_line_removals(
    host: pa.StructScalar, guests: pa.ListScalar, block_bytes: int
) -> Iterator[dict]:
    """Yield the later ``doc_id`` of each host-guest pair and the line ``numbers`` to remove."""
    host_doc = _HashedDocument(host, block_bytes)
    for guest in guests:
        guest_doc = _HashedDocument(guest, block_bytes)
        earlier, later = (
            (host_doc, guest_doc)
            if host_doc.doc_id < guest_doc.doc_id
            else (guest_doc, host_doc)
        )
        yield {"doc_id": later.doc_id, "numbers": later.lines_lost_to(earlier)}
