"""Corpus-wide prefilter that rules out most documents as near-duplicate candidates.

A non-empty parity sketch cell is unique (``private``) if no other document has the same cell. A
document with more unique cells than the maximum allowed set difference has no near duplicate.

There is almost one cell per word in the corpus, far too many to shuffle as rows. Cells are instead
shuffled as packed 32-bit keys, hash-partitioned into shards small enough to make collisions rare.
The per-shard counts are also shuffled in packed form. A collision only makes a unique cell look
shared, so it never causes a false negative.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from echoreel.llm.arrays import counts_to_offsets, mix, row_sums, run_starts
from echoreel.llm.parity_sketches import ShingleSets, Similarity, scale_hashes
from echoreel.llm.texts import Texts, bounded_slices

SHINGLES_PER_SHARD = 2_000_000

# A run of cells belonging to one document and size band.
_RUN_DTYPE = np.dtype([("doc_id", "<i8"), ("band", "i1"), ("length", "<u4")])
# Sentinel band for a run of cells already known to occur in multiple documents.
_SHARED = -1


def count_unique_cells(
    docs: DataFrame, similarity: Similarity, shingle_words: int, total_shingles: int
) -> DataFrame:
    """Count the cells guaranteed to be unique, as ``private``, per ``doc_id`` and ``band``."""
    shards = total_shingles // SHINGLES_PER_SHARD + 1

    def partition_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["text"]):
                sets = ShingleSets.of(Texts.of(batch["text"][rows]), shingle_words)
                yield _partition_by_cell(
                    batch["doc_id"][rows].to_numpy(), sets, similarity, shards
                )

    def count_unique_in_shard(
        packs: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _partition_by_document(_filter_unique_runs(packs), shards)

    return (
        docs.mapInArrow(partition_cells, "shard long, keys binary, runs binary")
        .groupBy("shard")
        .applyInArrow(count_unique_in_shard, "shard long, runs binary")
        .groupBy("shard")
        .applyInArrow(_totals, "doc_id long, band byte, private long")
    )


def _partition_by_cell(
    doc_ids: np.ndarray, sets: ShingleSets, similarity: Similarity, shards: int
) -> pa.RecordBatch:
    """Pack cell keys and their document runs by shard, emitting duplicate cells only once."""
    entries = similarity.entries(sets.sizes)
    entry_ids, signatures = similarity.cells(sets, entries)
    is_unique, duplicates = _split_unique_and_duplicates(signatures)
    entry_ids = np.append(
        entry_ids[is_unique], np.full(len(duplicates), len(entries.rows))
    )
    signatures = np.append(signatures[is_unique], duplicates)

    order, shard_ids, bounds = _sort_by_shard(signatures, shards)
    starts = run_starts(shard_ids, entry_ids[order])
    entry_ids = entry_ids[order[starts]]
    runs = np.empty(len(starts), _RUN_DTYPE)
    runs["doc_id"] = np.append(doc_ids[entries.rows], 0)[entry_ids]
    runs["band"] = np.append(entries.bands, _SHARED)[entry_ids]
    runs["length"] = np.diff(starts, append=len(order))
    keys = _pack_binary(signatures[order].astype("<u4"), bounds)
    columns = [
        shard_ids[bounds[:-1]],
        keys,
        _pack_binary(runs, starts.searchsorted(bounds)),
    ]
    return pa.record_batch(columns, ["shard", "keys", "runs"])


def _filter_unique_runs(packs: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return one shard's runs, with lengths counting only the keys that occur exactly once.

    Keys are deduplicated incrementally so that a hot key cannot exhaust memory.
    """
    keys, runs, num_pending = [], [], 0
    for batch in packs:
        keys.append(_unpack_binary(batch["keys"], "<u4"))
        runs.append(_unpack_binary(batch["runs"], _RUN_DTYPE))
        num_pending += len(keys[-1])
        if num_pending > 2 * SHINGLES_PER_SHARD:
            keys, runs = ([part] for part in _deduplicate_keys(keys, runs))
            num_pending = 0
    _, merged_runs = _deduplicate_keys(keys, runs)
    return merged_runs[merged_runs["band"] != _SHARED]


def _deduplicate_keys(
    keys: list[np.ndarray], runs: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate keys, moving those that occur more than once to a trailing shared run."""
    keys = np.concatenate(keys)
    runs = np.concatenate(runs)
    is_unique, duplicates = _split_unique_and_duplicates(keys)
    runs["length"] = row_sums(is_unique, counts_to_offsets(runs["length"]))
    runs = np.append(runs, np.array((0, _SHARED, len(duplicates)), _RUN_DTYPE))
    return np.append(keys[is_unique], duplicates), runs[runs["length"] > 0]


def _partition_by_document(runs: np.ndarray, shards: int) -> pa.RecordBatch:
    order, shard, bounds = _sort_by_shard(mix(runs["doc_id"]), shards)
    return pa.record_batch(
        {"shard": shard[bounds[:-1]], "runs": _pack_binary(runs[order], bounds)}
    )


def _totals(packs: pa.Table) -> pa.Table:
    runs = _unpack_binary(packs["runs"], _RUN_DTYPE)
    runs = runs[np.lexsort((runs["band"], runs["doc_id"]))]
    starts = run_starts(runs["doc_id"], runs["band"])
    unique_counts = np.add.reduceat(runs["length"], starts, dtype=np.int64)
    columns = [runs["doc_id"][starts], runs["band"][starts], unique_counts]
    return pa.table(columns, ["doc_id", "band", "private"])


def _sort_by_shard(
    hashes: np.ndarray, shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices by shard, the sorted shard ids and the shard boundaries."""
    shard_ids = scale_hashes(hashes, shards)
    order = shard_ids.astype(np.min_scalar_type(shards)).argsort(kind="stable")
    shard_ids = shard_ids[order]
    return order, shard_ids, np.append(run_starts(shard_ids), len(shard_ids))


def _pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return (
        Texts(values.tobytes(), bounds * values.itemsize).to_column().cast(pa.binary())
    )


def _unpack_binary(
    column: pa.Array | pa.ChunkedArray, kind: np.dtype | str
) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _split_unique_and_duplicates(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values that occur exactly once, and the distinct duplicated values."""
    order = values.argsort()
    starts = run_starts(values[order])
    is_singleton_run = np.diff(starts, append=len(values)) == 1
    is_unique = np.zeros(len(values), bool)
    is_unique[order[starts[is_singleton_run]]] = True
    return is_unique, values[order[starts[~is_singleton_run]]]
