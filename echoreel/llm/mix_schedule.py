"""Assign a source block to each slot of a data mix, using only the source sizes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from echoreel.llm.arrays import mix, ragged_indices

# Maximum number of runs of shards. Counts are sampled per run first, then per shard within tasks.
_RUNS = 1_024
_FEISTEL_ROUNDS = 4


def capped_shares(
    total: float, weights: Sequence[float], caps: Sequence[float]
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess until no share exceeds its cap."""
    weights = np.array(weights, float)
    caps = np.array(caps, float)
    shares = np.zeros(len(caps))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = uncapped & (shares > caps)
        if not over_cap.any():
            break
        shares[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return shares


def draw_counts(quotas: np.ndarray, slots: int, rng: np.random.Generator) -> np.ndarray:
    """Sample multinomial source counts, ``slots`` per row, until the quotas are exhausted.

    Probabilities are proportional to the remaining quotas, and draws beyond a quota are resampled.
    Each row is therefore a random mix, while the rows sum exactly to the quotas.
    """
    return np.array(list(_iter_count_rows(quotas, slots, rng)), np.int64)


def _iter_count_rows(
    quotas: np.ndarray, slots: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the rows of ``draw_counts`` lazily to save memory, as each has one entry per source."""
    remaining = quotas.copy()
    while remaining.any():
        row = np.zeros(len(remaining), np.int64)
        while n_draws := min(slots - row.sum(), remaining.sum()):
            sampled = np.minimum(
                rng.multinomial(n_draws, remaining / remaining.sum()), remaining
            )
            row += sampled
            remaining -= sampled
        yield row


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``range(size)``.

    A Feistel network permutes the next larger square, with cycle walking until the value is in
    range. The permutation is never materialized. Indices at or above their size are unchanged.
    """
    result = indices.copy()
    moduli = np.sqrt(sizes).astype(np.int64) + 1
    pending = np.flatnonzero(indices < sizes)
    while len(pending):
        modulus, key = moduli[pending], keys[pending]
        left, right = np.divmod(result[pending], modulus)
        for _ in range(_FEISTEL_ROUNDS):
            key = mix(key)
            round_hash = (mix(key + right.view(np.uint64)) >> np.uint64(2)).view(
                np.int64
            )
            left, right = right, (left + round_hash) % modulus
        result[pending] = left * modulus + right
        pending = pending[result[pending] >= sizes[pending]]
    return result


def schedule(
    spark: SparkSession,
    sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return the ``source_no``, ``epoch`` and ``block`` assigned to each ``shard`` and ``slot``.

    Sources are read in epochs. Each epoch reshuffles the full blocks and reads the partial block
    last, so the number of words read is within half a block of the target.
    """
    n_blocks = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = (full_epochs * n_blocks + np.rint(remainder / block_words)).astype(
        np.int64
    )
    shards_per_run = max(math.ceil(quotas.sum() / shard_blocks / _RUNS), 1)
    slots_per_run = shards_per_run * shard_blocks

    def schedule_run(
        run: int, run_quotas: np.ndarray, consumed: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, run + 1])
        counts = _iter_count_rows(run_quotas, shard_blocks, rng)
        for shard, shard_counts in enumerate(counts, run * shards_per_run):
            sources, offsets = ragged_indices(shard_counts)
            epoch, index = np.divmod(consumed[sources] + offsets, n_blocks[sources])
            keys = mix(mix(mix(sources) + np.uint64(seed)) + epoch.view(np.uint64))
            consumed += shard_counts
            yield pa.record_batch(
                {
                    "shard": np.full(len(sources), shard),
                    "slot": rng.permutation(len(sources)),
                    "source_no": sources,
                    "epoch": epoch,
                    "block": permute_indices(
                        index, sizes[sources] // block_words, keys
                    ),
                }
            )

    def schedule_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task replays the sampling up to its last run to avoid storing a run-by-source table.
        assigned_runs = {run for batch in batches for run in batch["id"].to_pylist()}
        quota_rows = _iter_count_rows(
            quotas, slots_per_run, np.random.default_rng([seed, 0])
        )
        consumed = np.zeros_like(quotas)
        for run, run_quotas in zip(
            range(max(assigned_runs, default=-1) + 1), quota_rows
        ):
            if run in assigned_runs:
                yield from schedule_run(run, run_quotas, consumed.copy())
            consumed += run_quotas

    schema = "shard long, slot long, source_no long, epoch long, block long"
    return spark.range(-(-int(quotas.sum()) // slots_per_run)).mapInArrow(
        schedule_partition, schema
    )
