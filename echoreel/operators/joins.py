"""Join helpers for skewed keys, such as a viral video, and inputs that may outgrow a broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SLICE = 10_000
# Bounds the broadcast size. Any key beyond this limit has less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
MAX_SLICES = 100_000
# About 100 MB of executor memory.
BROADCAST_IDS = 1_000_000
_FILTER_BITS = 2**24


def is_broadcastable(ids: DataFrame, max_rows: int = BROADCAST_IDS) -> bool:
    """Return whether a DataFrame of ids is small enough to broadcast."""
    return ids.count() <= max_rows


def broadcast_if_small(ids: DataFrame, max_rows: int = BROADCAST_IDS) -> DataFrame:
    """Add a broadcast hint if ``ids`` is small, to avoid shuffling the other side of the join.

    Adaptive query execution would only learn the size after the other side's shuffle had started.
    """
    return F.broadcast(ids) if is_broadcastable(ids, max_rows) else ids


def bitmap_word_index(index_col: str) -> Column:
    """Return the index of the 64-bit bitmap word that contains the bit at ``index_col``."""
    return F.shiftright(index_col, 6)


def filter_by_bitmap(
    df: DataFrame,
    members: DataFrame,
    index_col: str,
    how: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply a ``left_semi`` or ``left_anti`` join on ``within`` and ``index_col``.

    To avoid shuffling ``df``, members are broadcast as a bitmap with 64 consecutive values per row.
    """
    word_index = bitmap_word_index(index_col)
    bit_offset = F.col(index_col).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    join_keys = [*map(F.col, within), word_index]
    aliased_keys = [key.alias(f"_address_{i}") for i, key in enumerate(join_keys)]
    bitmap = members.groupBy(*aliased_keys).agg(F.bit_or(bit_mask).alias("_bits"))
    join_conditions = [key == F.col(f"_address_{i}") for i, key in enumerate(join_keys)]
    return df.join(
        F.broadcast(bitmap), [*join_conditions, F.getbit("_bits", bit_offset) == 1], how
    )


def prefilter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose ``key`` is in ``ids``, plus false positives, ahead of an exact join.

    The broadcast Bloom filter has a bounded size. False positives grow by about 6% per million ids.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(_FILTER_BITS))
    ids = ids.select(F.col(key).cast(df.schema[key].dataType)).select(
        bit_index.alias("_bit")
    )
    return filter_by_bitmap(
        df.withColumn("_bit", bit_index), ids, "_bit", "left_semi"
    ).drop("_bit")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SLICE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``facts.join(lookup, keys, how)``, salting hot keys to spread them across tasks.

    A key with more than ``rows_per_slice`` fact rows is split into slices by a hash of
    ``spread_by``, and only that key's lookup row is replicated, once per slice. The salt is
    deterministic, so a retried task sends each row to the same partition.

    ``counts`` has one row per key, with its approximate number of fact rows in ``count``. It only
    controls the salting, so it may come from a cheaper table than ``facts``. If it is omitted,
    ``facts`` is computed a second time to get the counts.

    Adaptive query execution does not handle skew in these joins: it cannot split the null-supplying
    side of an outer join, nor a join whose lookup side is already partitioned by the join key, as
    any freshly deduplicated table is.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError(f"Unsupported join type: {how}")
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    if counts is None:
        counts = facts.groupBy(key_hash).count()
    else:
        counts = counts.select(key_hash, "count")
    hot_keys = F.broadcast(
        counts.filter(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .groupBy("_key_hash")
        .agg(
            F.least(F.ceil(F.sum("count") / rows_per_slice), F.lit(MAX_SLICES)).alias(
                "_slices"
            )
        )
    )

    def with_slice_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .drop("_key_hash")
        )

    num_slices = F.coalesce("_slices", F.lit(1))
    salted = with_slice_count(facts).withColumns(
        {"_salt": F.pmod(F.xxhash64(*spread_by), num_slices), "_matched": F.lit(True)}
    )
    replicated = with_slice_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    joined = salted.drop("_slices").join(replicated, [*keys, "_salt"], how)
    if how == "right":
        # A hot key does have fact rows, so its empty slices must not appear as unmatched rows.
        joined = joined.filter(F.col("_matched") | F.col("_slices").isNull())
    return joined.drop("_salt", "_slices", "_matched")
