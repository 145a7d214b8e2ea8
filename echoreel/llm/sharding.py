"""Shard a corpus by Hilbert curve clustering on its metadata columns, using only Spark SQL.

A contiguous range of the curve is compact in every dimension. Each shard therefore covers a narrow
range of each column, and a reader that filters on any of them can skip most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.llm.tables import deduplicate_by_key, with_offsets
from echoreel.operators.frames import with_column_no_pushdown
from echoreel.session import materialize

BITS = 6


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight: Column | None = None,
    bits: int = BITS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``curve_index``, ``shard`` and ``slot`` within the shard.

    Shards and slots are zero-based. Each dimension, a column of any orderable type, is split at its
    exact quantiles into ``2**bits`` buckets. Rows are sorted by Hilbert index, then ``doc_id``, and
    split into contiguous shards. Shard row counts differ by at most one or, given an integer
    ``weight``, each shard's total is within one row's weight of an equal share. A heavily skewed
    value is therefore spread over several shards.

    Nulls sort first, and a weight that is null or below 1 is treated as 1. Texts are not read. Rows
    with a null id are dropped, and duplicate ids keep the row with the greatest first dimension.
    Other columns are ignored. With too few rows, some shards are empty.
    """
    if not 0 < bits * len(dimensions) < 64:
        raise ValueError("The dimensions must have between 1 and 63 bits together.")
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    weight = F.lit(1) if weight is None else F.greatest(weight.cast("long"), F.lit(1))
    points = docs.select("doc_id", weight, *dimensions).toDF("doc_id", "weight", *axes)
    points = materialize(deduplicate_by_key(points, content=axes[0]), "metadata")
    num_rows, total = points.agg(
        F.count("*"), F.coalesce(F.sum("weight"), F.lit(1))
    ).first()

    splits = _quantile_cuts(points, axes, num_rows, 2**bits)
    cells = points.withColumns(
        {axis: _quantile_level(F.col(axis), splits[axis]) for axis in axes}
    )
    curve = with_hilbert_index(cells, axes, bits).select(
        "doc_id", "weight", "curve_index"
    )
    ordered = with_offsets(
        curve, ["curve_index", "doc_id"], rank=F.lit(1), before=F.col("weight")
    )
    shard = F.expr(f"cast(before AS decimal(20)) * {num_shards:d} div {total:d}").cast(
        "int"
    )
    sharded = materialize(ordered.withColumn("shard", shard), "shards")
    starts = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    slot = (F.col("rank") - F.col("first")).alias("slot")
    return sharded.join(F.broadcast(starts), "shard").select(
        "doc_id", "curve_index", "shard", slot
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write documents to a new Parquet directory, partitioned by ``shard`` and in Hilbert order.

    Tasks write ranges of the curve rather than whole shards, so a few large shards are written as
    fast as many small ones, and Parquet statistics allow file skipping within a shard.
    """
    slots = assignment.select("doc_id", "shard", "slot")
    sharded = deduplicate_by_key(docs).drop("shard", "slot").join(slots, "doc_id")
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def shard_ranges(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build the pruning manifest: each shard's ``rows`` and per-column ``min`` and ``max``."""
    ranges = (
        F.struct(F.min(d).alias("min"), F.max(d).alias("max")).alias(d)
        for d in dimensions
    )
    return sharded.groupBy("shard").agg(F.count("*").alias("rows"), *ranges)


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer coordinate columns ``axes`` with their Hilbert ``curve_index``.

    Uses the transform of Skilling (2004): starting at the most significant bit, the lower bits are
    inverted or swapped to undo the curve's rotations, which leaves the index as a Gray code. Each
    step is a separate projection so that the expression tree does not grow exponentially.
    """
    first = F.col(axes[0])
    # Prevent a constant from being inlined into every step before constant folding runs.
    cells = with_column_no_pushdown(cells, axes[0], first)
    for level in range(bits - 1, 0, -1):
        mask = 2**level - 1
        for axis in axes:
            bit_is_set = F.bit_get(axis, F.lit(level)) == 1
            swap = F.when(bit_is_set, 0).otherwise(
                first.bitwiseXOR(F.col(axis)).bitwiseAND(mask)
            )
            xor_masks = {axis: swap, axes[0]: F.when(bit_is_set, mask).otherwise(swap)}
            cells = cells.withColumns(
                {a: F.col(a).bitwiseXOR(m) for a, m in xor_masks.items()}
            )
    gray_bits = [
        F.bit_get(axis, F.lit(level))
        for level in range(bits)
        for axis in reversed(axes)
    ]
    shifted = (
        F.shiftleft(bit.cast("long"), position)
        for position, bit in enumerate(gray_bits)
    )
    cells = cells.withColumn("curve_index", sum(shifted))
    for step in range((len(gray_bits) - 1).bit_length()):
        decoded = F.col("curve_index").bitwiseXOR(F.shiftright("curve_index", 2**step))
        cells = cells.withColumn("curve_index", decoded)
    return cells.drop(*axes)


def _quantile_cuts(
    points: DataFrame, axes: Sequence[str], num_rows: int, num_buckets: int
) -> dict[str, list[tuple[int, object]]]:
    """Return each axis's non-empty quantile buckets as sorted (bucket, minimum value) pairs."""
    by_axis = points.groupingSets([[axis] for axis in axes], *axes)
    axis_no = sum(i * (1 - F.grouping(axis)) for i, axis in enumerate(axes))
    counts = by_axis.agg(axis_no.cast("long").alias("axis_no"), F.count("*").alias("n"))
    ranked = with_offsets(
        materialize(counts, "values"), ["axis_no", *axes], before=F.col("n")
    )
    mid_rank = F.col("before") - F.col("axis_no") * num_rows + F.col("n") / 2
    bucket = F.floor(mid_rank * num_buckets / max(num_rows, 1)).alias("level")
    minimums = ranked.groupBy("axis_no", bucket).agg(
        *(F.min(axis).alias(axis) for axis in axes)
    )
    splits = {axis: [] for axis in axes}
    for row in minimums.toArrow().sort_by("level").to_pylist():
        axis = axes[row["axis_no"]]
        splits[axis].append((row["level"], row[axis]))
    return splits


def _quantile_level(value: Column, splits: list[tuple[int, object]]) -> Column:
    """Build an expression that finds a value's quantile bucket by binary search."""
    if len(splits) < 2:
        return F.lit(splits[0][0] if splits else 0)
    mid = len(splits) // 2
    upper_branch = F.when(
        value >= F.lit(splits[mid][1]), _quantile_level(value, splits[mid:])
    )
    return upper_branch.otherwise(_quantile_level(value, splits[:mid]))
