"""Split pairwise comparisons within groups of rows into tasks (tiles) of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.operators.joins import broadcast_if_small
from echoreel.session import materialize

TILE_KEY = ("low_slice", "high_slice")


def with_tiles(
    df: DataFrame,
    group_by: Sequence[str],
    key: str,
    active: Column,
    weight: Column,
    capacity: int,
) -> DataFrame:
    """Replicate rows so that each ``active`` row shares a tile with every other row in its group.

    A group with a total weight of at most twice the ``capacity`` is a single tile. In larger
    groups, active rows and then inactive rows are hash-partitioned by ``key`` into numbered slices
    of that capacity. A tile pairs a ``low_slice`` of active rows with itself or a later
    ``high_slice``; ``slice`` holds the row's own slice. Inactive rows need no comparison with each
    other, so the work for a very large group with few active rows is linear in its size.
    """

    def count_slices(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / capacity)

    group_sizes = df.groupBy(*group_by).agg(
        count_slices(active).alias("_active"),
        count_slices(~active).alias("_passive"),
        (F.sum(weight) > 2 * capacity).alias("_heavy"),
    )
    large_groups = materialize(group_sizes.filter("_heavy"), "heavy_groups")
    is_small_group = F.col("_heavy").isNull()
    key_hash = F.xxhash64(key)
    slice_id = (
        F.when(is_small_group, 0)
        .when(active, F.pmod(key_hash, "_active"))
        .otherwise(F.col("_active") + F.pmod(key_hash, "_passive"))
    )
    num_replicas = (
        F.when(is_small_group, 1)
        .when(active, F.col("_active") + F.col("_passive"))
        .otherwise(F.col("_active"))
    )
    return (
        df.join(broadcast_if_small(large_groups), list(group_by), "left")
        .withColumn("slice", slice_id)
        .withColumn("_partner", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .withColumn("low_slice", F.least("slice", "_partner"))
        .withColumn("high_slice", F.greatest("slice", "_partner"))
        .drop("_active", "_passive", "_heavy", "_partner")
    )
