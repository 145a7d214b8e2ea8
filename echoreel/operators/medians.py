"""Compute exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values within about 0.1% of each other share a bin.
_BINS_PER_LOG_UNIT = 1_024


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return a numeric column's ``median`` per group with non-null values. Keys must not be null.

    Spark's built-in ``median`` collects a group's values in one task. This instead builds a
    histogram with a bounded number of logarithmic bins and sorts only those containing the median.
    """
    value, count, offset, size = map(F.col, ("value", "count", "before", "size"))
    value_counts = (
        df.dropna(subset=column).groupBy(*keys, F.col(column).alias("value")).count()
    )
    magnitude = F.log1p(F.abs(value.cast("double"))) * _BINS_PER_LOG_UNIT
    value_counts = value_counts.withColumn("bin", F.floor(F.signum(value) * magnitude))

    group_window = Window.partitionBy(*keys)
    median_bins = (
        value_counts.groupBy(*keys, "bin")
        .agg(F.sum(count).alias("count"))
        .withColumn("before", F.sum(count).over(group_window.orderBy("bin")) - count)
        .withColumn("size", F.sum(count).over(group_window))
        .filter((2 * offset <= size) & (2 * (offset + count) >= size))
        .drop("count")
    )
    cumulative_count = offset + F.sum(count).over(
        Window.partitionBy(*keys, "bin").orderBy(value)
    )
    lower = F.min(F.when(2 * F.col("up_to") >= size, value))
    upper = F.min(F.when(2 * F.col("up_to") > size, value))
    ranked = value_counts.join(median_bins, [*keys, "bin"]).withColumn(
        "up_to", cumulative_count
    )
    return ranked.groupBy(*keys).agg((lower / 2 + upper / 2).alias("median"))
