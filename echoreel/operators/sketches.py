"""Approximate statistics from fixed-size, mergeable sketches, for when exact ones cost too much."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoreel.operators.statistics import QUARTILES

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
_HLL_LOG_REGISTERS = 14


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], per: Sequence[str], accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate quartiles and exact ``n``, minimum and maximum per group and column.

    Each quartile has a rank error of at most ``n / accuracy``.
    """
    estimates = F.percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        df.unpivot(list(per), list(columns), "metric", "value")
        .dropna(subset="value")
        .groupBy(*per, "metric")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("minimum"),
            *(estimates[i].alias(name) for i, name in enumerate(QUARTILES)),
            F.max("value").alias("maximum"),
        )
    )


def key_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a HyperLogLog ``sketch`` and count non-nulls (``filled_rows``) per run and column."""

    def build_summary(name: str):
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("filled_rows"),
            F.hll_sketch_agg(value_hash, _HLL_LOG_REGISTERS).alias("sketch"),
        )

    summaries = df.groupBy("run_id").agg(
        F.array(*map(build_summary, columns)).alias("summaries")
    )
    return summaries.select("run_id", F.inline("summaries"))


def key_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate per-run and cumulative distinct counts using only stored ``key_sketches`` output."""
    cumulative_window = Window.partitionBy("column_name").orderBy("run_id")
    return sketches.select(
        "run_id",
        "column_name",
        "filled_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_in_run"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )


def approx_frequent_words(
    words: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return every ``word`` with a relative frequency of at least ``support``.

    Words below ``support - error`` are never returned. A frequent-items sketch with m counters has
    an error of at most 3.5 / m of the row count, regardless of vocabulary size. The sketch is sized
    for half the allowed error, and the threshold is ``support - error / 2``.
    """
    if not 0 < error < support:
        raise ValueError("The error must be positive and smaller than the share.")
    max_words = math.ceil(1 / (support - error / 2))
    num_counters = max(math.ceil(7 / error), max_words)
    sketch = F.call_function(
        "approx_top_k", F.col("word"), F.lit(max_words), F.lit(num_counters)
    )
    return (
        words.agg(sketch.alias("top"), F.count("word").alias("total_occurrences"))
        .select(
            F.inline("top").alias("word", "estimated_occurrences"), "total_occurrences"
        )
        .filter(
            F.col("estimated_occurrences")
            >= F.col("total_occurrences") * (support - error / 2)
        )
    )
