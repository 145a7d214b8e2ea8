"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoreel.operators.joins import salted_join
from echoreel.session import materialize

# A corpus has many moderately skewed keys rather than one hot key, so use small salt buckets.
skew_safe_join = partial(salted_join, rows_per_slice=250)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it matches no lowercased column name in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any that have the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names
    }
    return df.withColumns(fields).drop(temp_col)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    Uniqueness is checked first using only the key column. If it holds, the table is not shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    num_rows, num_keys = df.agg(F.count("*"), F.count_distinct(key)).first()
    if num_rows == num_keys:
        return df
    temp_col = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(F.desc(content), F.xxhash64(temp_col))
    hashed_df = df.withColumn(temp_col, F.md5(F.struct("*").cast("string")))
    ranked_df = hashed_df.withColumn(temp_col, F.row_number().over(window))
    return ranked_df.filter(F.col(temp_col) == 1).drop(temp_col)


def with_offsets(df: DataFrame, order: Sequence[str], **weights: Column) -> DataFrame:
    """Add a column for each named weight with its exclusive prefix sum in ``order``.

    The ordering must have no ties. Rows are range-partitioned and summed within each partition, so
    only the partition totals pass through a single task. ``df`` is read twice and should be
    materialized. Range boundaries are sampled, so the partitioned rows are materialized to ensure
    that both sums use the same partitioning.
    """
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = materialize(ranges.withColumns(weights), "ranges")

    def prefix_sum(name: str, window: Window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    totals = ranges.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in weights)
    )
    w_global = Window.orderBy("_range")
    w_local = Window.partitionBy("_range").orderBy(*order)
    bases = totals.select(
        "_range", *(prefix_sum(n, w_global).alias(f"_base_{n}") for n in weights)
    )
    offsets = {
        name: F.col(f"_base_{name}") + prefix_sum(name, w_local) for name in weights
    }
    return (
        ranges.join(F.broadcast(bases), "_range")
        .withColumns(offsets)
        .drop(*bases.columns)
    )
