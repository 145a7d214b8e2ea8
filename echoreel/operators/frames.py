"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoreel.functions.text import has_text, text_array


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimizer treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def strings_to_dataframe(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a short list of strings, such as run ids."""
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(F.explode(text_array(values)).alias(column))


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, even if it is filtered on afterwards.

    Predicate pushdown copies a projected expression into the filter, which would parse or clean
    every text twice. Wrapping the expression in a generator prevents the pushdown.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def drop_blank_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose text is null, empty or only whitespace."""
    return df.filter(has_text(F.col(column)))


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``.

    Each task keeps its own top ``n``, so there is no global sort and the window sees ``n`` rows.
    """
    top_n = df.orderBy(*order_by).limit(n)
    return top_n.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (for ``n`` up to 1,000 by default), so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_position").drop("_position")
