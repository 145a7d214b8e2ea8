"""Readers for Parquet tables, located by name or by glob pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoreel.datasets import Dataset
from echoreel.sources.folders import Folder

# Below this size, one task processes the file in about the time that repartitioning would take.
_MIN_REPARTITION_BYTES = 4 * 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(
    spark: SparkSession, data_dir: str, name: str, key: str
) -> DataFrame:
    """Like ``load_table``, for workloads where per-row processing costs far more than the scan.

    A table exported as a single file often has too few row groups to use all cores. In that case
    it is repartitioned by its unique ``key``. A directory of files is never shuffled.
    """
    df = load_table(spark, data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    if Folder(spark, data_dir).file_size(f"{name}.parquet") < _MIN_REPARTITION_BYTES:
        return df
    non_empty_partitions = df.select(F.spark_partition_id()).distinct().count()
    return (
        df.repartition(parallelism, key)
        if 2 * non_empty_partitions < parallelism
        else df
    )


def load_raw(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read all runs of a dataset's raw table, such as ``raw_videos``, with its declared schema."""
    return spark.read.schema(dataset.run_schema).parquet(
        f"{data_dir}/raw_{dataset.name}s.parquet"
    )


def scan_parquet(
    spark: SparkSession,
    root: str,
    pattern: str = "*.parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Recursively read the files under ``root`` that match ``pattern``, unioned by column name.

    If no ``schema`` is given, the schemas of all files are merged.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter=pattern)
    reader = reader.schema(schema) if schema else reader.option("mergeSchema", True)
    return reader.parquet(root)


def validate_row_counts(scan_df: DataFrame, expected: int | None = None) -> int:
    """Validate a Parquet scan's row count against its source files and return the count.

    Each file's row count is derived from its highest row index, which exposes skipped or
    duplicated rows. ``expected`` is the total reported by the producer of the files, if known.
    """
    file_counts_df = scan_df.groupBy("_metadata.file_path").agg(
        F.count("*").alias("read"), (F.max("_metadata.row_index") + 1).alias("stored")
    )
    read_count, stored_count = (
        n or 0 for n in file_counts_df.agg(F.sum("read"), F.sum("stored")).first()
    )
    if read_count != stored_count or expected not in (None, read_count):
        raise ValueError(
            f"Read {read_count} rows; the files hold {stored_count} and {expected} were expected."
        )
    return read_count
