"""Helpers for registering, writing and reading named tables in the session catalog."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echoreel.operators.embedding import embedding_size, filter_by_dimensions
from echoreel.operators.frames import union_by_name
from echoreel.session import new_scratch_path
from echoreel.sources.folders import Folder
from echoreel.sources.runs import RunStore


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database at a new scratch path and return its name."""
    location = Folder(spark, new_scratch_path(spark, prefix)).full_path()
    name = location.rsplit("/", 1)[1]
    spark.sql(f"CREATE DATABASE {name} LOCATION {_quote_sql_string(location)}")
    return name


def register_external_table(store: RunStore, table: str, schema: StructType) -> None:
    """Register a run store as the external table ``table`` and discover any new partitions.

    Registration is idempotent and copies no data. Raises ``ValueError`` if the table already
    exists with a different location.
    """
    # The catalog would resolve a relative location against the warehouse directory.
    location = Folder(store.spark, store.path).full_path()
    columns_ddl = (
        StructType([f for f in schema if f.name != "run_id"]).toNullable().toDDL()
    )
    store.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER({_quote_sql_string(table)}) ({columns_ddl}, run_id STRING)
        USING {store.file_format} PARTITIONED BY (run_id) LOCATION {_quote_sql_string(location)}"""
    )
    description_df = store.spark.sql(
        f"DESCRIBE EXTENDED IDENTIFIER({_quote_sql_string(table)}) AS JSON"
    )
    registered_location = json.loads(description_df.first()[0]).get("location")
    if (
        not registered_location
        or Folder(store.spark, registered_location).full_path() != location
    ):
        raise ValueError(
            f"{table} already stands for {registered_location}, not for {location}."
        )
    store.spark.catalog.recoverPartitions(table)


def overwrite_vector_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite a managed vector table and read it back from the catalog."""
    # Vector values rarely repeat, so dictionary encoding would only add overhead.
    writer = df.write.format("parquet").option("parquet.enable.dictionary", False)
    writer.mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def as_vector_table(df: DataFrame) -> DataFrame:
    """Rename embedded comment columns to ``vector_id`` and ``comment_text`` for vector search."""
    renames = {"comment_id": "vector_id", "clean_text": "comment_text"}
    return df.withColumnsRenamed(
        {old: new for old, new in renames.items() if new not in df.columns}
    )


def scan_vector_table(
    spark: SparkSession, table: str, dimensions: Sequence[int], limit: int | None = None
) -> DataFrame:
    """Read the rows of a vector table whose ``embedding`` size is in ``dimensions``.

    ``limit`` caps the rows per embedding size, keeping those with the lowest ``vector_id``. It
    trades completeness for speed and is disabled by default.
    """
    df = as_vector_table(
        spark.sql("SELECT * FROM IDENTIFIER(:table)", args={"table": table})
    )
    if limit is None or not dimensions:
        return df.filter(embedding_size(df).isin(list(dimensions)))
    return union_by_name(
        filter_by_dimensions(df, dim).orderBy("vector_id").limit(limit)
        for dim in dimensions
    )


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
