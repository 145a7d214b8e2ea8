"""Reader for CSV guides, the tables of items and instructions in the chatbot's knowledge base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoreel.functions.text import or_empty, strip_space
from echoreel.operators.joins import broadcast_if_small
from echoreel.session import checkpoint_dataframe
from echoreel.sources.folders import Folder
from echoreel.sources.runs import percent_decode

_SOURCE_COLUMNS = ("row_id", "guide_file")

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_csv_documents(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read the CSV files under ``path`` as one document per row. All headers must match.

    ``guide_file`` and ``row_id`` identify a document's source. If these columns are missing,
    ``guide_file`` defaults to the file path relative to ``path``, and ``row_id`` to a 1-based row
    number across all files in path order.
    """
    df = spark.read.options(**CSV_DIALECT).csv(
        path,
        multiLine=True,
        encoding=encoding,
        recursiveFileLookup=True,
        enforceSchema=False,
    )
    source_columns = {"_file": _relative_path(Folder(spark, path).full_path())}
    if "guide_file" not in df.columns:
        source_columns["guide_file"] = source_columns["_file"]
    df = df.withColumns(source_columns)
    return rows_to_documents(
        (df if "row_id" in df.columns else _add_row_ids(df)).drop("_file")
    )


def rows_to_documents(df: DataFrame) -> DataFrame:
    """Convert each row to ``row_id``, ``guide_file`` and ``document``.

    The document has one ``column: value`` line for each remaining column.
    """
    lines = []
    for name in df.columns:
        if name not in _SOURCE_COLUMNS:
            value = F.col("`{}`".format(name.replace("`", "``")))
            lines.append(
                F.concat(F.lit(f"{name.strip()}: "), strip_space(or_empty(value)))
            )
    return df.select(
        F.col("row_id").cast("long"),
        or_empty("guide_file").alias("guide_file"),
        F.concat_ws("\n", *lines).alias("document"),
    )


def _relative_path(root: str) -> Column:
    """Return the source file's path relative to ``root``, or its name if not under ``root``."""
    path = percent_decode(F.col("_metadata.file_path"))
    relative_path = F.substr(path, F.lit(len(root) + 2))
    return F.when(path.startswith(f"{root}/"), relative_path).otherwise(
        F.col("_metadata.file_name")
    )


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add a sequential ``row_id`` using per-file offsets, which avoids sorting the rows."""
    # Files read in multiLine mode are never split, so these IDs are consecutive within each file.
    df = checkpoint_dataframe(df.withColumn("row_id", F.monotonically_increasing_id()))
    file_stats_df = df.groupBy("_file").agg(
        F.count("*").alias("rows"), F.max("row_id").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_file")) - F.col("last")
    joined_df = df.join(
        broadcast_if_small(file_stats_df.select("_file", offset.alias("_shift"))),
        "_file",
    )
    return joined_df.withColumn("row_id", F.col("row_id") + F.col("_shift")).drop(
        "_shift"
    )
