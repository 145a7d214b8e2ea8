"""Reader for directories of uploaded images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.functions.images import data_url, media_type

_IMAGE_GLOB = "*.{[jJ][pP][gG],[jJ][pP][eE][gG],[pP][nN][gG]}"


def scan_images(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of images as ``path``, ``media_type``, ``byte_count`` and ``data_url``.

    Empty files and unsupported extensions are filtered out during listing and are never opened.
    """
    reader = spark.read.format("binaryFile")
    files_df = reader.options(
        recursiveFileLookup=True, pathGlobFilter=_IMAGE_GLOB
    ).load(path)
    return files_df.filter(F.col("length") > 0).select(
        "path",
        media_type(F.col("path")).alias("media_type"),
        F.col("length").alias("byte_count"),
        data_url(F.col("path"), F.col("content")).alias("data_url"),
    )
