"""Datasets partitioned by collection run: ``<path>/run_id=<id>``."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from echoreel.functions.text import or_empty
from echoreel.sources.folders import Folder

# Characters that Spark percent-encodes in partition names, and its placeholder for empty values.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_AWAITING_ROWS = "_AWAITING_ROWS"


def run_partition_name(run_id: str) -> str:
    """Return the partition directory name that Spark uses for a run."""
    escaped = _PARTITION_ESCAPE_PATTERN.sub(
        lambda match: f"%{ord(match.group()):02X}", run_id
    )
    return f"run_id={escaped or _HIVE_DEFAULT_PARTITION}"


def extract_run_id(file_uri: Column) -> Column:
    """Extract the ``run_id`` partition value from a file URI reported by Spark."""
    escaped = percent_decode(F.regexp_extract(file_uri, r".*/run_id=([^/]*)/", 1))
    return F.when(escaped == _HIVE_DEFAULT_PARTITION, "").otherwise(
        percent_decode(escaped)
    )


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI or URI component, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def list_runs(*frames: DataFrame) -> list[str]:
    """Return the distinct run IDs in the given DataFrames, oldest first.

    The result is small: one ID per collection run, regardless of row count.
    """
    run_ids_df = frames[0].select("run_id")
    for df in frames[1:]:
        run_ids_df = run_ids_df.union(df.select("run_id"))
    return sorted(row.run_id for row in run_ids_df.distinct().collect())


@dataclass(frozen=True)
class RunStore:
    """A dataset partitioned by run, in Parquet or UTF-8 JSON Lines (``file_format="json"``)."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def create(self) -> None:
        """Create the root directory so that a store with no runs reads as an empty table."""
        Folder(self.spark, self.path).create()

    def location(self, run_id: str) -> str:
        """Return the partition path of a run."""
        return f"{self.path}/{run_partition_name(run_id)}"

    def run_ids(self) -> list[str]:
        """Return the run IDs of the existing partitions, oldest first."""
        names = Folder(self.spark, self.path).names()
        values = [
            name.removeprefix("run_id=") for name in names if name.startswith("run_id=")
        ]
        return sorted(
            "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
            for value in values
        )

    def replace(self, df: DataFrame, run_ids: Sequence[str]) -> None:
        """Overwrite the given runs with their rows in ``df`` in one pass, leaving others unchanged.

        Dynamic partition overwrite only replaces partitions that receive rows, so a rerun with an
        empty result would leave stale data. To detect this, a marker file is first written to each
        partition. Partitions that still have the marker after the write are overwritten as empty.
        """
        self.create()
        partition_dirs = [
            Folder(self.spark, self.location(run_id)) for run_id in run_ids
        ]
        for partition_dir in partition_dirs:
            partition_dir.write(_AWAITING_ROWS)
        writer = self._writer(df.filter(F.col("run_id").isin(list(run_ids))))
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("run_id").save(
            self.path
        )
        for partition_dir in partition_dirs:
            if partition_dir.has(_AWAITING_ROWS):
                self._writer(df.drop("run_id").limit(0)).save(partition_dir.path)

    def read(
        self, schema: StructType | None = None, run_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the stored rows with their ``run_id``, optionally filtered to ``run_ids``.

        ``run_id`` is declared as a string, since partition type inference would read ``001`` as 1.
        """
        reader = self.spark.read.format(self.file_format)
        fields = [
            f for f in schema or reader.load(self.path).schema if f.name != "run_id"
        ]
        read_schema = StructType([*fields, StructField("run_id", StringType())])
        df = reader.schema(read_schema).load(self.path)
        df = df.select(or_empty("run_id").alias("run_id"), *(f.name for f in fields))
        return df if run_ids is None else df.filter(F.col("run_id").isin(list(run_ids)))

    def _writer(self, df: DataFrame):
        writer = df.write.format(self.file_format).mode("overwrite")
        return writer.option("ignoreNullFields", False)
