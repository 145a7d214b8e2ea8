"""Curation job reports, stored as JSON Lines at ``<root>/<kind>/<dataset>/run_id=<id>``."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from echoreel.datasets import DATASETS, Dataset
from echoreel.operators.frames import union_by_name
from echoreel.sources.folders import Folder
from echoreel.sources.runs import RunStore


@dataclass(frozen=True)
class Report:
    """A report type with a few rows per dataset and run."""

    kind: str
    columns: str

    def publish(
        self, df: DataFrame, root: str, dataset: Dataset, run_ids: Sequence[str]
    ) -> None:
        """Overwrite a dataset's reports for the given runs, writing one file per run."""
        rows = [row.asDict() for row in df.collect()]
        self.write(df.sparkSession, rows, root, dataset, run_ids)

    def write(
        self,
        spark: SparkSession,
        rows: Sequence[Mapping],
        root: str,
        dataset: Dataset,
        run_ids: Sequence[str],
    ) -> None:
        """Like ``publish``, for rows on the driver. Reports are too small to need a Spark job."""
        store = self._store(spark, root, dataset)
        column_names = StructType.fromDDL(self.columns).names
        store.create()
        for run_id in run_ids:
            run_rows = (
                {name: row[name] for name in column_names}
                for row in rows
                if row["run_id"] == run_id
            )
            lines = (
                json.dumps({"dataset": dataset.name, **row}) + "\n" for row in run_rows
            )
            Folder(spark, store.location(run_id)).write("report.json", "".join(lines))

    def read(
        self, spark: SparkSession, root: str, run_ids: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the stored reports for all datasets."""
        schema = StructType.fromDDL(f"dataset string, {self.columns}")
        stores = (self._store(spark, root, dataset) for dataset in DATASETS)
        return union_by_name(store.read(schema, run_ids) for store in stores)

    def _store(self, spark: SparkSession, root: str, dataset: Dataset) -> RunStore:
        return RunStore(spark, f"{root}/{self.kind}/{dataset.name}", "json")


QUALITY = Report(
    "quality",
    "rule string, column_name string, metric double, threshold double, passed boolean",
)
ROW_COUNTS = Report(
    "row_counts",
    "rows_read long, rows_incomplete long, rows_repeated long, rows_curated long,"
    " corrupt_inputs long",
)
