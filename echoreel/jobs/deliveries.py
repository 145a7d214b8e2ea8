"""Curate files delivered by external collectors, publishing only runs that pass validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import DATASETS, Dataset
from echoreel.jobs.curate import check_and_write, curation_outcome, register_curated
from echoreel.operators.quality import DEFAULT_RULES, RuleSets
from echoreel.session import cached, run_in_parallel
from echoreel.sources.folders import Folder
from echoreel.sources.json_files import (
    scan_input_files,
    small_file_read_settings,
    parse_json_files,
)
from echoreel.sources.runs import RunStore, extract_run_id


def curate_landed_files(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    report_root: str,
    database: str | None = None,
    rules: RuleSets = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Curate the JSON Lines or JSON array files at ``<landing_root>/<dataset>/run_id=<id>/``.

    All three datasets of a run are validated before any is written, and a run that fails a rule is
    not written at all; other runs are not affected. Reports are saved and corrupt input is
    quarantined for every run. If ``run_id`` is given, only that run's files are read.

    Returns row counts and publication status per run and dataset.
    """
    landing_stores = {
        d.name: RunStore(spark, f"{landing_root}/{d.name}") for d in DATASETS
    }
    delivered_runs = {
        run for store in landing_stores.values() for run in store.run_ids()
    }
    run_ids = sorted(delivered_runs) if run_id is None else [run_id]

    def read_dataset(dataset: Dataset) -> DataFrame:
        store = landing_stores[dataset.name]
        folder = Folder(spark, store.path if run_id is None else store.location(run_id))
        # Create the folder so an undelivered dataset fails validation instead of crashing the job.
        folder.create()
        records = parse_json_files(
            scan_input_files(spark.read, folder.path), dataset.delivered_schema
        )
        missing_cols = {
            name: F.lit(None).cast("string") for name in dataset.added_by_ingest
        }
        return records.withColumns(
            {"run_id": extract_run_id(F.col("source_file")), **missing_cols}
        )

    with small_file_read_settings(spark):
        raw = dict(zip(landing_stores, run_in_parallel(spark, read_dataset, DATASETS)))
        # Deliveries nearly always contain corrupt input; cache for the extra quarantine pass.
        with cached(*raw.values()):
            check_and_write(
                raw, run_ids, output_root, report_root, rules, block_failing_runs=True
            )

    tables = {
        d.name: register_curated(spark, output_root, d, database) for d in DATASETS
    }
    return curation_outcome(spark, tables, report_root, run_ids).select(
        "run_id",
        "dataset",
        F.col("rows_read").alias("records_read"),
        "corrupt_inputs",
        "rows_curated",
        "failed_rules",
        F.col("run_passed").alias("published"),
        "rows_written",
    )
