"""Curate raw JSON Lines into validated, queryable Parquet tables partitioned by run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import DATASETS, Dataset
from echoreel.jobs.reports import QUALITY, ROW_COUNTS
from echoreel.operators.curation import AuditedCuration
from echoreel.operators.frames import strings_to_dataframe, union_by_name
from echoreel.operators.quality import (
    DEFAULT_RULES,
    RuleSets,
    named_rules,
    rule_results,
    summarize_rule_results,
)
from echoreel.session import cached, run_in_parallel
from echoreel.sources.catalog import register_external_table
from echoreel.sources.json_files import scan_input_files, parse_json_files
from echoreel.sources.runs import RunStore, extract_run_id

logger = logging.getLogger(__name__)


def curated_store(spark: SparkSession, output_root: str, dataset: Dataset) -> RunStore:
    """Return the curated Parquet store at ``<output_root>/<dataset>/run_id=<id>``."""
    return RunStore(spark, f"{output_root}/{dataset.name}")


def quarantine_store(
    spark: SparkSession, report_root: str, dataset: Dataset
) -> RunStore:
    """Return the store for a dataset's corrupt lines and files, tagged with ``source_file``."""
    return RunStore(spark, f"{report_root}/unreadable/{dataset.name}")


def curate_run(
    spark: SparkSession,
    channel_path: str,
    video_path: str,
    comment_path: str,
    output_root: str,
    report_root: str,
    run_id: str | Sequence[str],
    database: str | None = None,
    rules: RuleSets = DEFAULT_RULES,
    block_failing_runs: bool = False,
) -> DataFrame:
    """Cast, filter, deduplicate and validate raw JSON Lines, then write and register the tables.

    With one ``run_id``, the three paths hold that run's files. With a sequence, each path has a
    ``run_id=<id>`` partition per run, and all are curated in one pass without being merged. Rule
    failures are reported, but only block a run's write if ``block_failing_runs`` is set. If a
    ``database`` is given, tables are registered there as ``channel``, ``video`` and ``comment``.

    Files containing a single JSON array are also supported. Corrupt input does not count toward raw
    rows: it is logged, counted in the report and written to the ``quarantine_store``.

    Returns the number of rows read, dropped and written for each run and dataset with raw rows.
    """
    paths = {"channel": channel_path, "video": video_path, "comment": comment_path}
    run_ids = [run_id] if isinstance(run_id, str) else list(run_id)

    def read_dataset(dataset: Dataset) -> DataFrame:
        if isinstance(run_id, str):
            input_paths = paths[dataset.name]
            run_id_col = F.lit(run_id)
        else:
            store = RunStore(spark, paths[dataset.name])
            input_paths = [
                store.location(run) for run in store.run_ids() if run in run_ids
            ]
            run_id_col = extract_run_id(F.col("source_file"))
        records = parse_json_files(
            scan_input_files(spark.read, input_paths), dataset.schema
        )
        return records.withColumn("run_id", run_id_col)

    raw = dict(zip(paths, run_in_parallel(spark, read_dataset, DATASETS)))
    check_and_write(raw, run_ids, output_root, report_root, rules, block_failing_runs)
    tables = {
        d.name: register_curated(spark, output_root, d, database) for d in DATASETS
    }
    summary = curation_outcome(spark, tables, report_root, run_ids)
    count_cols = (
        "rows_read",
        "rows_incomplete",
        "rows_repeated",
        "rows_written",
        "failed_rules",
    )
    return summary.filter(F.col("rows_read") > 0).select(
        "run_id", "dataset", *count_cols
    )


def check_and_write(
    raw: Mapping[str, DataFrame],
    run_ids: Sequence[str],
    output_root: str,
    report_root: str,
    rules: RuleSets = DEFAULT_RULES,
    block_failing_runs: bool = False,
) -> None:
    """Curate and validate the three datasets, saving all reports before writing curated data.

    Expects rows from a ``json_files`` reader. Each dataset is shuffled once, and one aggregation
    computes all its metrics. Existing output for a blocked run is left unchanged.
    """
    spark = raw["channel"].sparkSession

    def validate(curation: AuditedCuration) -> list[dict]:
        dataset = curation.dataset
        run_metrics = _compute_run_metrics(curation, rules, run_ids)
        results = [
            {"run_id": run["run_id"], **rule}
            for run in run_metrics
            for rule in run["results"]
        ]
        QUALITY.write(spark, results, report_root, dataset, run_ids)
        ROW_COUNTS.write(spark, run_metrics, report_root, dataset, run_ids)
        _quarantine_corrupt_input(
            raw[dataset.name],
            run_metrics,
            quarantine_store(spark, report_root, dataset),
        )
        return [
            {"dataset": dataset.name, **result}
            for result in results
            if not result["passed"]
        ]

    def write_dataset(curation: AuditedCuration) -> None:
        curated_store(spark, output_root, curation.dataset).replace(
            curation.rows(), accepted_runs
        )

    curations = run_in_parallel(
        spark, lambda d: AuditedCuration(raw[d.name], d), DATASETS
    )
    with cached(*(curation.groups for curation in curations)):
        failures = [
            failure
            for failed in run_in_parallel(spark, validate, curations)
            for failure in failed
        ]
        for failure in failures:
            logger.warning("Quality rule failed: %s", failure)
        blocked_runs = (
            {failure["run_id"] for failure in failures} if block_failing_runs else set()
        )
        accepted_runs = [run for run in run_ids if run not in blocked_runs]
        run_in_parallel(spark, write_dataset, curations)


def _compute_run_metrics(
    curation: AuditedCuration, rules: RuleSets, run_ids: Sequence[str]
) -> list[dict]:
    """Return row counts and rule ``results`` for each run, including empty runs."""
    dataset = curation.dataset
    rules_by_name = named_rules(rules, curation.dataset.name)
    metric_exprs = (
        rule.metric(curation.kept, [dataset.key]).alias(n)
        for n, rule in rules_by_name.items()
    )
    aggregated = curation.counts(
        F.sum("corrupt_inputs").alias("corrupt_inputs"), *metric_exprs
    )
    runs = strings_to_dataframe(aggregated.sparkSession, "run_id", run_ids).join(
        aggregated, "run_id", "left"
    )
    run_metrics = (
        runs.withColumn("results", rule_results(rules_by_name))
        .drop(*rules_by_name)
        .fillna(0)
    )
    return [row.asDict(recursive=True) for row in run_metrics.collect()]


def _quarantine_corrupt_input(
    raw: DataFrame, run_metrics: Sequence[Mapping], store: RunStore
) -> None:
    """Rescan runs with current or previous corrupt input and overwrite their quarantine data."""
    corrupt_counts = {
        run["run_id"]: run["corrupt_inputs"]
        for run in run_metrics
        if run["corrupt_inputs"]
    }
    if corrupt_counts:
        logger.warning(
            "Unreadable inputs by run, set aside in %s: %s", store.path, corrupt_counts
        )
    affected_runs = {*corrupt_counts, *store.run_ids()}
    if runs_to_rewrite := [
        run["run_id"] for run in run_metrics if run["run_id"] in affected_runs
    ]:
        store.replace(
            raw.select("run_id", "source_file", "corrupt_text").dropna(),
            runs_to_rewrite,
        )


def register_curated(
    spark: SparkSession, output_root: str, dataset: Dataset, database: str | None
) -> DataFrame:
    """Return a curated dataset, registered and read via the catalog if ``database`` is given.

    The data is already written, so a catalog failure only logs a warning and falls back to reading
    by path.
    """
    store = curated_store(spark, output_root, dataset)
    if database:
        table = f"{database}.{dataset.name}"
        try:
            register_external_table(store, table, dataset.curated_schema)
            return spark.table(table)
        except Exception as error:
            logger.warning("Could not register %s: %s", table, error)
    return store.read(dataset.curated_schema)


def curation_outcome(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    report_root: str,
    run_ids: Sequence[str],
) -> DataFrame:
    """Join the quality and row count reports with counts from ``tables``, per run and dataset."""
    join_keys = ["run_id", "dataset"]
    stored = union_by_name(
        table.select("run_id", F.lit(name).alias("dataset"))
        for name, table in tables.items()
    )
    written_counts = (
        stored.filter(F.col("run_id").isin(list(run_ids))).groupBy(*join_keys).count()
    )
    return (
        summarize_rule_results(QUALITY.read(spark, report_root, run_ids))
        .join(ROW_COUNTS.read(spark, report_root, run_ids), join_keys, "left")
        .join(
            written_counts.withColumnRenamed("count", "rows_written"), join_keys, "left"
        )
        .fillna(0)
    )
