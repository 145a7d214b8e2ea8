"""Streaming ingestion that curates input files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoreel.datasets import DATASETS, Dataset
from echoreel.functions.json_values import allow_duplicate_json_keys
from echoreel.operators.curation import curate
from echoreel.operators.frames import union_by_name
from echoreel.operators.quality import DEFAULT_RULES, RuleSets, evaluate_rules
from echoreel.session import cached, run_in_parallel
from echoreel.sources.json_files import (
    MAX_WHOLE_FILE_BYTES,
    scan_input_files,
    parse_json_files,
)
from echoreel.sources.runs import extract_run_id
from echoreel.streaming.queries import (
    FILES_PER_BATCH,
    build_file_stream_reader,
    read_batch_source_files,
    read_batches,
    start_query,
    write_batch,
)

_FILE_KEYS = ("source_file",)


def curate_on_arrival(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    checkpoint: str,
    rules: RuleSets = DEFAULT_RULES,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Watch ``<landing_root>/<dataset>/run_id=<id>/`` and curate and validate each file separately.

    Records are written to ``<output_root>/records/<dataset>`` and data quality results to
    ``<output_root>/quality/<dataset>``, both with ``source_file`` and ``run_id`` columns. A file
    that is empty or has no valid records fails all its rules. Each file is ingested exactly once,
    even across restarts.
    """

    def curate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Coalesce because Spark assigns at most 32 files to a task, regardless of their size.
        files_df = batch_df.coalesce(
            int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        source_files_df = read_batch_source_files(
            batch_df.sparkSession, checkpoint, batch_id
        )

        def curate_dataset(dataset: Dataset) -> None:
            in_dataset = F.col("source_file").contains(f"/{dataset.name}/run_id=")
            parsed_df = parse_json_files(
                files_df.filter(in_dataset), dataset.delivered_schema
            )
            curated_df = curate(parsed_df.drop("corrupt_text"), dataset, per=_FILE_KEYS)
            with cached(curated_df):
                quality_df = evaluate_rules(
                    curated_df,
                    dataset.name,
                    rules,
                    _FILE_KEYS,
                    source_files_df.filter(in_dataset),
                )
                for kind, df in (("quality", quality_df), ("records", curated_df)):
                    output_df = df.withColumn(
                        "run_id", extract_run_id(F.col("source_file"))
                    )
                    write_batch(
                        output_df, f"{output_root}/{kind}/{dataset.name}", batch_id
                    )

        with cached(files_df):
            run_in_parallel(files_df.sparkSession, curate_dataset, DATASETS)

    allow_duplicate_json_keys(spark)
    files_df = scan_input_files(
        build_file_stream_reader(spark, files_per_batch), landing_root, whole_file_bytes
    )
    return start_query(files_df, curate_batch, checkpoint, interval)


def read_curated_records(spark: SparkSession, output_root: str) -> DataFrame:
    """Union the curated records of all datasets with common ID, time, text and counter columns."""

    def read_dataset(dataset: Dataset) -> DataFrame:
        schema = dataset.curated_schema.add("source_file", "string").add(
            "run_id", "string"
        )
        return read_batches(
            spark, f"{output_root}/records/{dataset.name}", schema
        ).select(
            "source_file",
            F.col(dataset.key).alias("record_id"),
            "run_id",
            F.lit(dataset.name).alias("entity"),
            "published_at",
            F.col(dataset.text).alias("record_text"),
            F.col(dataset.counter).alias("counter"),
        )

    return union_by_name(map(read_dataset, DATASETS))
