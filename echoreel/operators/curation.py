"""Curation of raw records: type conversion, completeness filtering and deduplication.

The order matters. Types are converted first so that an unparseable timestamp counts as missing.
Incomplete records are dropped before deduplication so that they never replace a valid record.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.datasets import Dataset
from echoreel.functions.numbers import total
from echoreel.functions.times import cast_timestamp, duration_seconds
from echoreel.operators.frames import with_column_no_pushdown


def convert_types(raw: DataFrame) -> DataFrame:
    """Cast ``published_at`` to a timestamp, and add ``total_seconds`` if there is a duration."""
    return with_total_seconds(_parse_published_at(raw))


def with_total_seconds(records: DataFrame) -> DataFrame:
    """Add ``total_seconds`` if the records have a ``duration`` column."""
    if "duration" not in records.columns:
        return records
    return records.withColumn("total_seconds", duration_seconds(F.col("duration")))


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns."""
    return df.filter(_all_not_null(columns))


def filter_complete_records(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse ``published_at`` and keep the records whose required columns are all non-null."""
    return drop_null_keys(_parse_published_at(raw), dataset.required)


def latest_record_agg(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> Column:
    """Aggregate to the non-key columns of the row with the highest ``precedence``, nulls lowest."""
    order_columns = [
        name for name in precedence if name in df.columns and name not in keys
    ]
    other_columns = [name for name in df.columns if name not in (*keys, *order_columns)]
    return F.max(F.struct(*order_columns, *other_columns))


def dedup_latest(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key. Partial aggregation reduces duplicates before the shuffle."""
    latest = df.groupBy(*keys).agg(
        latest_record_agg(df, keys, precedence).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def precedence_columns(dataset: Dataset) -> tuple[str, ...]:
    """Return the columns that rank duplicates: publish time, then run, then tie-breakers."""
    return ("published_at", "run_id", *dataset.tie_breakers)


def curate(
    raw: DataFrame, dataset: Dataset, per: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Convert types, drop incomplete records and deduplicate within each run or ``per`` group."""
    records = filter_complete_records(raw, dataset)
    # Spark sorts by a prefix of the first key, so putting the id first resolves more comparisons.
    deduped = with_total_seconds(
        dedup_latest(records, [dataset.key, *per], precedence_columns(dataset))
    )
    return deduped.select(*per, *(name for name in deduped.columns if name not in per))


def get_current_records(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest record per key across all runs, curating and merging in one shuffle."""
    latest = curate(raw, dataset, per=())
    return latest.select(
        *(name for name in latest.columns if name != "run_id"), "run_id"
    )


class AuditedCuration:
    """Per-run curation with audit counts for every raw row, in a single pass over the input.

    ``groups`` has one row per run and id with its number of copies. A run's incomplete records are
    grouped under a null id, where rows with a non-null ``corrupt_text`` are counted as
    ``corrupt_inputs``. Cache ``groups`` before using both ``rows`` and ``counts``.
    """

    def __init__(self, raw: DataFrame, dataset: Dataset):
        self.dataset = dataset
        self._columns = ["run_id", *dataset.schema.names]
        self.kept = F.col(dataset.key).isNotNull()
        keys = [dataset.key, "run_id"]
        records = _parse_published_at(raw).withColumn(
            dataset.key, F.when(_all_not_null(dataset.required), F.col(dataset.key))
        )
        corrupt_text = (
            F.col("corrupt_text") if "corrupt_text" in raw.columns else F.lit(None)
        )
        groups = records.groupBy(*keys).agg(
            latest_record_agg(
                records.select(*self._columns), keys, precedence_columns(dataset)
            ).alias("latest"),
            F.count_if(corrupt_text.isNull()).alias("copies"),
            F.count(corrupt_text).alias("corrupt_inputs"),
        )
        self.groups = groups.select(*keys, "latest.*", "copies", "corrupt_inputs")

    def rows(self) -> DataFrame:
        """Return the same rows as ``curate``."""
        return with_total_seconds(self.groups.filter(self.kept).select(*self._columns))

    def counts(self, *extra_aggs: Column) -> DataFrame:
        """Return read, incomplete, duplicate and curated counts per run, plus ``extra_aggs``."""
        copies = F.col("copies")
        return (
            with_total_seconds(self.groups)
            .groupBy("run_id")
            .agg(
                total(copies).alias("rows_read"),
                total(F.when(~self.kept, copies)).alias("rows_incomplete"),
                total(F.when(self.kept, copies - 1)).alias("rows_repeated"),
                F.count_if(self.kept).alias("rows_curated"),
                *extra_aggs,
            )
        )


def _parse_published_at(raw: DataFrame) -> DataFrame:
    return with_column_no_pushdown(
        raw, "published_at", cast_timestamp(F.col("published_at"))
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return reduce(lambda acc, name: acc & F.col(name).isNotNull(), columns, F.lit(True))
