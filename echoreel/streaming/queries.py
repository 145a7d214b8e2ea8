"""Helpers for reading file streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from echoreel.session import apply_defaults, session_settings
from echoreel.sources.folders import Folder
from echoreel.sources.versioned import KeyedTable

FILES_PER_BATCH = 100_000

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
# Late records are always accepted, so state is never evicted and must not be limited by heap size.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Build a stream reader that accepts files of any age, overriding Spark's one-week default.

    Also caps listing parallelism, since Spark would otherwise list each batch with one task per
    file. That setting is left on the session because the stream reads it for as long as it runs.
    """
    apply_defaults(
        spark,
        {_LISTING_PARALLELISM_SETTING: str(spark.sparkContext.defaultParallelism)},
    )
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the files arriving in a directory as a stream with an explicit schema."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .format(file_format)
        .schema(schema)
        .load(path)
    )


def start_query(
    stream_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``on_batch`` with each micro-batch of new or updated rows.

    ``on_batch`` must be idempotent, since a batch may be replayed. Without a trigger ``interval``
    such as ``"1 minute"``, the query processes the available data and stops. Either way, it resumes
    from ``checkpoint``. State is kept in RocksDB unless the session configures another state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.option("checkpointLocation", checkpoint).start()


def read_batch_source_files(
    spark: SparkSession, checkpoint: str, batch_id: int
) -> DataFrame:
    """Read each ``source_file`` of a micro-batch from the checkpoint of a single-source stream.

    This includes empty files, which yield no rows and so do not appear in the batch itself.
    """
    log_dir = Folder(spark, f"{checkpoint}/sources/0")
    log_name = (
        f"{batch_id}.compact" if log_dir.has(f"{batch_id}.compact") else str(batch_id)
    )
    entries_df = spark.read.schema("path string, batchId long").json(
        f"{log_dir.path}/{log_name}"
    )
    # Normalize URIs with no host: the log uses ``scheme:///``, but file metadata uses ``scheme:/``.
    uri = F.regexp_replace("path", "^([^/]+):///", "$1:/").alias("source_file")
    return entries_df.filter(F.col("batchId") == batch_id).select(uri)


def start_upsert_query(
    updates_df: DataFrame,
    table_path: str,
    keys: Sequence[str],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a ``KeyedTable`` per micro-batch.

    The rows hold full aggregate values rather than increments, so replays do not double-count.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        KeyedTable(batch_df.sparkSession, table_path, keys).apply(batch_df)

    return start_query(updates_df, upsert_batch, checkpoint, interval)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own Parquet partition, overwriting it on replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all micro-batches written by ``write_batch``.

    If ``schema`` is given and nothing has been written yet, returns an empty DataFrame.
    """
    if schema is None:
        return spark.read.parquet(path).drop("batch_id")
    Folder(spark, path).create()
    return spark.read.schema(schema).parquet(path).drop("batch_id")
