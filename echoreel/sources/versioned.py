"""Versioned Parquet tables whose overwrites and upserts never modify files used by readers.

Each write goes to a new numbered directory that becomes visible only once its commit marker exists,
so an interrupted write leaves the previous version readable. This module never deletes superseded
versions; ``list_superseded_versions`` lists them. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoreel.operators.frames import union_by_name
from echoreel.operators.joins import (
    BROADCAST_IDS,
    is_broadcastable,
    filter_by_bitmap,
    bitmap_word_index,
)
from echoreel.sources.folders import Folder

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_VERSION_NAME_PATTERN = re.compile(rf"\d{{10}}-({_SNAPSHOT}|{_CHANGES})")
_SCHEMA = "_SCHEMA"
_COMMITTED = "_COMMITTED"
_TOMBSTONE_COLUMN = "row_deleted"
# Compaction starts at the oldest version whose later changes total this fraction of its size.
_REWRITE_RATIO = 0.25


def save_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Commit ``df`` as the table's new snapshot and read it back.

    Reading the result does not recompute the lineage of ``df``, such as model calls.
    """
    return _read(df.sparkSession, _commit_version(df, path, _SNAPSHOT))


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot written by ``save_snapshot``."""
    return _read(spark, _require_live_versions(spark, path)[0])


def save_model(spark: SparkSession, parameters: pa.Table, path: str) -> None:
    """Save a fitted model's parameters as one file, as their size does not grow with the data."""
    _commit_version(spark.createDataFrame(parameters).coalesce(1), path, _SNAPSHOT)


def load_model(spark: SparkSession, path: str) -> pa.Table:
    """Load the latest parameters written by ``save_model``."""
    return load_snapshot(spark, path).toArrow()


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """List superseded version directories, which can be deleted once their readers finish."""
    live_versions = _require_live_versions(spark, path)
    versions = (f"{path}/{name}" for name in _list_version_names(spark, path))
    return [
        version
        for version in versions
        if version < live_versions[-1] and version not in live_versions
    ]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a changelog.

    The cost of an update scales with the size of the changes, not of the table. Once
    ``max_changes`` change versions accumulate, the most recent ones are compacted. Older versions,
    and eventually the snapshot, are included only if the newer ones total a significant fraction
    of their size. Keys must not be null.

    Reads drop stale rows with a broadcast anti-join on the keys while the changelog is small.
    Otherwise they use a bitmap of row positions, which shuffles only the keys. Full rows are
    shuffled only if the table is also too large to broadcast that bitmap.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    max_changes: int = 16
    broadcast_keys: int = BROADCAST_IDS

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(_list_live_versions(self.spark, self.path))

    def read(self) -> DataFrame:
        """Read the current state of the table. Later writes do not affect the result."""
        snapshot_path, *change_paths = _require_live_versions(self.spark, self.path)
        snapshot_df = _read(self.spark, snapshot_path)
        if not change_paths:
            return snapshot_df
        changed_keys_df = _read(self.spark, *change_paths).select(*self.keys)
        if is_broadcastable(changed_keys_df, self.broadcast_keys):
            changed_keys_df = F.broadcast(changed_keys_df)
        elif self._has_few_places([snapshot_path, *change_paths]):
            return self._read_by_place(snapshot_path, change_paths)
        unchanged_df = snapshot_df.join(
            changed_keys_df, list(self.keys), "left_anti"
        ).select(*snapshot_df.columns)
        upserted_df = (
            self._last_changes(change_paths)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .select(*snapshot_df.columns)
        )
        return unchanged_df.unionByName(upserted_df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        _commit_version(df, self.path, _SNAPSHOT)

    def apply(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Atomically insert or update ``upserts`` and delete the keys in ``deletes``.

        Each key may appear at most once across both inputs. The operation is idempotent.
        """
        versions = _list_live_versions(self.spark, self.path)
        if not versions:
            self.replace(upserts)
            return
        changes_df = upserts.withColumn(_TOMBSTONE_COLUMN, F.lit(False))
        if deletes is not None:
            tombstones_df = deletes.select(
                *self.keys, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        _commit_version(changes_df, self.path, _CHANGES)
        if len(versions) >= self.max_changes:
            self._merge_newest()

    def optimize_for_reading(self) -> None:
        """Compact the changelog now if every read would otherwise shuffle the full table."""
        snapshot_path, *change_paths = _require_live_versions(self.spark, self.path)
        if not change_paths or is_broadcastable(
            _read(self.spark, *change_paths), self.broadcast_keys
        ):
            return
        if not self._has_few_places([snapshot_path, *change_paths]):
            self._merge_newest()

    def _places(self, versions: Sequence[str]) -> DataFrame:
        """Return the key, row position and ``_version`` of every stored row."""
        return union_by_name(
            _select_with_row_position(
                _read(self.spark, version), *self.keys
            ).withColumn("_version", F.lit(index))
            for index, version in enumerate(versions)
        )

    def _has_few_places(self, versions: Sequence[str]) -> bool:
        """Return whether a bitmap of all rows can be broadcast, counting each word as two keys."""
        bitmap_words_df = (
            self._places(versions).select("_file", bitmap_word_index("_row")).distinct()
        )
        return is_broadcastable(bitmap_words_df, self.broadcast_keys // 2)

    def _read_by_place(
        self, snapshot_path: str, change_paths: Sequence[str]
    ) -> DataFrame:
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        positions_df = self._places([snapshot_path, *change_paths]).withColumn(
            "_newest", latest_version
        )
        stale_df = positions_df.filter(F.col("_version") < F.col("_newest"))
        snapshot_df = _read(self.spark, snapshot_path)
        upserted_df = _read(self.spark, *change_paths).filter(~F.col(_TOMBSTONE_COLUMN))
        all_rows_df = union_by_name(
            _select_with_row_position(df, *snapshot_df.columns)
            for df in (snapshot_df, upserted_df)
        )
        current_df = filter_by_bitmap(
            all_rows_df, stale_df, "_row", "left_anti", within=["_file"]
        )
        return current_df.select(*snapshot_df.columns)

    def _merge_newest(self) -> None:
        versions = _require_live_versions(self.spark, self.path)
        sizes = [Folder(self.spark, version).size() for version in versions]
        candidate_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _REWRITE_RATIO * size
        )
        start = next(candidate_indices, None)
        if start == 0:
            self.replace(self.read())
        elif start:
            _commit_version(
                self._last_changes(versions[start:]),
                self.path,
                _CHANGES,
                versions[start - 1],
            )

    def _last_changes(self, change_paths: Sequence[str]) -> DataFrame:
        changes_df = _read(self.spark, *change_paths)
        if len(change_paths) == 1:
            return changes_df
        # Directory names sort in commit order, so the greatest path holds a key's latest change.
        latest_change = F.max_by(
            F.struct(*changes_df.columns), "_metadata.file_path"
        ).alias("last")
        return changes_df.groupBy(*self.keys).agg(latest_change).select("last.*")


def _commit_version(
    df: DataFrame, path: str, kind: str, parent_version: str = ""
) -> str:
    """Commit a new version and return its path.

    Compacted changes record a ``parent_version`` and supersede all versions in between.
    """
    existing_names = _list_version_names(df.sparkSession, path)
    version_number = int(existing_names[-1].split("-")[0]) + 1 if existing_names else 1
    version_dir = Folder(df.sparkSession, f"{path}/{version_number:010d}-{kind}")
    df.write.parquet(version_dir.path)
    version_dir.write(_SCHEMA, df.schema.json())
    version_dir.write(_COMMITTED, parent_version.rpartition("/")[2])
    return version_dir.path


def _read(spark: SparkSession, *versions: str) -> DataFrame:
    schema = StructType.fromJson(json.loads(Folder(spark, versions[-1]).read(_SCHEMA)))
    return spark.read.schema(schema).parquet(*versions)


def _select_with_row_position(scan_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the file path hash (``_file``) and in-file row index (``_row``)."""
    file_hash = F.xxhash64("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return scan_df.select(*columns, file_hash.alias("_file"), row_index.alias("_row"))


def _list_version_names(spark: SparkSession, path: str) -> list[str]:
    return list(filter(_VERSION_NAME_PATTERN.fullmatch, Folder(spark, path).names()))


def _list_live_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of the latest committed snapshot and the live changes committed after it."""
    root = Folder(spark, path)
    live_versions = []
    upper_bound = None
    for name in reversed(_list_version_names(spark, path)):
        marker = f"{name}/{_COMMITTED}"
        if (upper_bound is None or name <= upper_bound) and root.has(marker):
            live_versions.insert(0, f"{path}/{name}")
            upper_bound = root.read(marker) or name
            if name.endswith(_SNAPSHOT):
                return live_versions
    return []


def _require_live_versions(spark: SparkSession, path: str) -> list[str]:
    if versions := _list_live_versions(spark, path):
        return versions
    raise FileNotFoundError(f"No committed table at {path}")
