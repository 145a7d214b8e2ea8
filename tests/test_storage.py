"""Tests for run partitions, versioned tables, catalog tables and the shared directory."""

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from echoreel.session import checkpoint_dataframe, session_settings, get_shared_dir
from echoreel.sources.catalog import (
    register_external_table,
    create_scratch_database,
    scan_vector_table,
    overwrite_vector_table,
)
from echoreel.sources.runs import RunStore, extract_run_id
from echoreel.sources.versioned import (
    KeyedTable,
    load_snapshot,
    save_snapshot,
    list_superseded_versions,
)
from tests.support import get_physical_plan, collect_sorted_tuples, make_vector_df


def runs(spark, *rows):
    return spark.createDataFrame(list(rows), "run_id string, value int")


def make_keyed_df(spark, **values):
    return spark.createDataFrame(list(values.items()), "key string, value int")


def inject_failure(df):
    return df.withColumn("value", F.raise_error("stopped").cast("int"))


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_rerun_overwrites_only_target_partitions_even_without_new_rows(
    spark, tmp_path, file_format
):
    store = RunStore(spark, str(tmp_path), file_format)
    initial_df = runs(spark, ("a", 1), ("b", 2), ("b", 2), ("c", 3))
    store.replace(initial_df, ["a", "b", "c"])
    files_before = sorted(Path(store.location("b")).iterdir())
    store.replace(runs(spark, ("c", None), ("b", 9)), ["a", "c"])
    assert collect_sorted_tuples(store.read(initial_df.schema)) == [
        ("b", 2),
        ("b", 2),
        ("c", None),
    ]
    assert sorted(Path(store.location("b")).iterdir()) == files_before


def test_failed_rerun_preserves_existing_rows(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    df = runs(spark, ("a", 1))
    store.replace(df, ["a"])
    with pytest.raises(PySparkException, match="stopped"):
        store.replace(inject_failure(df), ["a"])
    assert collect_sorted_tuples(store.read()) == [("a", 1)]


def test_run_ids_round_trip_as_strings(spark, tmp_path):
    run_ids = ["", "001", "1e3", "a b+c%20", "a:b/c=d*", "週"]
    store = RunStore(spark, str(tmp_path))
    rows = [(run_id, n) for n, run_id in enumerate(run_ids)]
    store.replace(runs(spark, *rows), run_ids)
    assert store.run_ids() == run_ids
    assert collect_sorted_tuples(store.read()) == rows
    raw_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
    assert (
        collect_sorted_tuples(
            raw_df.select(extract_run_id(F.col("_metadata.file_path")), "value")
        )
        == rows
    )


def test_reading_one_run_prunes_other_partitions(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    store.replace(runs(spark, ("a", 1), ("b", 2)), ["a", "b"])
    assert "PartitionFilters: [(coalesce(run_id" in get_physical_plan(
        store.read(run_ids=["a"])
    )


def test_reregistering_table_discovers_new_partition(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    table_name = f"{create_scratch_database(spark, 'test')}.runs"
    for run_id in ("001", "002"):
        df = runs(spark, (run_id, 1))
        store.replace(df, [run_id])
        register_external_table(store, table_name, df.schema)
    assert collect_sorted_tuples(spark.table(table_name), "run_id", "value") == [
        ("001", 1),
        ("002", 1),
    ]


def test_registration_resolves_relative_path_and_rejects_conflicting_location(
    spark, tmp_path
):
    df = runs(spark, ("a", 1))
    table_name = f"{create_scratch_database(spark, 'test')}.runs"
    store = RunStore(spark, os.path.relpath(tmp_path / "it's 100% here"))
    store.replace(df, ["a"])
    register_external_table(store, table_name, df.schema)
    assert spark.table(table_name).count() == 1
    with pytest.raises(ValueError, match="already stands for"):
        register_external_table(
            RunStore(spark, str(tmp_path / "elsewhere")), table_name, df.schema
        )


def test_scan_filters_overwritten_vector_table_by_dimensions(spark):
    table_name = f"{create_scratch_database(spark, 'test')}.vectors"
    for _ in range(2):
        overwrite_vector_table(
            make_vector_df(spark, [[1.0], [1.0, 2.0], None, [3.0], [4.0]]), table_name
        )
    assert collect_sorted_tuples(
        scan_vector_table(spark, table_name, [1]), "vector_id"
    ) == [(0,), (3,), (4,)]
    assert collect_sorted_tuples(
        scan_vector_table(spark, table_name, [1, 2], 2), "vector_id"
    ) == [(0,), (1,), (3,)]
    assert scan_vector_table(spark, table_name, []).isEmpty()


def test_snapshot_is_replaced_only_after_successful_write(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_snapshot(spark, str(tmp_path))
    initial_df = save_snapshot(make_keyed_df(spark, a=1), str(tmp_path))
    save_snapshot(make_keyed_df(spark, b=2), str(tmp_path))
    with pytest.raises(PySparkException, match="stopped"):
        save_snapshot(inject_failure(make_keyed_df(spark, c=3)), str(tmp_path))
    assert collect_sorted_tuples(load_snapshot(spark, str(tmp_path))) == [("b", 2)]
    assert collect_sorted_tuples(initial_df) == [("a", 1)]


def test_keyed_table_applies_upserts_and_deletes_across_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3), {}
    batches = [
        ({"a": 1, "b": 2}, ""),
        ({"a": 3}, "b"),
        ({"b": 4}, ""),
        ({"c": None}, "a"),
        ({}, "z"),
    ]
    for upserts, deletes in batches:
        table.apply(
            make_keyed_df(spark, **upserts),
            make_keyed_df(spark, **dict.fromkeys(deletes)),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


@pytest.mark.usefixtures("as_if_large")
def test_changed_keys_are_broadcast_within_threshold_and_compacted_above_it(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], broadcast_keys=1)
    table.replace(make_keyed_df(spark, a=1, b=2, c=3))
    table.apply(make_keyed_df(spark, a=4))
    table.optimize_for_reading()
    assert "BroadcastHashJoin" in get_physical_plan(table.read())
    table.apply(make_keyed_df(spark, b=5))
    assert "SortMergeJoin" in get_physical_plan(table.read())
    table.optimize_for_reading()
    assert "Join" not in get_physical_plan(table.read())
    assert collect_sorted_tuples(table.read()) == [("a", 4), ("b", 5), ("c", 3)]


@pytest.mark.usefixtures("as_if_large")
def test_large_change_batches_do_not_shuffle_or_rewrite_snapshot(spark, tmp_path):
    def make_range_df(keys, value):
        ids_df = spark.range(keys.start, keys.stop, keys.step, numPartitions=2)
        return ids_df.select(F.col("id").alias("key"), F.lit(value).alias("value"))

    table = KeyedTable(spark, str(tmp_path), ["key"], broadcast_keys=100)
    table.replace(make_range_df(range(500), 0))
    expected = dict.fromkeys(range(500), 0)
    batches = [
        (range(0, 900, 3), range(1, 900, 9)),
        (range(0, 900, 4), range(3, 900, 10)),
    ]
    for value, (upserts, deletes) in enumerate(batches, start=1):
        table.apply(make_range_df(upserts, value), make_range_df(deletes, 0))
        table.optimize_for_reading()
        expected |= dict.fromkeys(upserts, value)
        expected = {
            key: current_value
            for key, current_value in expected.items()
            if key not in deletes
        }
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
        assert (
            "Exchange"
            not in get_physical_plan(table.read()).split("BroadcastExchange")[0]
        )
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_small_updates_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=4)
    initial_df = spark.range(20_000).select(
        F.md5(F.bin("id")).alias("key"), F.lit(-1).alias("value")
    )
    table.replace(initial_df.union(make_keyed_df(spark, gone=0)))
    table.apply(make_keyed_df(spark), make_keyed_df(spark, gone=None))
    for batch in range(20):
        table.apply(make_keyed_df(spark, **{"ab"[batch % 2]: batch}).coalesce(1))
        active_dirs = set(map(str, tmp_path.iterdir())) - set(
            list_superseded_versions(spark, str(tmp_path))
        )
        assert len(active_dirs) <= 4
    assert collect_sorted_tuples(table.read().filter("value >= 0")) == [
        ("a", 18),
        ("b", 19),
    ]
    assert table.read().count() == 20_002
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert all(
        any(directory in file for directory in active_dirs)
        for file in table.read().inputFiles()
    )


def test_failed_update_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.apply(make_keyed_df(spark, a=1))
    with pytest.raises(PySparkException, match="stopped"):
        table.apply(inject_failure(make_keyed_df(spark, a=2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    table.apply(make_keyed_df(spark, a=3))
    assert collect_sorted_tuples(table.read()) == [("a", 3)]


def test_checkpoints_are_written_to_shared_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpoint_dataframe(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_do_not_override_user_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session_settings(spark, {configured_key: "1", unset_key: "1"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "1")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
