"""Tests for hashing, running totals, tiling and connected components."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from echoreel.llm import components
from echoreel.llm.arrays import IntegerMap, hash_byte_ranges
from echoreel.llm.components import connected_components
from echoreel.llm.tables import deduplicate_by_key, with_offsets
from echoreel.llm.texts import Texts, bounded_slices
from echoreel.llm.tiles import with_tiles
from tests.llm.support import (
    corpus,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_dicts, collect_sorted_tuples


@given(st.lists(st.none() | st.text(" \n\x0bab\x00é ", max_size=12), max_size=6))
def test_words_do_not_cross_text_boundaries(values):
    texts = Texts.of(pa.array(["skipped", *values], pa.string())[1:])
    starts, ends, bounds = texts.words()
    words = [texts.data[start:end].decode() for start, end in zip(starts, ends)]
    assert [words[a:b] for a, b in zip(bounds, bounds[1:])] == list(
        map(words_of, values)
    )


@given(st.lists(st.text("a\x00", max_size=26), max_size=30))
def test_byte_range_hashes_match_iff_contents_match(values):
    texts = Texts.of(pa.array(values, pa.string()))
    hashes = hash_byte_ranges(texts.data, texts.bounds[:-1], texts.bounds[1:])
    assert len(set(zip(values, hashes))) == len(set(values)) == len(set(hashes))


@given(st.dictionaries(st.integers(0, 300), st.integers(0, 9)))
def test_integer_map_matches_dict_lookup(entries):
    actual = IntegerMap(entries, -1)[np.arange(310)]
    assert actual.tolist() == [entries.get(key, -1) for key in range(310)]


def test_slices_are_bounded_without_splitting_oversized_texts():
    column = pa.array(["abc"] * 4 + ["x" * 50, None, "abc"])
    assert list(bounded_slices(column, 6)) == [
        slice(0, 2),
        slice(2, 4),
        slice(4, 5),
        slice(5, 7),
    ]


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    docs = corpus(
        spark, ["a", "b", None, "b", "lost", None], doc_id=[1, 1, 1, 1, None, 2]
    )
    deduplicated = deduplicate_by_key(with_conflicting_columns(docs))
    assert deduplicated.columns == with_conflicting_columns(docs).columns
    assert collect_sorted_tuples(deduplicated, "doc_id", "text", "place") == [
        (1, "b", "extra"),
        (2, None, "extra"),
    ]


def test_offsets_accumulate_across_range_partitions(spark, as_if_large):
    df = spark.range(500).select("id", (F.col("id") % 7).alias("size"))
    actual = collect_sorted_tuples(
        with_offsets(df, ["id"], offset=F.col("size")), "id", "offset"
    )
    assert actual == list(
        zip(range(500), accumulate((i % 7 for i in range(500)), initial=0))
    )


def test_bounded_tiles_pair_active_rows_with_every_row_in_their_group(spark):
    df = spark.range(70).select("id", (F.col("id") < 64).alias("group"))
    tiles = defaultdict(set)
    for row in collect_dicts(
        with_tiles(df, ["group"], "id", F.col("id") % 4 == 0, F.lit(1), 8)
    ):
        tiles[row["group"], row["low_slice"], row["high_slice"]].add(row["id"])
    tile_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    group_pairs = (
        (a, b) for a, b in combinations(range(70), 2) if (a < 64) == (b < 64)
    )
    assert tile_pairs >= {(a, b) for a, b in group_pairs if a % 4 == 0 or b % 4 == 0}
    assert max(map(len, tiles.values())) < 32
    assert Counter(group for group, _, _ in tiles)[False] == 1


def test_graph_too_large_for_one_task_is_contracted_first(spark):
    nodes = random.Random(1).sample(range(-500, 500), 60)
    path = list(zip(nodes[:29], nodes[1:30]))
    star = [(nodes[30], n) for n in nodes[31:50]]
    edges = path + star + star + list(zip(nodes[50::2], nodes[51::2]))
    graph = spark.createDataFrame([*edges, (900, 900)], "a long, b long")
    expected = sorted(reference_connected_components(nodes, edges).items())
    assert (
        collect_sorted_tuples(connected_components(graph, links_per_task=30))
        == expected
    )
    assert collect_sorted_tuples(connected_components(graph)) == expected


def test_small_graph_edges_are_distributed_across_tasks(spark, monkeypatch, tmp_path):
    original_settle = components._settle

    def settle_spy(batches):
        batches = list(batches)
        (tmp_path / str(sum(map(len, batches)))).touch()
        return original_settle(batches)

    monkeypatch.setattr(components, "_settle", settle_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    edges = [
        pair for root in range(10) for pair in combinations(range(root, 300, 10), 2)
    ]
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_tuples(actual) == [(node, node % 10) for node in range(300)]
    assert max(int(file.name) for file in tmp_path.iterdir()) < len(edges) / 4
