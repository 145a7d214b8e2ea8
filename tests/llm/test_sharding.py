"""Tests for Hilbert curve sharding."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from echoreel.llm.sharding import (
    assign_shards,
    shard_ranges,
    with_hilbert_index,
    write_shards,
)
from tests.llm.support import collect_by_id, corpus, with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples


def collect_shards(assignment):
    shards = defaultdict(list)
    for row in sorted(
        collect_dicts(assignment), key=lambda row: (row["curve_index"], row["doc_id"])
    ):
        assert row["slot"] == len(shards[row["shard"]]) and row["shard"] == max(shards)
        shards[row["shard"]].append(row["doc_id"])
    return shards


@pytest.mark.parametrize("axes, bits", [("x", 3), ("xy", 4), ("xyz", 3)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = spark.createDataFrame(
        list(product(range(2**bits), repeat=len(axes))), list(axes)
    )
    indexed = with_hilbert_index(
        cells.withColumn("cell", F.array(*axes)), list(axes), bits
    )
    indexes, path = zip(*collect_sorted_tuples(indexed, "curve_index", "cell"))
    assert indexes == tuple(range(2 ** (bits * len(axes))))
    assert all(
        sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(path, path[1:])
    )


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(1)
    age = [rng.random() for _ in range(4_000)]
    size = [int(9 ** rng.uniform(2, 9)) for _ in range(4_000)]
    docs = corpus(spark, ["text"] * 4_000, age=age, size=size)
    write_shards(
        docs, assign_shards(docs, ["age", "size"], 64), str(tmp_path / "shards")
    )
    ranges = collect_dicts(
        shard_ranges(spark.read.parquet(str(tmp_path / "shards")), ["age", "size"])
    )
    assert len(ranges) == 64 and {shard["rows"] for shard in ranges} == {62, 63}
    for column, values in (("age", age), ("size", size)):
        for value in values[:50]:
            assert (
                sum(s[column]["min"] <= value <= s[column]["max"] for s in ranges) <= 20
            )


def test_shard_weights_are_balanced_despite_nulls_ties_and_skew(spark, as_if_large):
    rng = random.Random(2)
    texts = [rng.choice([None, "", "x" * rng.randint(1, 90)]) for _ in range(900)]
    sources = rng.choices(["hot", "a", "é", None], [9, 1, 1, 1], k=900)
    docs = corpus(spark, texts, source=sources).withColumn(
        "lang", F.lit(None).cast("string")
    )
    docs = with_conflicting_columns(
        docs.union(docs).union(docs.withColumn("doc_id", F.lit(None)))
    )
    shards = collect_shards(
        assign_shards(docs, ["source", "lang"], 7, weight=F.length("text"))
    )
    weights = [
        sum(len(texts[doc_id] or "x") for doc_id in shard) for shard in shards.values()
    ]
    assert sorted(sum(shards.values(), [])) == list(range(900)) and len(shards) == 7
    assert all(abs(weight - sum(weights) / 7) <= 90 for weight in weights)


def test_small_or_empty_corpus_leaves_shards_empty(spark):
    docs = corpus(spark, ["b", "a"])
    actual = collect_by_id(assign_shards(docs, ["text"], 16))
    assert [(actual[doc_id]["shard"], actual[doc_id]["slot"]) for doc_id in (1, 0)] == [
        (0, 0),
        (8, 0),
    ]
    assert assign_shards(docs.limit(0), ["text", "doc_id", "text"], 16).count() == 0
