"""Tests for mixing sources according to target weights."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from echoreel.llm.mix_schedule import capped_shares, draw_counts, permute_indices
from echoreel.llm.mixing import mix_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    with_conflicting_columns,
    words_of,
)
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

WEIGHTS = {"hot": 1, "small": 5, "mid": 1, None: 0.5}
SETTINGS = {"total_ratio": 1.0, "most_epochs": 2, "block_words": 16, "shard_blocks": 50}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(200)] + [3_000]
    texts = [
        " " + "\n ".join(f"{doc_id}:{pos}" for pos in range(n))
        for doc_id, n in enumerate(lengths)
    ]
    sources = rng.choices(
        ["hot", "small", "mid", None, "unnamed"], [8, 1, 4, 3, 1], k=200
    )
    docs = corpus(
        spark,
        texts + EDGE_CASE_TEXTS[:3],
        source=[*sources, "hot", "mid", "blank", None],
    )
    return with_conflicting_columns(docs)


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, **SETTINGS)


def test_capped_shares_redistributes_excess_until_within_caps():
    assert capped_shares(100, [3, 1, 2, 0], [10, 100, 40, 9]).tolist() == [
        10,
        50,
        40,
        0,
    ]
    assert capped_shares(100, [1, 1], [10, 0]).tolist() == [10, 0]


@given(st.integers(0, 300), st.integers(0, 2**64 - 1))
def test_permute_indices_returns_permutation_for_any_key(size, key):
    keys = np.full(size + 1, key, np.uint64)
    permuted = permute_indices(np.arange(size + 1), np.full(size + 1, size), keys)
    assert sorted(permuted[:size]) == list(range(size)) and permuted[size] == size


def test_random_shard_counts_sum_to_quotas():
    counts = draw_counts(
        np.array([6_000, 3_000, 1_005, 0]), 100, np.random.default_rng(0)
    )
    assert counts.sum(axis=0).tolist() == [6_000, 3_000, 1_005, 0]
    assert counts.sum(axis=1).tolist() == [100] * 100 + [5]
    assert counts[:-1, 0].std() == pytest.approx(np.sqrt(100 * 0.6 * 0.4), rel=0.25)


def test_each_source_is_within_half_a_block_of_its_target(docs, mix):
    report = collect_by_id(mix.report())
    sampled_counts = Counter()
    targets = {}
    for doc_id, doc in collect_by_id(docs).items():
        row = report.pop(doc_id)
        assert (
            row["size"] == len(words_of(doc["text"]))
            and row["taken"] <= 2 * row["size"]
        )
        sampled_counts[doc["source"]] += row["taken"]
        targets[doc["source"]] = row["target"]
        assert doc["source"] != "small" or row["target"] == 2 * row["source_size"]
    assert not report and all(
        abs(sampled_counts[source] - targets[source]) <= 8 for source in targets
    )
    assert (
        targets["hot"] == pytest.approx(2 * targets[None]) and targets["unnamed"] == 0
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(docs, mix):
    blocks = collect_dicts(mix.blocks())
    sampled_docs = collect_dicts(mix.documents())
    words_by_block = [
        [w for text in block["texts"] for w in words_of(text)] for block in blocks
    ]
    word_counts = Counter(word for block in words_by_block for word in block)
    assert word_counts == Counter(
        word for row in sampled_docs for word in words_of(row["text"])
    )
    assert max(word_counts.values()) == 2
    sampled_counts = {
        doc_id: row["taken"]
        for doc_id, row in collect_by_id(mix.report()).items()
        if row["taken"]
    }
    assert (
        Counter(int(word.split(":")[0]) for word in word_counts.elements())
        == sampled_counts
    )

    # Only the last block of each source may be partial, once per epoch.
    assert sum(len(block) != 16 for block in words_by_block) <= 2 * len(WEIGHTS)
    slots = sorted((block["shard"], block["slot"]) for block in blocks)
    assert slots == [divmod(i, 50) for i in range(len(blocks))]
    originals = collect_by_id(docs)
    assert all(
        row == originals[row["doc_id"]]
        for row in sampled_docs
        if row["source"] == "small"
    )


def test_mix_depends_on_seed_but_not_on_partitioning_or_duplicates(docs, mix):
    repartitioned_mix = mix_sources(
        docs.union(docs).repartition(7), WEIGHTS, **SETTINGS
    )
    assert collect_sorted_tuples(repartitioned_mix.spans) == collect_sorted_tuples(
        mix.spans
    )
    assert collect_sorted_tuples(
        mix_sources(docs, WEIGHTS, **SETTINGS, seed=1).spans
    ) != collect_sorted_tuples(mix.spans)


def test_schedule_expanded_from_small_input_is_not_broadcast(mix):
    assert "SortMergeJoin [source_no" in get_physical_plan(mix.spans)


def test_full_epoch_preserves_long_and_edge_case_texts(spark):
    texts = [
        "\t é語 \r\n".join(map(str, range(200_000))),
        " \n padded \n",
        *EDGE_CASE_TEXTS[3:],
    ]
    docs = corpus(spark, texts, source=["hot"] * len(texts))
    assert collect_by_id(mix_sources(docs, WEIGHTS).documents()) == collect_by_id(docs)


def test_empty_corpus_returns_empty_mix(docs):
    empty_mix = mix_sources(docs.limit(0), WEIGHTS)
    assert empty_mix.report().count() == empty_mix.documents().count() == 0


def test_handles_high_cardinality_sources(spark):
    sources = [f"site{n}.example" for n in range(12_000)] + [None] * 600
    docs = corpus(spark, ["two words"] * len(sources), source=sources)
    mix = mix_sources(docs, dict.fromkeys(sources[1:], 1), total_ratio=3, most_epochs=2)
    assert collect_sorted_tuples(
        mix.report(), "doc_id", "source_size", "target", "taken"
    ) == [
        (0, 2, 0, 0),
        *((doc_id, 2, 4, 4) for doc_id in range(1, 12_000)),
        *((doc_id, 1_200, 2_400, 4) for doc_id in range(12_000, 12_600)),
    ]
