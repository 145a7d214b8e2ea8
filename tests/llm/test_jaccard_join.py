"""Tests for the parity-sketch Jaccard join against a brute-force reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from echoreel.llm import sketch_screen
from echoreel.llm.jaccard_join import drop_near_duplicates, similar_documents
from echoreel.llm.parity_sketches import ShingleSets, Similarity
from echoreel.llm.texts import Texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_tuples


def shingles(text, length=5):
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return {tuple(words[start : start + length]) for start in starts}


def brute_force_jaccard(texts, threshold=Fraction(3, 4), length=5):
    shingle_sets = [shingles(text, length) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    components = reference_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(shingle_set), components[doc_id], degrees[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def edited(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 2)] = random_words(rng, rng.randint(0, 2))
    return words


def make_edge_case_corpus():
    """Build pairs near the threshold and band limits, a chain, a large cluster and boilerplate."""
    rng, docs = random.Random(1), []
    for length in [*range(1, 30), *range(100, 180, 2), *range(480, 560, 8)]:
        words = random_words(rng, length)
        docs += [words, edited(rng, words, length // 35 + rng.randint(0, 1))]
        words = random_words(rng, length)
        docs += [words, words[: round((length - 4) * 0.75) + 4]]
    for _ in range(25):
        docs.append(edited(rng, docs[-1], 8))
    base_words = random_words(rng, 120)
    boilerplate = random_words(rng, 70)
    docs += [edited(rng, base_words, rng.randint(0, 5)) for _ in range(200)]
    docs += [boilerplate + random_words(rng, rng.randint(8, 40)) for _ in range(120)]
    rng.shuffle(docs)
    return [" ".join(words) for words in docs]


def test_sketch_distance_is_bounded_by_symmetric_difference():
    texts = sorted(text for text in make_edge_case_corpus() if text)[:200]
    shingle_sets = ShingleSets.of(Texts.of(pa.array(texts)), 5)
    sketches = shingle_sets.bit_sketches()
    similarity = Similarity(Fraction(3, 4))
    entries = similarity.entries(shingle_sets.sizes)
    entry_ids, signatures = similarity.cells(shingle_sets, entries)
    for x, y in combinations(range(len(entries.rows)), 2):
        a, b = entries.rows[[x, y]]
        if b == a + 1 and entries.bands[x] == entries.bands[y]:
            difference = len(shingles(texts[a]) ^ shingles(texts[b]))
            assert shingle_sets.difference(a, b) == difference
            assert np.bitwise_count(sketches[a] ^ sketches[b]).sum() <= difference
            assert (
                len(
                    np.setdiff1d(signatures[entry_ids == x], signatures[entry_ids == y])
                )
                <= difference
            )


@pytest.mark.parametrize(
    "threshold, length, slice_shingles",
    [("0.75", 5, 2**18), ("0.75", 5, 4_000), ("0.9", 2, 9_000)],
)
def test_components_and_degrees_match_brute_force(
    spark, monkeypatch, threshold, length, slice_shingles
):
    monkeypatch.setattr(sketch_screen, "SHINGLES_PER_SHARD", slice_shingles)
    texts = make_edge_case_corpus()
    actual = similar_documents(
        corpus(spark, texts), float(threshold), length, slice_shingles, True
    )
    assert collect_sorted_tuples(actual) == brute_force_jaccard(
        texts, Fraction(threshold), length
    )


def test_shard_merges_duplicate_cells_incrementally(monkeypatch):
    monkeypatch.setattr(sketch_screen, "SHINGLES_PER_SHARD", 1)
    texts = [random_text(random.Random(seed), 60) for seed in (1, 1, 2, 1)]
    similarity = Similarity(Fraction(3, 4))
    batches = []
    for doc_id, text in enumerate(texts):
        shingle_sets = ShingleSets.of(Texts.of(pa.array([text])), 5)
        batches.append(
            sketch_screen._partition_by_cell(
                np.array([doc_id]), shingle_sets, similarity, shards=1
            )
        )
    assert sketch_screen._filter_unique_runs(iter(batches))["doc_id"].tolist() == [2]


def test_keeps_one_document_per_component_with_edge_case_rows(spark):
    long_text = random_text(random.Random(2), 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        "a b c d e f g h",
        "a b c d e f g",
    ]
    texts += [long_text, f"{long_text[:-5_000]} the end", "x " * 9, "x " * 5, "x " * 4]
    docs = with_conflicting_columns(corpus(spark, texts))
    invalid_id_docs = with_conflicting_columns(
        corpus(spark, ["one", "one"], doc_id=[3, None])
    )
    deduplicated = drop_near_duplicates(docs.union(invalid_id_docs))
    assert deduplicated.columns == docs.columns
    expected = [
        (doc_id,)
        for doc_id, _, component, _ in brute_force_jaccard(texts)
        if doc_id == component
    ]
    assert collect_sorted_tuples(deduplicated, "doc_id") == expected
    assert {8, 9, 10, 14, 16, 18} == set(range(len(texts))) - {
        doc_id for doc_id, in expected
    }


def test_empty_corpus_returns_no_rows(spark):
    assert similar_documents(corpus(spark, [])).count() == 0
