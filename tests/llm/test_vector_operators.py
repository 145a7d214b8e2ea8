"""Tests for binary-quantized search and the subspace similarity join, checked by brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoreel.llm.embedding_dedup import dedup_embeddings
from echoreel.llm.neighbours import build_code_index, measure_recall, search_code_index
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import INVALID_VALUE_VECTORS, collect_sorted_tuples, make_vector_df


def embeddings(spark, vectors):
    return make_vector_df(spark, vectors, "vec_id")


def exact_nearest_neighbours(vectors, query_ids, k):
    vectors_f64 = vectors.astype(float)
    for query_id in query_ids:
        scores = (vectors_f64 * vectors_f64[query_id]).sum(axis=1)
        ranked = [row for row in np.argsort(-scores, kind="stable") if row != query_id]
        yield from (
            (query_id, rank, row, scores[row]) for rank, row in enumerate(ranked[:k], 1)
        )


def test_search_has_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = np.float32(
        (rng.normal(size=(6_000, 48)) + 0.5) * rng.uniform(0.5, 2, (6_000, 1))
    )
    df = embeddings(spark, vectors).coalesce(2)
    index = build_code_index(df)
    queries = df.filter("vec_id % 100 = 0")
    hits = collect_sorted_tuples(
        search_code_index(index, queries, 20, block_bytes=100_000)
    )
    expected = {
        (q, row): s
        for q, _, row, s in exact_nearest_neighbours(vectors, range(0, 6_000, 100), 20)
    }
    correct_hits = [hit for hit in hits if expected.get((hit[0], hit[2])) == hit[3]]
    assert len(hits) == len(expected) and len(correct_hits) >= 0.99 * len(expected)
    assert measure_recall(index, queries, 20) == pytest.approx(
        len(correct_hits) / len(expected)
    )
    # Relying on the estimated scores alone lowers recall, which shows the error bounds are needed.
    overpruned_hits = collect_sorted_tuples(
        search_code_index(index, queries, 20, confidence=-2.0), "query_id", "vec_id"
    )
    assert len(expected.keys() & set(overpruned_hits)) < len(correct_hits)


def test_search_breaks_ties_by_smallest_id(spark):
    vectors = np.float32(np.random.default_rng(1).normal(size=(300, 20)))
    vectors[::3] = vectors[0]
    df = embeddings(spark, vectors).repartition(5)
    hits = search_code_index(build_code_index(df), df.filter("vec_id IN (0, 150)"), 5)
    assert collect_sorted_tuples(hits) == list(
        exact_nearest_neighbours(vectors, [0, 150], 5)
    )


def test_search_ignores_invalid_vectors(spark):
    vectors = [
        [1.0, 0.0, 0.0],
        [-2.0, 0.0, 0.0],
        [3.0, 4.0],
        [1e30, 1e30],
        *INVALID_VALUE_VECTORS,
    ]
    df = embeddings(spark, [*vectors, None, []])
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    df = with_conflicting_columns(df)
    hits = search_code_index(build_code_index(df), df, 20)
    assert [hit[:3] for hit in collect_sorted_tuples(hits)] == [
        (0, 1, 1),
        (1, 1, 0),
        (2, 1, 3),
        (3, 1, 2),
    ]
    assert search_code_index(build_code_index(df.limit(0)), df, 20).count() == 0
    assert search_code_index(build_code_index(df), df.limit(0), 20).count() == 0


@pytest.mark.parametrize("slice_values", [2**20, 20 * 50])
def test_similarity_join_matches_brute_force(spark, slice_values):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 20)) + 0.3
    near_threshold = base[:150] + rng.normal(size=(150, 20)) * 0.33
    cluster = base[200] + rng.normal(size=(300, 20)) * 0.2
    duplicates = [*cluster[:40], *base[:9]]
    vectors = np.float32(
        rng.permutation([*base, *near_threshold, *cluster, *duplicates])
    )
    vectors[::7] *= 4

    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (row, adjacency[row].sum(), component_ids[row], component_ids[row] == row)
        for row in range(len(normalized))
    ]
    actual = dedup_embeddings(embeddings(spark, vectors), slice_values=slice_values)
    assert collect_sorted_tuples(actual) == expected


def test_dedup_never_matches_invalid_vectors_even_if_identical(spark):
    invalid = [*INVALID_VALUE_VECTORS, [math.inf] * 3, None, []]
    df = embeddings(
        spark, [[1.0, 2.0], [1e30, 2e30], [1.0, 2.0, 0.0], [5.0], *invalid, *invalid]
    )
    df = df.union(df).union(df.withColumn("vec_id", F.lit(None)))
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in range(2, 4 + 2 * len(invalid))
    ]
    actual = dedup_embeddings(with_conflicting_columns(df))
    assert collect_sorted_tuples(actual) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        *singletons,
    ]
    assert dedup_embeddings(df.limit(0)).count() == 0
