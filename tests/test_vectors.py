"""Tests for vector validation, normalization, clustering and diagnostics against NumPy."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoreel.operators.clustering import Clustering, fit_clusters, cluster_examples
from echoreel.operators.embedding import (
    columns_to_vector,
    filter_valid_vectors,
    normalize_vectors,
    pack_vectors,
    unpack_vectors,
    vector_to_columns,
)
from echoreel.operators.geometry import embedding_health, principal_components
from echoreel.operators.search import nearest_neighbors
from echoreel.plans import vectors as vector_queries
from echoreel.plans.vectors_sql import UNIT_VECTORS
from tests.support import (
    INVALID_VALUE_VECTORS,
    INVALID_SHAPE_VECTORS,
    collect_sorted_tuples,
    make_vector_df,
)


@pytest.fixture
def sample_units(sql):
    """Return the IDs and unit vectors of the sample archive, ordered by ID."""
    columns = sql(UNIT_VECTORS).sort_by("vector_id").to_pydict()
    return columns["vector_id"], np.array(columns["unit_vector"])


def test_filter_and_normalize_keep_only_valid_vectors_with_expected_dimensions(spark):
    vectors_df = make_vector_df(
        spark, [[0.0, -3.0, -4.0], *INVALID_VALUE_VECTORS, *INVALID_SHAPE_VECTORS]
    )
    assert collect_sorted_tuples(filter_valid_vectors(vectors_df, 3), "vector_id") == [
        (0,)
    ]
    assert collect_sorted_tuples(normalize_vectors(vectors_df, 3)) == [
        (0, 5.0, pytest.approx([0, -0.6, -0.8]))
    ]


def test_vectors_round_trip_through_wide_format(spark):
    values = [None, *map(float, range(1_001))]
    wide_df = vector_to_columns(make_vector_df(spark, [values]), len(values))
    assert wide_df.columns[:3] == ["vector_id", "000", "001"]
    assert collect_sorted_tuples(columns_to_vector(wide_df)) == [(0, values)]


def test_packed_vectors_round_trip_and_return_same_search_results(spark):
    vectors_df = make_vector_df(spark, np.random.default_rng(0).normal(size=(50, 5)))
    questions_df = vectors_df.withColumnRenamed("vector_id", "question_id")
    packed_df = pack_vectors(vectors_df)
    assert collect_sorted_tuples(unpack_vectors(packed_df)) == collect_sorted_tuples(
        vectors_df
    )
    assert collect_sorted_tuples(
        nearest_neighbors(questions_df, packed_df, 3)
    ) == collect_sorted_tuples(nearest_neighbors(questions_df, vectors_df, 3))


def test_mean_pairwise_cosine_matches_brute_force(spark):
    valid_vectors = np.array([[1, 2, 2], [1, 2, 2], [0, 3, 4], [-1, 0, 0]], float)
    unit_vectors = valid_vectors / np.linalg.norm(valid_vectors, axis=1)[:, None]
    mean_cosine = np.mean([a @ b for a, b in combinations(unit_vectors, 2)])
    health_df = embedding_health(
        make_vector_df(
            spark, [*valid_vectors, *INVALID_VALUE_VECTORS, *INVALID_SHAPE_VECTORS]
        )
    )
    assert collect_sorted_tuples(
        health_df, "dimensions", "vectors", "sound_vectors", "mean_pair_cosine"
    ) == [
        (0, 2, 0, None),
        (2, 1, 1, None),
        (3, 8, 4, pytest.approx(mean_cosine)),
    ]


def test_pca_explained_variance_matches_covariance_eigenvalues(
    spark, data_dir, sample_units
):
    ids, unit_vectors = sample_units
    variances = np.linalg.eigvalsh(np.cov(unit_vectors.T))[::-1]
    variance_ratios = variances / variances.sum()
    expected = [
        (n + 1, len(ids), variances[n], variance_ratios[n], variance_ratios.cumsum()[n])
        for n in range(10)
    ]
    actual = collect_sorted_tuples(
        vector_queries.embedding_principal_components(spark, data_dir)
    )
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_pca_omits_zero_variance_components(spark):
    one_direction = [
        [1.0, 0.0, 0.0],
        [5.0, 0.0, 0.0],
        *INVALID_VALUE_VECTORS,
        *INVALID_SHAPE_VECTORS,
    ]
    assert principal_components(
        make_vector_df(spark, one_direction), dimensions=3
    ).isEmpty()
    components_df = principal_components(
        make_vector_df(spark, [*one_direction, [0.0, 1.0, 0.0]]), dimensions=3
    )
    assert collect_sorted_tuples(components_df) == [pytest.approx((1, 3, 2 / 3, 1, 1))]


def test_centroids_converge_to_cluster_means(spark, data_dir, sample_units):
    ids, unit_vectors = sample_units
    assignments = collect_sorted_tuples(
        vector_queries.cluster_comment_vectors(spark, data_dir)
    )
    actual_ids, labels, sizes, distances = map(np.array, zip(*assignments))
    assert actual_ids.tolist() == ids
    assert set(labels) == set(range(20))
    assert sizes.tolist() == np.bincount(labels)[labels].tolist()
    centroids = np.array(
        [unit_vectors[labels == label].mean(axis=0) for label in range(20)]
    )
    distance_matrix = ((unit_vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(ids)), labels], abs=1e-9
    )
    assert distance_matrix.min(axis=1).sum() >= 0.99 * distances.sum()


def test_cluster_count_is_capped_by_distinct_unit_vectors(spark, tmp_path):
    vectors = [
        *[[1.0, 0.0, 0.0]] * 50,
        [7.0, 0.0, 0.0],
        [0.0, 1.0, 0.0],
        *INVALID_VALUE_VECTORS,
    ]
    fit_clusters(make_vector_df(spark, vectors), k=5).save(spark, str(tmp_path))
    model = Clustering.load(spark, str(tmp_path))
    assert sorted(model.sizes) == [1, 51]
    assignments_df = model.assign(
        make_vector_df(spark, [[0.0, 4.0, 3.0], *INVALID_VALUE_VECTORS]), ["vector_id"]
    )
    assert collect_sorted_tuples(assignments_df.drop("cluster")) == [
        (0, 1, pytest.approx(0.4))
    ]


def test_cluster_examples_are_distinct_texts_nearest_to_centroid(spark):
    offset_by_text = {"a": 0.0, " ": 0.0, "b": 0.1, "far": 0.5}
    vectors = [[1.0, offset] for offset in offset_by_text.values()] + [
        [1.0, 0.0],
        [0.0, 1.0],
    ]
    text = F.lit([*offset_by_text, "a", "other"])[F.col("vector_id").cast("int")]
    comments_df = make_vector_df(spark, vectors).withColumns(
        {"comment_text": text, "video_id": text}
    )
    examples_df = cluster_examples(
        comments_df, Clustering(np.eye(2), np.eye(2), np.array([5, 1])), n=2
    )
    assert collect_sorted_tuples(
        examples_df, "cluster", "example_no", "vector_id", "comment_text"
    ) == [
        (0, 1, 0, "a"),
        (0, 2, 2, "b"),
        (1, 1, 5, "other"),
    ]
