"""Tests for exact and approximate vector search against a brute-force baseline."""

import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from echoreel.jobs.vector_index import build_vector_index, search_vector_index
from echoreel.operators import search
from echoreel.operators.clustering import Clustering
from echoreel.operators.matrices import from_matrix
from echoreel.operators.scoring import (
    GROUP,
    TopKScorer,
    Cosine,
    K_COLUMN,
    SquaredDistance,
)
from echoreel.operators.search import (
    nearest_neighbors,
    retrieve_similar,
    similarity_distribution,
)
from echoreel.operators.tiling import SearchLimits
from echoreel.plans import vectors as vector_queries
from echoreel.plans.vectors_sql import COSINE_RANKING
from echoreel.sources.versioned import load_snapshot
from tests.support import (
    INVALID_VALUE_VECTORS,
    INVALID_SHAPE_VECTORS,
    get_physical_plan,
    collect_dicts,
    collect_sorted_tuples,
    make_vector_df,
)

LIMITS = {
    "broadcast": SearchLimits(),
    "divided": SearchLimits(
        broadcast_hits=40, tile_questions=7, tile_vectors=900, slots=2
    ),
}
parametrize_search_limits = pytest.mark.parametrize(
    "limits", LIMITS.values(), ids=LIMITS
)


def random_vectors(num_rows: int, dimensions: int = 3, seed: int = 0) -> np.ndarray:
    return (
        np.random.default_rng(seed)
        .normal(size=(num_rows, dimensions))
        .astype(np.float32)
        .astype(float)
    )


def cosines(question: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(corpus, axis=1) * np.linalg.norm(question)
    return (corpus * question).sum(axis=1) / norms


def distances(question: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    return ((corpus - question) ** 2).sum(axis=1)


@parametrize_search_limits
@pytest.mark.parametrize("metric", [Cosine, SquaredDistance])
def test_top_k_and_tie_breaking_match_brute_force_with_duplicate_vectors(
    spark, metric, limits
):
    corpus = random_vectors(6_000)
    questions = random_vectors(20, seed=1)
    corpus[::3] = questions[9]
    questions_df = make_vector_df(
        spark, [*questions, *INVALID_VALUE_VECTORS[1:], None, []], "question_id"
    )
    corpus_df = make_vector_df(
        spark, [*corpus, *INVALID_VALUE_VECTORS[1:], *INVALID_SHAPE_VECTORS]
    )
    shuffled_df = corpus_df.repartition(2).sortWithinPartitions(F.hash("vector_id"))
    hits_df = nearest_neighbors(
        questions_df, shuffled_df, F.col("question_id") - 1, metric, limits=limits
    )

    expected = []
    for question_id, question in enumerate(questions):
        scores = (cosines if metric is Cosine else distances)(question, corpus)
        sorted_ids = np.argsort(-scores if metric is Cosine else scores, kind="stable")
        ranked = enumerate(sorted_ids[: max(question_id - 1, 0)], start=1)
        expected += [
            (question_id, rank, vector_id, pytest.approx(scores[vector_id]))
            for rank, vector_id in ranked
        ]
    assert collect_sorted_tuples(hits_df) == expected


@parametrize_search_limits
def test_search_matches_only_same_group_and_dimensions(spark, limits):
    schema = "long, shelf string, embedding array<float>"
    rows = [(0, "a", [1.0]), (1, "a", [1.0, 0.0]), (2, "b", [2.0]), (3, None, [1.0])]
    extra_rows = [(4, "a", [-1.0]), (5, "z", [1.0])]
    corpus_df = spark.createDataFrame(rows + extra_rows, f"vector_id {schema}")
    questions_df = spark.createDataFrame(
        [*rows, (4, "c", [1.0])], f"question_id {schema}"
    )
    hits_df = nearest_neighbors(
        questions_df, corpus_df, 9, within="shelf", limits=limits
    )
    assert collect_sorted_tuples(hits_df) == [
        (0, 1, 0, 1.0),
        (0, 2, 4, -1.0),
        (1, 1, 1, 1.0),
        (2, 1, 2, 1.0),
    ]


def test_blockwise_search_does_not_replicate_corpus(spark, monkeypatch):
    monkeypatch.setattr(search, "meet_in_tiles", None)
    questions_df = make_vector_df(spark, random_vectors(30, seed=1), "question_id")
    corpus_df = make_vector_df(spark, random_vectors(500))
    blockwise_df = nearest_neighbors(
        questions_df, corpus_df, 3, limits=LIMITS["divided"]
    )
    assert collect_sorted_tuples(blockwise_df) == collect_sorted_tuples(
        nearest_neighbors(questions_df, corpus_df, 3)
    )


def test_tiled_search_of_large_group_prunes_text_and_preserves_tie_breaking(spark):
    vectors = random_vectors(3_000)
    vectors[::3] = vectors[0]
    columns = {"shelf": F.lit("hot"), "title": F.md5(F.col("embedding").cast("string"))}
    corpus_df = make_vector_df(spark, vectors).withColumns(columns)
    questions_df = make_vector_df(spark, vectors[:20], "question_id").withColumns(
        columns
    )
    broadcast_df, tiled_df = (
        nearest_neighbors(questions_df, corpus_df, 4, within="shelf", limits=x)
        for x in LIMITS.values()
    )
    (cogroup_node,) = (
        line for line in get_physical_plan(tiled_df).splitlines() if "CoGroups" in line
    )
    assert "title" not in cogroup_node
    assert collect_sorted_tuples(tiled_df) == collect_sorted_tuples(broadcast_df)


def test_scorer_does_not_copy_question_block():
    vectors = random_vectors(8_000, 64).astype(np.float32)
    ids = np.arange(8_000)
    columns = {GROUP: (ids % 40).astype(str), "embedding": from_matrix(vectors)}
    questions = pa.table({"question_id": ids, K_COLUMN: np.ones_like(ids), **columns})
    corpus = pa.table({"vector_id": ids, **columns}).slice(0, 40).to_batches()
    scorer = TopKScorer(SquaredDistance, ["question_id"], ["vector_id"])
    assert scorer(questions, corpus)["vector_id"].to_pylist() == (ids % 40).tolist()
    tracemalloc.start()
    scorer(questions, corpus)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < vectors.nbytes


def test_zero_vectors_are_valid_for_distance_but_not_cosine(spark):
    vectors = [[0.0, 0.0], [3.0, 4.0]]
    questions_df = make_vector_df(spark, vectors, "question_id")
    corpus_df = make_vector_df(spark, vectors)
    assert collect_sorted_tuples(nearest_neighbors(questions_df, corpus_df, 2)) == [
        (1, 1, 1, 1.0)
    ]
    assert nearest_neighbors(questions_df, corpus_df, 2, SquaredDistance).count() == 4
    assert nearest_neighbors(questions_df.limit(0), corpus_df, 2).isEmpty()
    assert nearest_neighbors(questions_df, corpus_df.limit(0), 2).isEmpty()


def test_text_deduplication_keeps_first_row_with_matching_dimensions(spark):
    rows = [
        (1, "lost", [0.0, 0.0]),
        (2, "lost", [1.0, 0.0]),
        (3, "kept", [1.0]),
        (4, " kept\n", [0.0, 1.0]),
        (5, "kept", [1.0, 0.0]),
        (6, " ", [1.0, 0.0]),
    ]
    schema = "vector_id long, comment_text string, embedding array<float>"
    corpus_df = spark.createDataFrame(rows, schema)
    questions_df = make_vector_df(spark, [[1.0, 0.0]], "question_id").withColumn(
        "question", F.lit("?")
    )
    assert collect_sorted_tuples(retrieve_similar(questions_df, corpus_df)) == [
        (0, 1, 4, "kept", 0.0)
    ]


@parametrize_search_limits
def test_similarity_distribution_matches_numpy(spark, limits):
    corpus = random_vectors(5_000)
    questions = random_vectors(10, seed=1)
    questions_df = make_vector_df(
        spark, [*questions, *INVALID_VALUE_VECTORS], "question_id"
    )
    corpus_df = make_vector_df(
        spark, [*corpus, *INVALID_VALUE_VECTORS, *INVALID_SHAPE_VECTORS]
    ).coalesce(2)
    text_columns = {"question": F.lit("?"), "comment_text": F.lit("!")}
    stats_df = similarity_distribution(
        questions_df.withColumns(text_columns),
        corpus_df.withColumns(text_columns),
        8,
        3,
        limits,
    )
    for row, question in zip(collect_sorted_tuples(stats_df), questions, strict=True):
        scores = np.sort(cosines(question, corpus))
        expected = (
            len(corpus),
            scores.mean(),
            scores.std(),
            *scores[[0, -1]],
            scores[-8:].mean(),
        )
        assert row[1:] == pytest.approx(expected)


def test_index_recall_is_at_least_90_percent(spark, data_dir, sql):
    ranking = collect_dicts(
        sql(COSINE_RANKING).select(["question_id", "vector_id", "hit_rank", "score"])
    )
    exact_scores = {
        (row["question_id"], row["vector_id"]): row["score"] for row in ranking
    }
    top_5_cutoffs = {
        row["question_id"]: row["score"] for row in ranking if row["hit_rank"] == 5
    }
    hits = collect_sorted_tuples(
        vector_queries.approx_nearest_comments(spark, data_dir)
    )
    assert [hit[:2] for hit in hits] == list(
        product(sorted(top_5_cutoffs), range(1, 6))
    )
    assert len(
        {(question_id, vector_id) for question_id, _, vector_id, _ in hits}
    ) == len(hits)
    assert all(
        score == pytest.approx(exact_scores[question_id, vector_id])
        for question_id, _, vector_id, score in hits
    )
    assert (
        np.mean(
            [
                score >= top_5_cutoffs[question_id] - 1e-6
                for question_id, *_, score in hits
            ]
        )
        >= 0.9
    )


def test_index_probes_more_cells_for_unclustered_vectors(spark, tmp_path):
    corpus_df = make_vector_df(
        spark, [*random_vectors(4_000, 48), [0.0] * 48, *INVALID_SHAPE_VECTORS]
    )
    questions_df = make_vector_df(
        spark, [*random_vectors(100, 48, seed=1), None], "question_id"
    )
    build_vector_index(corpus_df, str(tmp_path), dimensions=48)
    exact_hits = set(
        collect_sorted_tuples(
            nearest_neighbors(questions_df, corpus_df, 5), "question_id", "vector_id"
        )
    )

    def compute_recall(probes):
        hits_df = search_vector_index(questions_df, str(tmp_path), probes=probes)
        assert "PushedFilters: [In(leaf" in get_physical_plan(hits_df)
        return len(
            exact_hits.intersection(
                collect_sorted_tuples(hits_df, "question_id", "vector_id")
            )
        ) / len(exact_hits)

    assert (
        compute_recall(probes=8)
        < 0.9
        <= compute_recall(probes=None)
        <= compute_recall(probes=1_000)
        == 1
    )


def test_index_splits_large_cells_into_bounded_leaves_and_maintains_recall(
    spark, tmp_path
):
    vectors = random_vectors(3_000, 4)
    vectors[::3] = vectors[0]
    corpus_df = make_vector_df(spark, vectors)
    build_vector_index(corpus_df, str(tmp_path), cells=4, dimensions=4, leaf_vectors=20)
    (build_dir,) = tmp_path.glob("build-*")
    leaf_sizes_df = load_snapshot(spark, f"{build_dir}/vectors").groupBy("leaf").count()
    assert leaf_sizes_df.agg(F.sum("count"), F.max("count") <= 20).first() == (
        3_000,
        True,
    )

    questions_df = make_vector_df(spark, random_vectors(50, 4, seed=1), "question_id")
    exact_hits = set(
        collect_sorted_tuples(
            nearest_neighbors(questions_df, corpus_df, 5), "question_id", "vector_id"
        )
    )
    approx_hits = collect_sorted_tuples(
        search_vector_index(questions_df, str(tmp_path)), "question_id", "vector_id"
    )
    assert len(exact_hits.intersection(approx_hits)) >= 0.9 * len(exact_hits)


def test_interrupted_rebuild_keeps_previous_index_active(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    build_vector_index(make_vector_df(spark, [[1.0, 0.0]]), str(tmp_path), dimensions=2)
    monkeypatch.setattr(Clustering, "save", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        build_vector_index(
            make_vector_df(spark, [[0.0, 1.0]]), str(tmp_path), dimensions=2
        )
    hits_df = search_vector_index(
        make_vector_df(spark, [[1.0, 0.0]], "question_id"), str(tmp_path)
    )
    assert collect_sorted_tuples(hits_df, "score") == [(1.0,)]
