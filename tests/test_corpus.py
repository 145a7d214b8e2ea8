"""Tests for building, refreshing and searching embedded corpora. Inline data is synthetic."""

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.errors import PySparkException

from echoreel.jobs.answers import (
    Assistant,
    answer_questions,
    candidates_from_table,
    summarize_similar_comments,
)
from echoreel.jobs.corpus import (
    build_comment_corpus,
    embed_questions,
    load_corpus,
    load_vector_table,
    refresh_corpus,
    search_corpus,
)
from echoreel.jobs.warehouse import build_warehouse_embeddings
from echoreel.models.encoders import HashingEncoder
from echoreel.operators.embedding import columns_to_vector, embed_text
from echoreel.operators.search import retrieve_similar
from echoreel.operators.signatures import PROBE_TEXT, EncoderMismatch
from echoreel.plans import generation, vectors
from echoreel.plans.inputs import load_text_questions
from echoreel.plans.vectors_sql import CORPUS_TEXTS, WAREHOUSE_TEXTS
from echoreel.sources.catalog import create_scratch_database
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    spy_on_model,
    collect_dicts,
    collect_sorted_tuples,
)


def tables(spark, titles: dict, comments: dict):
    rows = [(comment_id, *comment) for comment_id, comment in comments.items()]
    return (
        spark.createDataFrame(list(titles.items()), "video_id string, title string"),
        spark.createDataFrame(
            rows, "comment_id string, video_id string, text_display string"
        ),
    )


def test_encoder_receives_small_batches_without_duplicates_or_nulls(spark, tmp_path):
    encoder, get_calls = spy_on_model(HashingEncoder(4), tmp_path)
    texts = [str(n % 150) for n in range(300)]
    df = spark.createDataFrame(
        list(enumerate([*texts, None])), "n int, text string"
    ).coalesce(1)
    embedded = collect_sorted_tuples(embed_text(df, "text", encoder))
    assert [row[2] for row in embedded] == [*HashingEncoder(4)(texts).tolist(), None]
    assert sorted(map(len, get_calls())) == [22, 64, 64]


def test_embedding_peak_memory_stays_near_one_batch(spark):
    def memory_tracking_encoder(texts):
        if texts[0] == "0":
            tracemalloc.start()
        vectors = np.full(
            (len(texts), 128), tracemalloc.get_traced_memory()[1], np.float32
        )
        if texts[-1] == "19999":
            tracemalloc.stop()
        return vectors

    texts = spark.range(20_000, numPartitions=1).selectExpr("string(id) AS text")
    (last_row,) = embed_text(texts, "text", memory_tracking_encoder, packed=True).tail(
        1
    )
    batch_bytes = (
        int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) * 128 * 4
    )
    assert 0 < np.frombuffer(last_row.embedding, "<f4")[0] < 1.5 * batch_bytes


def test_refresh_matches_rebuild_and_encodes_only_new_text(spark, tmp_path):
    path, (encoder, get_calls) = f"{tmp_path}/corpus", spy_on_model(
        HashingEncoder(), tmp_path
    )
    before = {
        "keep": ("a", "same"),
        "update": ("b", "also same"),
        "reembed": ("a", "old"),
    }
    after = {
        **before,
        "keep": ("a", "same!"),
        "reembed": ("a", "edited"),
        "insert": ("a", "new"),
    }
    before |= {"delete": ("a", "gone"), "orphan": ("unknown", "never")}
    after |= {"delete": ("a", "😀"), "silent": ("a", None)}
    build_comment_corpus(*tables(spark, {"a": None, "b": None}, before), path)
    current_dfs = tables(spark, {"a": None, "b": "titled"}, after)

    actions = collect_sorted_tuples(refresh_corpus(*current_dfs, path, encoder))
    assert actions == [
        (name, name) for name in ("delete", "insert", "keep", "reembed", "update")
    ]
    assert set(
        collect_sorted_tuples(refresh_corpus(*current_dfs, path, encoder), "action")
    ) == {("keep",)}
    rebuilt = build_comment_corpus(*current_dfs, f"{tmp_path}/rebuilt")
    assert_same_rows(load_corpus(spark, path), rebuilt)
    assert sorted(text for call in get_calls() for text in call) == [
        "edited",
        "new",
        *[PROBE_TEXT] * 2,
    ]


def test_corpus_build_recovers_from_worker_crash(spark, tmp_path):
    def crash_once_encoder(texts):
        try:
            (tmp_path / "died").touch(exist_ok=False)
        except FileExistsError:
            return HashingEncoder()(texts)
        os._exit(1)

    current_dfs = tables(
        spark, {"v": None}, {str(n): ("v", f"text {n}") for n in range(200)}
    )
    retried = build_comment_corpus(
        *current_dfs, f"{tmp_path}/retried", crash_once_encoder
    )
    assert (tmp_path / "died").exists()
    assert_same_rows(
        retried, build_comment_corpus(*current_dfs, f"{tmp_path}/undisturbed")
    )


def test_text_questions_retrieve_similarly_worded_comments(spark, tmp_path):
    comments = {
        "song": ("v", "冬にぴったりの曲"),
        "live": ("v", "ライブ最高"),
        "blank": ("v", " "),
    }
    build_comment_corpus(*tables(spark, {"v": "title"}, comments), str(tmp_path))
    question_rows = [(1, "冬の曲は？"), (2, "ライブは？"), (3, " "), (4, None)]
    questions_df = spark.createDataFrame(
        question_rows, "question_id long, question string"
    )
    hits = search_corpus(questions_df, str(tmp_path), k=1)
    assert collect_sorted_tuples(hits, "question_id", "comment_id") == [
        (1, "song"),
        (2, "live"),
    ]


def test_corpus_supports_custom_dimensions_and_rejects_mismatched_encoder(
    spark, tmp_path
):
    path = f"{tmp_path}/corpus"
    encoder_768 = HashingEncoder(768)
    questions_df = spark.sql(
        "SELECT 1L AS question_id, 'answer' AS app, '冬の曲は？' AS question"
    )
    with pytest.raises(FileNotFoundError):
        search_corpus(questions_df, path, encoder_768)
    build_comment_corpus(
        *tables(spark, {"v": None}, {"old": ("v", "夏")}), path, encoder_768
    )
    current_dfs = tables(spark, {"v": None}, {"song": ("v", "冬の曲")})
    refresh_corpus(*current_dfs, path, encoder_768)

    def answer_with(encoder):
        embedded = embed_questions(questions_df, encoder)
        corpus = load_vector_table(spark, path)
        return answer_questions(embedded, corpus, Assistant(str), f"{tmp_path}/answers")

    assert collect_sorted_tuples(answer_with(encoder_768), "evidence_ids") == [
        (["song"],)
    ]
    with pytest.raises(EncoderMismatch, match="384 values, but 768"):
        answer_with(HashingEncoder())
    with pytest.raises(EncoderMismatch, match="another encoder"):
        search_corpus(questions_df, path, HashingEncoder(768, longest_gram=2))
    with pytest.raises(EncoderMismatch):
        refresh_corpus(*current_dfs, path)


def test_warehouse_search_by_table_name_avoids_shuffling_table(spark, tmp_path):
    database = create_scratch_database(spark, "test")
    encoder = HashingEncoder(50)
    comments = {"b": ("v", "冬の曲"), "a": ("v", "冬の曲"), "c": ("v", "夏の曲")}
    table_names = f"{database}.wide", f"{database}.arrays"
    build_warehouse_embeddings(
        *tables(spark, {"v": None}, comments), *table_names, encoder
    )
    questions_df = spark.sql(
        "SELECT 1L AS question_id, 'summary' AS app, '冬の曲' AS question"
    )
    embedded = embed_questions(questions_df, encoder)
    hits = retrieve_similar(embedded, candidates_from_table(embedded, table_names[1]))
    assert "Exchange" not in get_physical_plan(hits).split("MapInArrow")[1]
    assert collect_sorted_tuples(hits, "hit_rank", "vector_id") == [(1, "a"), (2, "c")]
    with pytest.raises(EncoderMismatch):
        summarize_similar_comments(
            embed_questions(questions_df), table_names[1], Assistant(str), str(tmp_path)
        )


def test_warehouse_summaries_use_most_similar_distinct_texts(spark, data_dir, sql):
    deduplicated = sql(
        f"SELECT min(comment_id), clean_text FROM ({WAREHOUSE_TEXTS}) GROUP BY ALL"
    )
    ids, texts = deduplicated.to_pydict().values()
    corpus = HashingEncoder(768)(texts).astype(float)
    questions_by_id = {
        row["question_id"]: row
        for row in collect_dicts(load_text_questions(spark, data_dir))
    }
    summaries = collect_dicts(generation.summarize_from_warehouse(spark, data_dir))
    assert summaries
    for row in summaries:
        question = questions_by_id[row["question_id"]]
        assert (
            row["question_vector"]
            == HashingEncoder(768)([question["question"]])[0].tolist()
        )
        scores = corpus @ row["question_vector"]
        top_scores = pytest.approx(
            np.sort(scores)[::-1][: question["top_k"] or 8], abs=2e-6
        )
        assert (
            row["scores"]
            == top_scores
            == [scores[ids.index(i)] for i in row["evidence_ids"]]
        )


def test_saved_corpus_hits_include_vectors_matching_their_similarity(spark, data_dir):
    hits = collect_dicts(vectors.search_saved_corpus(spark, data_dir))
    assert len({(hit["question_id"], hit["hit_rank"]) for hit in hits}) == len(hits) > 0
    for hit in hits:
        assert hit["embedding"] == HashingEncoder()([hit["clean_text"]])[0].tolist()
        cosine = np.dot(hit["question_vector"], hit["embedding"])
        assert hit["similarity"] == pytest.approx(cosine, abs=6e-5)


def test_semantic_text_search_matches_brute_force(spark, data_dir, sql):
    encoder = HashingEncoder()
    corpus = encoder(sql(CORPUS_TEXTS)["clean_text"].to_pylist()).astype(float)
    hits = vectors.semantic_text_search(spark, data_dir)
    hit_rows = collect_sorted_tuples(
        hits, "question_id", "hit_rank", "comment_id", "similarity"
    )
    answers = generation.answer_typed_questions(spark, data_dir)
    evidence = dict(collect_sorted_tuples(answers, "question_id", "evidence_ids"))
    for row in collect_dicts(load_text_questions(spark, data_dir)):
        question_hits = [hit[2:] for hit in hit_rows if hit[0] == row["question_id"]]
        if not (row["question"] or "").strip():
            assert not question_hits
            continue
        top_scores = np.sort(corpus @ encoder([row["question"]])[0])[::-1][
            : row["top_k"] or 5
        ]
        assert [score for _, score in question_hits] == pytest.approx(
            top_scores, abs=1e-6
        )
        if row["app"] == "answer":
            assert evidence[row["question_id"]] == [
                comment_id for comment_id, _ in question_hits
            ]


def test_warehouse_load_overwrites_both_tables_with_same_embeddings(spark, tmp_path):
    database, (encoder, get_calls) = create_scratch_database(
        spark, "test"
    ), spy_on_model(HashingEncoder(4), tmp_path)
    table_names = f"{database}.wide", f"{database}.arrays"
    comments = {"a": ("v", "hi! #tag"), "b": ("v", "#tag"), "c": ("v", None)}
    current_dfs = tables(spark, {"v": None}, comments)
    for _ in range(2):
        result = build_warehouse_embeddings(
            *current_dfs, *table_names, encoder, dimensions=4
        )
    assert result.before == {"rows": 3, "null_texts": 1, "blank_texts": 1}
    assert result.after == {"rows": 1, "null_texts": 0, "blank_texts": 0}
    assert collect_sorted_tuples(result.table) == [
        ("a", "hi!", HashingEncoder(4)(["hi!"])[0].tolist())
    ]
    assert_same_rows(columns_to_vector(spark.table(table_names[0])), result.table)
    assert sorted(get_calls()) == [["hi!"], ["hi!"], [PROBE_TEXT], [PROBE_TEXT]]
    with pytest.raises(PySparkException, match="Expected vectors of 5 values"):
        build_warehouse_embeddings(*current_dfs, *table_names, encoder, dimensions=5)
