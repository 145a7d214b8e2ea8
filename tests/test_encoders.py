"""Tests for the hashing encoder, and for the ONNX sentence encoder using tiny synthetic models."""

import pickle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from echoreel.datasets import COMMENT, VIDEO
from echoreel.models.analyzers import JanomeAnalyzer
from echoreel.models.encoders import HashingEncoder, OnnxSentenceEncoder
from echoreel.plans.inputs import (
    ANALYZER_SETTING,
    SENTENCE_MODEL_SETTING,
    get_word_analyzer,
)
from echoreel.plans.vectors import semantic_text_search
from echoreel.session import session_settings
from tests.support import table, collect_sorted_tuples


@given(st.lists(st.text(), min_size=1, max_size=8))
def test_hashed_vectors_have_unit_norm_and_are_independent_of_batching(texts):
    encoder = HashingEncoder()
    batch_vectors = encoder(texts)
    assert np.linalg.norm(batch_vectors, axis=1) == pytest.approx(np.ones(len(texts)))
    assert (batch_vectors == np.vstack([encoder([text]) for text in texts])).all()


def test_lexical_overlap_increases_cosine_similarity():
    query, similar, unrelated = HashingEncoder()(
        ["この曲が大好きです", "この曲が大好き", "燃えるごみの日"]
    )
    assert query @ similar > 0.6 > 0.3 > query @ unrelated


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a Protocol Buffers message."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    def encode_field(number: int, value: int | str | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number << 3) + encode_varint(value)
        payload = value.encode() if isinstance(value, str) else value
        return encode_varint(number << 3 | 2) + encode_varint(len(payload)) + payload

    return b"".join(encode_field(number, value) for number, value in fields)


def build_lookup_model(token_vectors: np.ndarray) -> bytes:
    """Build a serialized ONNX model with a single Gather node that looks up token embeddings."""
    float32, int64 = 1, 7

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, elem_type)))))
        )

    shape = [(1, size) for size in token_vectors.shape]
    weights = encode_protobuf(
        *shape, (2, float32), (8, "table"), (9, token_vectors.astype("<f4").tobytes())
    )
    gather_node = encode_protobuf(
        (1, "table"), (1, "input_ids"), (2, "tokens"), (4, "Gather")
    )
    graph_io = [
        (11, encode_value_info("input_ids", int64)),
        (12, encode_value_info("tokens", float32)),
    ]
    graph = encode_protobuf((1, gather_node), (2, "lookup"), (5, weights), *graph_io)
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))


def save_sentence_model(model_dir, words: list[str], vectors: np.ndarray) -> None:
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    vocabulary = {word: token_id for token_id, word in enumerate(words)}
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(vocabulary, words[0]))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(build_lookup_model(vectors))


def test_sentence_encoder_mean_pools_tokens_across_windows(tmp_path):
    save_sentence_model(tmp_path, ["?", "a", "b"], np.eye(3))
    encoder = OnnxSentenceEncoder(str(tmp_path), window=2, windows_per_call=3)
    texts = ["a a a b b b b", "b", "new"]
    expected = np.array([[0, 0.6, 0.8], [0, 0, 1], [1, 0, 0]])
    assert encoder(texts) == pytest.approx(expected)
    assert pickle.loads(cloudpickle.dumps(encoder))(texts) == pytest.approx(expected)


def test_search_with_sentence_model_finds_synonyms_without_lexical_overlap(
    spark, tmp_path
):
    save_sentence_model(
        tmp_path, ["?", "歌", "うた", "車", "くるま"], np.eye(3)[[0, 1, 1, 2, 2]]
    )
    record = {"run_id": "r", "video_id": "v", "published_at": "2024-01-01T00:00:00Z"}
    comments = [
        {**record, "comment_id": text, "text_display": text}
        for text in ("歌", "車", "うたた")
    ]
    questions = [
        {"question_id": 1, "question": "うた"},
        {"question_id": 2, "question": "くるま"},
    ]
    for name, schema, rows in [
        ("raw_videos", VIDEO.run_schema, [record]),
        ("raw_comments", COMMENT.run_schema, comments),
        ("search_questions", "question_id long, question string, top_k int", questions),
    ]:
        table(spark, schema, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    with session_settings(spark, {SENTENCE_MODEL_SETTING: str(tmp_path)}):
        top_hits = semantic_text_search(spark, str(tmp_path)).filter("hit_rank = 1")
    actual = collect_sorted_tuples(
        top_hits, "question_id", "clean_text", "similarity", "matched_by"
    )
    assert actual == [(1, "歌", 1.0, "meaning"), (2, "車", 1.0, "meaning")]


def test_instantiates_configured_analyzer_class(spark):
    with session_settings(
        spark, {ANALYZER_SETTING: "echoreel.models.analyzers:JanomeAnalyzer"}
    ):
        assert isinstance(get_word_analyzer(spark), JanomeAnalyzer)
