"""Tests for SentencePiece encoding with BPE dropout and for WordPiece token counts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from echoreel.llm import merges
from echoreel.llm.pieces import (
    PieceModel,
    decode_pieces,
    encode_pieces,
    open_sentencepiece,
    ordinary_pieces,
)
from echoreel.llm.texts import Texts
from echoreel.llm.token_counts import WordPieceAutomaton, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_dicts, collect_sorted_tuples

TEXTS = [
    "The quick brown fox jumps over 13 lazy dogs.\n\tIndented   twice  ",
    " Über naïve Cafés, привет, 日本語のテキスト 🙂𠀀 <s> <0x41>",
    "interesting" * 60,
    " " * 200 + "=" * 300,
    "",
    random_text(random.Random(1), 300),
]


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def encode(model, texts, dropout, key=7):
    keys = np.full(len(texts), key)
    return model.encode(Texts.of(pa.array(texts, pa.binary())), keys, dropout)


def reference_bpe_encode(text, key, dropout, tokenizer, vocab):
    """Encode text by repeatedly merging the top-scoring pair not skipped by hash-based dropout."""
    symbols = list(enumerate(" " + text))
    while True:
        candidates = [
            (-tokenizer.get_score(vocab[a + b]), index)
            for index, ((offset, a), (_, b)) in enumerate(zip(symbols, symbols[1:]))
            if a + b in vocab
            and merges._hash_to_uniform(
                np.uint64([key + offset]), np.array([vocab[a + b]])
            )[0]
            >= dropout
        ]
        if not candidates:
            return [vocab[symbol] for _, symbol in symbols]
        index = min(candidates)[1]
        (offset, a), (_, b) = symbols[index : index + 2]
        symbols[index : index + 2] = [(offset, a + b)]


def test_encoding_without_dropout_matches_sentencepiece(model):
    assert encode(model, TEXTS, 0.0).to_pylist() == open_sentencepiece().encode(TEXTS)


def test_encoding_with_dropout_matches_reference_bpe(model):
    tokenizer = open_sentencepiece()
    vocab = ordinary_pieces(tokenizer)
    texts = [random_text(random.Random(2), 25), "interesting" * 15]
    expected = [reference_bpe_encode(text, 7, 0.3, tokenizer, vocab) for text in texts]
    assert encode(model, texts, 0.3).to_pylist() == expected


def test_higher_dropout_yields_more_pieces_and_remains_decodable(model):
    encoded = [encode(model, TEXTS, dropout) for dropout in (0.0, 0.1, 0.5, 1.0)]
    lengths = [len(ids.flatten()) for ids in encoded]
    assert lengths == sorted(set(lengths))
    assert all(open_sentencepiece().decode(ids.to_pylist()) == TEXTS for ids in encoded)


@given(
    st.lists(st.binary() | st.text().map(str.encode) | st.text(" ▁ae").map(str.encode))
)
def test_arbitrary_bytes_round_trip(model, texts):
    assert model.decode(encode(model, texts, 0.2)).to_pylist() == texts


def test_spark_encoding_round_trips_and_is_independent_of_partitioning(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        *TEXTS,
        TEXTS[-1],
        "a ▁ mark",
        random_text(random.Random(3), 200_000),
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts, doc_id=[None, 0, *range(len(texts) - 2)])
    )
    encoded = encode_pieces(docs, model)
    rows = collect_dicts(decode_pieces(encoded.drop("text"), model))
    assert [row["text"] for row in rows] == texts
    assert all(row["lossless"] and row["fields"] == "extra" for row in rows)
    assert [row["piece_ids"] for row in rows[:2]] == [None, []]
    assert rows[-3]["piece_ids"] != rows[-4]["piece_ids"]

    short_docs = docs.filter("length(text) < 5000")
    ids = collect_sorted_tuples(encode_pieces(short_docs, model), "piece_ids")
    assert (
        collect_sorted_tuples(
            encode_pieces(short_docs.repartition(3), model), "piece_ids"
        )
        == ids
    )
    assert (
        collect_sorted_tuples(encode_pieces(short_docs, model, seed=1), "piece_ids")
        != ids
    )
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_decoding_skips_control_null_and_out_of_range_ids(spark, model):
    word_id, lead_byte_id = open_sentencepiece().piece_to_id(["▁word", "<0xC3>"])
    df = spark.createDataFrame(
        [([1, word_id, None, -5, 10**6, lead_byte_id, 2],)], "piece_ids array<int>"
    )
    assert decode_pieces(df, model).first().text == "word�"


PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)


@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=14), max_size=20))
def test_counts_match_wordpiece_tokenizer(initial_pieces, continuation_pieces, words):
    vocab = ["?", *initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    tokenizer = WordPiece({piece: i for i, piece in enumerate(vocab)}, unk_token="?")
    automaton = WordPieceAutomaton(initial_pieces, continuation_pieces)
    for word in words:
        pieces = [token.value for token in tokenizer.tokenize(word)]
        assert automaton.count(word.encode()) == (0 if pieces == ["?"] else len(pieces))


def test_from_vocabulary_file_parses_continuation_prefix(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = WordPieceAutomaton.from_vocabulary_file(str(tmp_path / "vocab.txt"))
    assert [automaton.count(word) for word in (b"abcdz", b"abcdx", b"abcd", b"b")] == [
        4,
        1,
        0,
        0,
    ]


def test_document_token_counts_match_greedy_reference(spark):
    vocab = ordinary_pieces(open_sentencepiece())

    def count_greedy_pieces(word):
        count, start = 0, 0
        while start < len(word):
            ends = range(min(len(word), start + 16), start, -1)
            candidates = (
                (end, " " * (start == 0 and end > 1) + word[start:end]) for end in ends
            )
            start = next((end for end, piece in candidates if piece in vocab), None)
            if start is None:
                return 0
            count += 1
        return count

    texts = [*EDGE_CASE_TEXTS, *TEXTS, "x" * 100_000, "same", "same"]
    docs = with_conflicting_columns(
        corpus(spark, texts, doc_id=[None, *[1] * (len(texts) - 1)])
    )
    automaton = WordPieceAutomaton.from_sentencepiece()
    for row in collect_dicts(count_tokens(docs, automaton)):
        counts = [count_greedy_pieces(word) for word in words_of(row["text"])]
        expected = len(counts), sum(counts) + counts.count(0), counts.count(0)
        assert (row["n_words"], row["n_tokens"], row["n_unknown"]) == expected
    assert count_tokens(docs.limit(0), automaton).count() == 0
