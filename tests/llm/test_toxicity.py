"""Tests for the conditional random field (CRF) and CRF-based toxicity scoring."""

import random
from itertools import product

import numpy as np
import pytest

from echoreel.llm.crf import forward_backward
from echoreel.llm.toxicity import (
    drop_toxic,
    fit_from_labels,
    fit_from_spans,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    random_text,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_sorted_tuples

# Synthetic toxic words.
INSULTS = ["zyxwock", "quvvjex", "wuzzqy"]


def make_labelled_texts(num_docs, seed):
    rng, texts = random.Random(seed), []
    for doc_id in range(num_docs):
        words = random_words(rng, rng.randint(5, 60))
        for insult in rng.choices(INSULTS, k=2 if doc_id % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), insult)
        texts.append(" ".join(words))
    return texts, [int(doc_id % 4 == 0) for doc_id in range(num_docs)]


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = make_labelled_texts(300, seed=1)
    docs = with_conflicting_columns(corpus(spark, texts + EDGE_CASE_TEXTS))
    labels = make_labels_df(spark, labels + [1, 1, None, 0, 0, 1])
    return fit_from_labels(docs, labels.union(labels))


def test_forward_backward_matches_brute_force():
    emissions = np.random.default_rng(0).normal(size=11) * 3
    transition_weight = 1.7
    has_previous = ~np.isin(np.arange(11), [0, 4, 5])
    tag_sequences = np.array(list(product([0, 1], repeat=11)))
    transition_counts = (
        tag_sequences * np.roll(tag_sequences, 1, axis=1) * has_previous
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ emissions + transition_weight * transition_counts)
    posterior = forward_backward(emissions, transition_weight, has_previous)
    assert posterior.marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert posterior.bonds == pytest.approx(weights @ transition_counts / weights.sum())
    assert posterior.log_normaliser == pytest.approx(np.log(weights.sum()))


def test_forward_backward_is_numerically_stable_for_extreme_emissions():
    posterior = forward_backward(
        np.array([900.0, 800.0, -900.0]), 2.0, np.arange(3) > 0
    )
    assert posterior.marginals == pytest.approx([1, 1, 0])
    assert posterior.log_normaliser == pytest.approx(1_702)


def test_classifies_held_out_documents(spark, model):
    texts, labels = make_labelled_texts(200, seed=2)
    scores = collect_by_id(score_toxicity(corpus(spark, texts), model))
    assert [int(scores[doc_id]["score"] >= 0.5) for doc_id in range(200)] == labels


def test_benign_word_sharing_prefix_with_insult_is_not_flagged(spark):
    texts, labels = make_labelled_texts(300, seed=1)
    for doc_id in (0, 4):
        texts[doc_id] += " zyxel"
    model = fit_from_labels(corpus(spark, texts), make_labels_df(spark, labels))
    assert score_toxicity(corpus(spark, ["ba zyxel"]), model).first().score < 0.5


def test_detects_span_at_end_of_long_text_with_code_point_offsets(spark, model):
    benign_text = "é🙂 " + random_text(random.Random(3), 200_000)
    rows = collect_by_id(
        score_toxicity(
            corpus(spark, [benign_text, f"{benign_text} Zyxwock, ba."]), model
        )
    )
    assert rows[0]["score"] < 0.5 and rows[0]["toxic_spans"] == []
    assert rows[1]["toxic_spans"] == [
        {"start": len(benign_text) + 1, "end": len(benign_text) + 8}
    ]
    assert rows[1]["toxic_tokens"] - rows[0]["toxic_tokens"] == pytest.approx(
        1, abs=0.2
    )


def test_fit_from_spans_learns_context_dependent_toxicity(spark):
    # Use a synthetic toxic phrase whose two words are benign on their own.
    rng, texts, spans = random.Random(4), [], []
    for phrase in ["wet sock", "wet", "sock"] * 40:
        prefix = random_text(rng, 6)
        texts.append(f"{prefix} {phrase} {random_text(rng, 6)}")
        spans.append([(len(prefix) + 1, len(prefix) + 9)] if " " in phrase else [])
    docs = corpus(spark, ["you wet sock", "a wet day and one sock"])
    actual = collect_by_id(score_toxicity(docs, fit_from_spans(texts, spans)))
    assert [actual[doc_id]["toxic_spans"] for doc_id in (0, 1)] == [
        [{"start": 4, "end": 12}],
        [],
    ]


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    texts = [*EDGE_CASE_TEXTS, "wuzzqy wuzzqy", "wuzzqy wuzzqy"]
    docs = with_conflicting_columns(
        corpus(spark, texts, doc_id=[0, 1, 2, None, 4, 5, 5])
    )
    rows = collect_dicts(score_toxicity(docs.withColumnRenamed("size", "score"), model))
    assert [row["score"] for row in rows[:3]] == [0.0] * 3
    assert [row["score"] >= 0.5 for row in rows] == [False] * 5 + [True] * 2
    assert collect_sorted_tuples(drop_toxic(docs, model)) == collect_sorted_tuples(
        docs.limit(5)
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [1, 1], [0, None]])
def test_scores_are_near_zero_when_training_labels_lack_a_class(spark, labels):
    docs = corpus(spark, ["zyxwock ba", "ba"])
    scored = score_toxicity(docs, fit_from_labels(docs, make_labels_df(spark, labels)))
    assert all(0 <= row.score < 1e-9 for row in scored.collect())
