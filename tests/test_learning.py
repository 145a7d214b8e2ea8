"""Tests for the sentiment and topic models on held-out comments. Inline datasets are synthetic."""

import random
from collections import defaultdict
from statistics import mode

from echoreel.jobs.sentiment import (
    SentimentModel,
    sentiment_by_video,
    train_sentiment_model,
)
from echoreel.jobs.topics import TopicModel, discover_topics
from echoreel.plans import text as text_queries
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

LABELLED_SCHEMA = "video_id string, text_display string, sentiment string, fold string"
SENTIMENT_CUES = {"positive": "最高😀", "neutral": "普通。", "negative": "残念…"}


def test_sentiment_model_fits_on_training_fold_only(spark, tmp_path):
    rng = random.Random(0)

    def make_comment(cue: str, label: str | None, fold: str | None) -> tuple:
        return (
            cue,
            "".join(rng.choices("あいうえおかきくけこ", k=8)) + SENTIMENT_CUES[cue],
            label,
            fold,
        )

    training = [
        make_comment(label, label, "train")
        for label in SENTIMENT_CUES
        for _ in range(40)
    ]
    # Mislabelled test rows far outnumber the training rows, so leakage would flip the predictions.
    mislabelled = [make_comment("positive", "negative", "test") for _ in range(300)]
    held_out = [
        make_comment(label, label, "test")
        for label in SENTIMENT_CUES
        for _ in range(100)
    ]
    edge_cases = [
        make_comment("negative", None, None),
        ("v", None, "neutral", "train"),
        ("v", " ", None, None),
    ]
    comments = spark.createDataFrame(
        training + mislabelled + held_out + edge_cases, LABELLED_SCHEMA
    )

    evaluation = train_sentiment_model(comments, str(tmp_path), features=2**12)
    assert collect_sorted_tuples(evaluation, "test_comments", "accuracy") == [
        (600, 0.5)
    ]
    predictions = SentimentModel.load(spark, str(tmp_path)).predict(comments)
    assert collect_sorted_tuples(sentiment_by_video(predictions)) == [
        ("negative", 141, 0, 0, 141, -1.0),
        ("neutral", 140, 0, 140, 0, 0.0),
        ("positive", 440, 440, 0, 0, 1.0),
    ]


def test_single_class_training_data_yields_constant_model(spark, tmp_path):
    rows = [("v", "a", "neutral", "train"), ("v", "b", None, None)]
    comments = spark.createDataFrame(rows, LABELLED_SCHEMA)
    train_sentiment_model(comments, str(tmp_path))
    predictions = SentimentModel.load(spark, str(tmp_path)).predict(comments)
    assert (
        collect_sorted_tuples(predictions, "predicted", "confidence")
        == [("neutral", 0.5)] * 2
    )


def test_sentiment_model_beats_majority_class_baseline_on_sample_data(spark, data_dir):
    predictions = collect_dicts(
        text_queries.classify_comment_sentiment(spark, data_dir)
    )
    assert all(0 <= row["confidence"] <= 1 for row in predictions)
    majority_label = mode(
        row["sentiment"] for row in predictions if row["fold"] == "train"
    )
    test_rows = [row for row in predictions if row["fold"] == "test"]
    model_correct = sum(row["sentiment"] == row["predicted"] for row in test_rows)
    baseline_correct = sum(row["sentiment"] == majority_label for row in test_rows)
    assert model_correct - baseline_correct >= 0.1 * len(test_rows)


def test_recovers_synthetic_topics_and_assigns_them_to_unseen_comments(spark, tmp_path):
    rng = random.Random(0)
    subjects = ["song", "tour", "film"]

    def sample_nouns(subject: str) -> list[str]:
        return [
            "everywhere",
            "人",
            *(f"{subject} {rng.randrange(10)}" for _ in range(5)),
        ]

    rows = [
        (subject, sample_nouns(subject)) for subject in subjects for _ in range(200)
    ]
    rows += [
        (None, sample_nouns("song")),
        ("mute", []),
        ("mute", ["人"]),
        ("mute", None),
    ]
    comments = spark.createDataFrame(rows, "video_id string, nouns array<string>")
    topic_shares = collect_dicts(
        discover_topics(comments, str(tmp_path), topics=3, words_per_topic=10)
    )
    dominant_topics = {
        row["video_id"]: row for row in topic_shares if row["share"] > 0.99
    }
    assert len(topic_shares) == 9
    for subject in subjects:
        assert sorted(dominant_topics[subject]["topic_words"]) == [
            f"{subject} {n}" for n in range(10)
        ]

    unseen_rows = [
        (subject, [*sample_nouns(subject), "new word"])
        for subject in subjects
        for _ in range(20)
    ]
    held_out = spark.createDataFrame(unseen_rows, "subject string, words array<string>")
    for row in collect_dicts(TopicModel.load(spark, str(tmp_path)).assign(held_out)):
        assert row["topic_mix"][dominant_topics[row["subject"]]["topic"]] > 0.99


def test_recovers_topic_of_rare_words_outside_broadcast_vocabulary(spark, tmp_path):
    rng = random.Random(1)
    comment_counts = {"common": 400, "rare": 60}
    rows = [
        (subject, [f"{subject} {rng.randrange(10)}" for _ in range(5)])
        for subject, count in comment_counts.items()
        for _ in range(count)
    ]
    comments = spark.createDataFrame(rows, "video_id string, nouns array<string>")
    joined, broadcast = (
        discover_topics(
            comments, f"{tmp_path}/{word_limit}", 2, 10, broadcast_words=word_limit
        )
        for word_limit in (10, 100)
    )
    assert_same_rows(joined.drop("topic_words"), broadcast.drop("topic_words"))
    (dominant_topic,) = collect_dicts(
        joined.filter("video_id = 'rare' AND share > 0.99")
    )
    assert sorted(dominant_topic["topic_words"]) == [f"rare {n}" for n in range(10)]


def test_topic_shares_sum_to_one_per_video(spark, data_dir):
    totals = defaultdict(float)
    for row in collect_dicts(text_queries.discover_comment_topics(spark, data_dir)):
        totals[row["video_id"]] += row["share"]
    assert {round(total, 9) for total in totals.values()} == {1}
