"""Topic modelling on the nouns extracted from comments.

Comments are too short to cover several topics, so the model is a mixture of unigrams with one
topic per comment (Nigam et al., 2000), fitted by expectation-maximisation (EM) on all comments.

The model is a table with one row per word. The most frequent words are broadcast to avoid join
skew, and the remaining words are joined. This split does not affect the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.functions.text import STOP_WORDS, distinct_words
from echoreel.operators.frames import top_per_group
from echoreel.operators.matrices import from_matrix, to_matrix
from echoreel.session import checkpoint_dataframe
from echoreel.sources.versioned import load_snapshot, save_snapshot

BROADCAST_WORDS = 20_000

# Additive smoothing, so that no word or topic has zero probability.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class _BroadcastTopicModel:
    """Model state sent to tasks: log topic priors and frequent words' log probabilities."""

    words: pa.Array
    log_topics: np.ndarray
    log_words: np.ndarray

    def explain(
        self, comments: pa.ListArray, evidence: pa.ListArray
    ) -> tuple[np.ndarray, float]:
        """Return topic posteriors and the total log-likelihood, given rare-word ``evidence``."""
        word_indices = pc.index_in(comments.flatten(), self.words)
        row_indices = _parent_row_indices(comments)[
            word_indices.is_valid().to_numpy(zero_copy_only=False)
        ]
        word_log_probs = self.log_words[word_indices.drop_null().to_numpy()]
        log_joint = (
            _sums(row_indices, word_log_probs, len(comments))
            + to_matrix(evidence)
            + self.log_topics
        )
        max_log_joint = log_joint.max(axis=1, keepdims=True)
        scaled_probs = np.exp(log_joint - max_log_joint)
        totals = scaled_probs.sum(axis=1, keepdims=True)
        return scaled_probs / totals, (max_log_joint + np.log(totals)).sum()


class TopicModel:
    """A topic model backed by a table of each ``word`` and its per-topic comment ``counts``.

    The row with a null word holds the total comment count per topic and the ``log_likelihood`` of
    the EM iteration that produced the table.
    """

    def __init__(self, table: DataFrame, broadcast_words: int = BROADCAST_WORDS):
        self.table = table
        self.words = table.filter(F.col("word").isNotNull())
        top_rows = table.orderBy(
            F.col("word").isNotNull(), _total_word_count().desc(), "word"
        )
        top_rows = top_rows.limit(1 + broadcast_words).toArrow()
        topic_counts, word_counts = np.split(to_matrix(top_rows["counts"]), [1])
        self.topics = topic_counts.size
        self.log_likelihood = top_rows["log_likelihood"][0].as_py()
        self.vocabulary = len(word_counts)
        self._totals = word_counts.sum(axis=0)
        if len(word_counts) == broadcast_words:
            vocab_stats = self.words.agg(
                F.count("*"), self._summed(F.col("counts"))
            ).first()
            self.vocabulary = vocab_stats[0]
            self._totals = np.array(vocab_stats[1])
        self._totals += _SMOOTHING * max(self.vocabulary, 1)
        self._common = _BroadcastTopicModel(
            top_rows["word"][1:].combine_chunks(),
            np.log((topic_counts[0] + _SMOOTHING) / (topic_counts + _SMOOTHING).sum()),
            np.log((word_counts + _SMOOTHING) / self._totals),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by ``save``."""
        return cls(load_snapshot(spark, path))

    def save(self, path: str) -> None:
        """Save the model so that topics can be assigned to new comments later."""
        save_snapshot(self.table, path)

    def leading_words(self, n: int) -> list[list[str]]:
        """Return each topic's ``n`` most distinctive words: frequent in it, rarer in the others."""
        overall_prob = (
            (_total_word_count() + self.topics * _SMOOTHING) / self._totals.sum()
        ).alias("overall")
        word_probs = self.words.select(
            "word", overall_prob, F.posexplode(self._shares())
        )
        score = F.col("col") * F.log(F.col("col") / F.col("overall"))
        top_words = top_per_group(
            word_probs, ["pos"], [score.desc(), "word"], n, "place"
        ).collect()
        top_words.sort(key=lambda row: row.place)
        return [
            [row.word for row in top_words if row.pos == topic]
            for topic in range(self.topics)
        ]

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add ``topic_mix``, the probability of each topic, to rows with a ``words`` column.

        Out-of-vocabulary words are ignored.
        """
        broadcast_model = self._common

        @F.arrow_udf("array<double>")
        def predict_topic_mix(words: pa.Array, evidence: pa.Array) -> pa.Array:
            return from_matrix(broadcast_model.explain(words, evidence)[0])

        topic_mix = predict_topic_mix("words", "evidence").alias("topic_mix")
        return self._with_rare_evidence(_with_comment_no(documents)).select(
            *documents.columns, topic_mix
        )

    def expected_counts(self, documents: DataFrame) -> DataFrame:
        """Run the E-step and return the expected counts, which form the next model's table."""
        broadcast_model = self._common

        def compute_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                posteriors, log_likelihood = broadcast_model.explain(
                    batch["words"], batch["evidence"]
                )
                encoded = batch["words"].flatten().dictionary_encode()
                n_words = len(encoded.dictionary)
                counts = _sums(
                    encoded.indices.to_numpy(),
                    posteriors[_parent_row_indices(batch["words"])],
                    n_words,
                )
                yield pa.record_batch(
                    {
                        "word": pa.concat_arrays(
                            [encoded.dictionary, pa.nulls(1, pa.string())]
                        ),
                        "counts": from_matrix(
                            np.vstack([counts, posteriors.sum(axis=0)])
                        ),
                        "log_likelihood": np.append(np.zeros(n_words), log_likelihood),
                    }
                )

        return (
            self._with_rare_evidence(_with_comment_no(documents))
            .select("words", "evidence")
            .mapInArrow(
                compute_partial_counts,
                "word string, counts array<double>, log_likelihood double",
            )
            .groupBy("word")
            .agg(self._summed(F.col("counts")), F.sum("log_likelihood"))
            .toDF("word", "counts", "log_likelihood")
        )

    def _with_rare_evidence(self, documents: DataFrame) -> DataFrame:
        """Add ``evidence``, the per-topic log probability of the words that are not broadcast."""
        zeros = F.array_repeat(F.lit(0.0), self.topics)
        if self.vocabulary == len(self._common.words):
            return documents.withColumn("evidence", zeros)
        common_words = documents.sparkSession.createDataFrame(
            pa.table({"word": self._common.words})
        )
        log_probs = self.words.select(
            "word", F.transform(self._shares(), F.ln).alias("logs")
        )
        evidence = (
            documents.select("comment_no", F.explode("words").alias("word"))
            .join(F.broadcast(common_words), "word", "left_anti")
            .join(log_probs, "word")
            .groupBy("comment_no")
            .agg(self._summed(F.col("logs")).alias("evidence"))
        )
        joined = documents.join(evidence, "comment_no", "left")
        return joined.withColumn("evidence", F.coalesce("evidence", zeros))

    def _shares(self) -> Column:
        totals = F.lit(self._totals.tolist())
        return F.zip_with(
            "counts", totals, lambda count, total: (count + _SMOOTHING) / total
        )

    def _summed(self, values: Column) -> Column:
        return F.array(*(F.sum(values[topic]) for topic in range(self.topics)))


def discover_topics(
    nouns: DataFrame,
    model_path: str,
    topics: int = 20,
    words_per_topic: int = 8,
    stop_words: Sequence[str] = STOP_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Fit and save a topic model on comments with ``video_id`` and ``nouns`` columns.

    Returns one row per video and topic, with the topic's mean ``share`` over the video's
    ``comments`` that contain a noun, and its top ``topic_words``. A video's shares sum to 1.
    """
    words = distinct_words(F.col("nouns"), stop_words).alias("words")
    documents = _with_comment_no(nouns.select("video_id", words)).filter(
        F.size("words") > 0
    )
    model = fit_topics(documents, topics, broadcast_words=broadcast_words)
    model.save(model_path)

    mean_mix = F.array(*(F.avg(F.col("topic_mix")[topic]) for topic in range(topics)))
    top_words = F.lit(model.leading_words(words_per_topic)).cast("array<array<string>>")
    return (
        model.assign(documents.dropna(subset="video_id"))
        .groupBy("video_id")
        .agg(mean_mix.alias("mix"), F.count("*").alias("comments"))
        .select("video_id", F.posexplode("mix").alias("topic", "share"), "comments")
        .withColumn("topic_words", top_words[F.col("topic")])
    )


def fit_topics(
    documents: DataFrame,
    topics: int,
    tolerance: float = 0.002,
    broadcast_words: int = BROADCAST_WORDS,
) -> TopicModel:
    """Fit topics to ``words`` by EM until the relative log-likelihood gain falls to ``tolerance``.

    Each topic is initialised from the overall word counts with a small perturbation. Topics that
    start this close diverge along the corpus's main differences, slowly at first, and rarely
    converge to the same subject.
    """
    documents = _with_comment_no(documents)
    word_counts = (
        documents.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    perturbations = (
        1 + F.xxhash64("word", F.lit(topic)) / 2.0**64 for topic in range(topics)
    )
    initial_counts = word_counts.select(
        "word", F.array(*(F.col("count") * p for p in perturbations)).alias("counts")
    )
    uniform_prior = documents.sparkSession.range(1).select(
        F.lit(None), F.array_repeat(F.lit(1.0), topics)
    )
    initial_counts = initial_counts.union(uniform_prior).withColumn(
        "log_likelihood", F.lit(0.0)
    )

    model = TopicModel(checkpoint_dataframe(initial_counts), broadcast_words)
    log_likelihoods = []
    while model.vocabulary:
        model = TopicModel(
            checkpoint_dataframe(model.expected_counts(documents)), broadcast_words
        )
        log_likelihoods.append(model.log_likelihood)
        gains = np.diff(log_likelihoods)
        if len(gains) > 1 and gains[-1] <= min(
            abs(gains[-2]), tolerance * abs(log_likelihoods[-1])
        ):
            break
    return model


def _with_comment_no(documents: DataFrame) -> DataFrame:
    """Add a ``comment_no`` ID if missing, checkpointed so that it is stable across reads."""
    if "comment_no" in documents.columns:
        return documents
    return checkpoint_dataframe(
        documents.withColumn("comment_no", F.monotonically_increasing_id())
    )


def _total_word_count() -> Column:
    return F.aggregate("counts", F.lit(0.0), lambda total, count: total + count)


def _parent_row_indices(comments: pa.ListArray) -> np.ndarray:
    return np.repeat(np.arange(len(comments)), comments.value_lengths().to_numpy())


def _sums(group_ids: np.ndarray, matrix: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of a matrix by group ID."""
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in matrix.T], axis=1
    )
