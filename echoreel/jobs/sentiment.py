"""Classify comment sentiment with logistic regression trained on hand-labelled data.

Features are hashed character n-grams of length 1 to 3, since most comments have no spaces between
words. Text is not cleaned first because emoji and punctuation also carry sentiment.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.models.characters import ngram_hashes
from echoreel.operators.frames import drop_blank_text
from echoreel.operators.matrices import from_matrix, to_lists, to_matrix
from echoreel.session import checkpoint_dataframe
from echoreel.sources.versioned import load_model, save_model, save_snapshot

logger = logging.getLogger(__name__)

SENTIMENTS = ["positive", "neutral", "negative"]


@dataclass(frozen=True)
class SentimentModel:
    """A linear classifier with an intercept and feature weights per class in ``SENTIMENTS``."""

    intercepts: np.ndarray
    weights: np.ndarray

    def predict(self, comments: DataFrame) -> DataFrame:
        """Return non-blank comments with the ``predicted`` sentiment and its ``confidence``."""
        broadcast_params = comments.sparkSession.sparkContext.broadcast(
            (self.intercepts, self.weights)
        )

        @F.arrow_udf("predicted string, confidence double")
        def classify(texts: pa.Array) -> pa.Array:
            intercepts, weights = broadcast_params.value
            row_idx, feature_idx = _extract_features(texts, weights.shape[1])
            sums = np.array(
                [np.bincount(row_idx, w[feature_idx], len(texts)) for w in weights]
            )
            logits = sums + intercepts[:, None]
            confidence = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
            predicted = pa.array(SENTIMENTS).take(logits.argmax(axis=0))
            return pa.StructArray.from_arrays(
                [predicted, confidence], ["predicted", "confidence"]
            )

        texts = drop_blank_text(comments, "text_display")
        classified = texts.withColumn("prediction", classify("text_display"))
        return classified.select(*texts.columns, "prediction.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as one row per sentiment class."""
        columns = {
            "label": np.arange(len(SENTIMENTS)),
            "sentiment": SENTIMENTS,
            "intercept": self.intercepts,
            "weights": from_matrix(self.weights),
        }
        save_model(spark, pa.table(columns), f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load a model written by ``save``."""
        table = load_model(spark, f"{path}/model").sort_by("label")
        return cls(table["intercept"].to_numpy(), to_matrix(table["weights"]))


def train_sentiment_model(
    comments: DataFrame, path: str, features: int = 2**16, max_iter: int = 20
) -> DataFrame:
    """Train on the ``train`` fold, save the model, and evaluate it on the ``test`` fold.

    Comments have ``text_display``, and a ``sentiment`` and ``fold`` if they were labelled. Returns
    the saved evaluation: the number of ``test_comments``, the model's ``accuracy``, and the
    ``baseline_accuracy`` of always predicting the training set's majority class.
    """
    texts = drop_blank_text(
        comments.select("text_display", "sentiment", "fold"), "text_display"
    )
    labelled = checkpoint_dataframe(texts.filter(F.col("sentiment").isin(SENTIMENTS)))
    training = labelled.filter(F.col("fold") == "train")
    class_counts = dict(training.groupBy("sentiment").count().collect())
    majority_class = max(SENTIMENTS, key=lambda name: class_counts.get(name, 0))
    if len(class_counts) > 1:
        model = _fit(training, features, max_iter)
    else:
        logger.warning(
            "The training labels do not differ; every comment will be %s.",
            majority_class,
        )
        log_priors = np.log1p([class_counts.get(name, 0) for name in SENTIMENTS])
        model = SentimentModel(log_priors, np.zeros((len(SENTIMENTS), 1)))
    model.save(comments.sparkSession, path)

    test_metrics = model.predict(labelled.filter(F.col("fold") == "test")).agg(
        F.count("*").alias("test_comments"),
        F.avg((F.col("sentiment") == F.col("predicted")).cast("double")).alias(
            "accuracy"
        ),
        F.avg((F.col("sentiment") == majority_class).cast("double")).alias(
            "baseline_accuracy"
        ),
    )
    evaluation = save_snapshot(test_metrics, f"{path}/evaluation")
    logger.info("Sentiment model on the test fold: %s", evaluation.first().asDict())
    return evaluation


def sentiment_by_video(predictions: DataFrame) -> DataFrame:
    """Return each video's total ``comments``, count per sentiment and ``net_sentiment``.

    Net sentiment is the fraction of positive comments minus the fraction of negative ones.
    """
    counts = (F.count_if(F.col("predicted") == name).alias(name) for name in SENTIMENTS)
    return (
        predictions.dropna(subset="video_id")
        .groupBy("video_id")
        .agg(F.count("*").alias("comments"), *counts)
        .withColumn(
            "net_sentiment", (F.col("positive") - F.col("negative")) / F.col("comments")
        )
    )


def _fit(training: DataFrame, features: int, max_iter: int) -> SentimentModel:
    label = F.array_position(F.lit(SENTIMENTS), F.col("sentiment")) - 1.0
    # Declaring the classes keeps all three in the model even if one has no examples yet.
    label_metadata = {"ml_attr": {"type": "nominal", "vals": SENTIMENTS}}
    examples = training.select(
        _feature_vector(F.col("text_display"), features).alias("features"),
        label.alias("label", metadata=label_metadata),
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=0.01, standardization=False, maxIter=max_iter
    )
    model = estimator.fit(examples)
    return SentimentModel(
        model.interceptVector.toArray(), model.coefficientMatrix.toArray()
    )


def _extract_features(texts: pa.Array, features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, feature) index pairs of hashed n-grams as two arrays."""
    row_idx, hashes = ngram_hashes(texts.to_pylist(), longest=3)
    flat_idx = np.sort(row_idx * features + hashes % features)
    return np.divmod(flat_idx[np.diff(flat_idx, prepend=-1) > 0], features)


def _feature_vector(text: Column, features: int) -> Column:
    @F.arrow_udf(VectorUDT())
    def to_sparse_vectors(texts: pa.Array) -> pa.Array:
        row_idx, feature_idx = _extract_features(texts, features)
        fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), features, np.int32),
            "indices": to_lists(feature_idx.astype(np.int32), row_idx, len(texts)),
            "values": to_lists(np.ones(len(feature_idx)), row_idx, len(texts)),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return to_sparse_vectors(text)
