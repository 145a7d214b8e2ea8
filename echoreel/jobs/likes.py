"""A log-linear regression model for finding videos with more likes than their reach predicts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.numbers import log_metric
from echoreel.operators.statistics import log_transform_metrics
from echoreel.sources.versioned import load_model, save_model

PREDICTORS = ("view_count", "comment_count", "total_seconds")
_TARGET = "like_count"
_METRICS = (*PREDICTORS, _TARGET)
# Relative cutoff for the pseudo-inverse: smaller singular values are treated as rounding noise.
_COLLINEAR = 1e-12


def fit_like_model(videos: DataFrame, path: str) -> None:
    """Regress ln(1 + likes) on ln(1 + x) of the predictors by least squares and save the model.

    Videos with a null or zero metric are excluded. Covariances are computed in one aggregation, and
    the pseudo-inverse handles constant or collinear predictors.
    """
    log_metrics = log_transform_metrics(videos.select(*_METRICS), _METRICS).dropna()
    moments = log_metrics.agg(
        F.array(*map(F.avg, _METRICS)).alias("means"),
        F.array(*(F.min(name) < F.max(name) for name in PREDICTORS)).alias("varies"),
        F.array(*(F.covar_pop(x, y) for x in PREDICTORS for y in _METRICS)).alias(
            "covariances"
        ),
    ).first()
    coefficients = np.zeros(len(PREDICTORS) + 1)
    if moments.means[0] is not None:
        covariances = np.reshape(moments.covariances, (len(PREDICTORS), len(_METRICS)))
        stddev = np.where(moments.varies, np.sqrt(covariances.diagonal()), np.inf)
        correlations = covariances[:, :-1] / np.outer(stddev, stddev)
        slopes = (
            np.linalg.pinv(correlations, _COLLINEAR)
            @ (covariances[:, -1] / stddev)
            / stddev
        )
        coefficients = np.r_[moments.means[-1] - slopes @ moments.means[:-1], slopes]
    model = pa.table({"term": ["intercept", *PREDICTORS], "coefficient": coefficients})
    save_model(videos.sparkSession, model, path)


def score_likes(videos: DataFrame, path: str) -> DataFrame:
    """Score videos with a saved model. A ``like_ratio`` above 1 means more likes than expected."""
    model = load_model(videos.sparkSession, path).to_pydict()
    coefficients = dict(zip(model["term"], model["coefficient"]))
    terms = (coefficients[name] * log_metric(F.col(name)) for name in PREDICTORS)
    expected_log_likes = sum(terms, F.lit(coefficients["intercept"]))
    return videos.select(
        "video_id",
        _TARGET,
        expected_log_likes.alias("expected_log_likes"),
        F.exp(log_metric(F.col(_TARGET)) - expected_log_likes).alias("like_ratio"),
    ).dropna(subset="like_ratio")
