"""Data quality checks for the collector: failed requests and the videos missing as a result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoreel.functions.json_values import evaluate_once, parse_value
from echoreel.operators.responses import REQUEST_KEYS, listed_uploads, video_details

_OUTCOMES = ("usable", "refused", "unreadable")


def response_health(responses: DataFrame) -> DataFrame:
    """Count response and request outcomes per run and endpoint.

    A response is ``usable`` if it has an ``items`` array, ``refused`` if it is other JSON, such as
    an error payload, and otherwise ``unreadable``. A request is ``retried`` if it has multiple
    responses, and ``unanswered`` if none is usable. Only unanswered requests cause missing data.
    """
    outcome = evaluate_once(
        parse_value(F.col("body")),
        lambda body: F.when(body.isNull(), "unreadable")
        .when(
            F.try_variant_get(body, "$.items", "array<struct<id:string>>").isNull(),
            "refused",
        )
        .otherwise("usable"),
    )
    requests = (
        responses.withColumn("outcome", outcome)
        .groupBy("endpoint", *REQUEST_KEYS)
        .agg(
            F.count("*").alias("responses"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in _OUTCOMES),
        )
    )
    return requests.groupBy("run_id", "endpoint").agg(
        *(F.sum(name).alias(name) for name in ("responses", *_OUTCOMES)),
        F.count("*").alias("requests"),
        F.count_if(F.col("responses") > 1).alias("retried"),
        F.count_if(F.col("usable") == 0).alias("unanswered"),
    )


def uploads_without_details(responses: DataFrame) -> DataFrame:
    """Return videos in a channel's playlist that ingestion drops because details are missing."""
    uploads = listed_uploads(responses)
    detail_keys = video_details(responses).select("video_id", "run_id").distinct()
    return uploads.join(detail_keys, detail_keys.columns, "left_anti").select(
        *uploads.columns
    )
