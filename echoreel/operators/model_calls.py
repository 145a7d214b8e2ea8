"""Call a generative model for each row of a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repartition_for_calls(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into at least as many partitions as the cluster has cores.

    Calls are slow, but requests are so small that Spark would otherwise run them all in one task.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def generate_responses(
    df: DataFrame,
    request: Column | str,
    model: Callable[[Any], str],
    concurrency: int = 1,
) -> DataFrame:
    """Call the model on each row's request and add ``reply`` and ``error`` columns.

    A failed call affects only its own row, and null requests are skipped. Each task keeps up to
    ``concurrency`` calls in flight, which suits remote models. Calls cost money and may be
    non-deterministic, so materialise the result before reading it more than once.
    """

    def call_model(payload: Any) -> tuple[str | None, str | None]:
        if payload is None:
            return None, None
        try:
            reply = model(payload)
            if not isinstance(reply, str):
                raise TypeError(
                    f"The model returned {type(reply).__name__} instead of text."
                )
            return _sanitize_surrogates(reply), None
        except Exception as error:
            return None, _sanitize_surrogates(f"{type(error).__name__}: {error}")

    @F.arrow_udf("reply string, error string")
    def call_model_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct([("reply", pa.string()), ("error", pa.string())])
        with ThreadPoolExecutor(concurrency) as pool:
            map_fn = pool.map if concurrency > 1 else map
            for requests in batches:
                results = (
                    map_fn(call_model, chunk)
                    for chunk in _iter_python_batches(requests)
                )
                yield pa.array(list(chain.from_iterable(results)), result_type)

    # Marking the UDF non-deterministic stops the optimiser from duplicating it in filters.
    responses = df.withColumn("outcome", call_model_udf.asNondeterministic()(request))
    return responses.select(*df.columns, "outcome.*")


def _iter_python_batches(requests: pa.Array, batch_size: int = 512) -> Iterator[list]:
    """Yield batches of strings or message lists via NumPy (much faster than ``to_pylist``)."""
    for start in range(0, len(requests), batch_size):
        values = requests.slice(start, batch_size).to_numpy(zero_copy_only=False)
        yield [
            value.tolist() if isinstance(value, np.ndarray) else value
            for value in values
        ]


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which can end a truncated reply and are invalid in UTF-8."""
    return text.encode(errors="replace").decode()
