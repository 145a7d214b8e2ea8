"""Named queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write data use a new scratch directory under ``spark.checkpoint.dir``. Each module
has a matching ``_sql`` module with independent DuckDB reference queries used by the tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from echoreel.plans import (
    audit,
    curation,
    engagement,
    generation,
    ingest,
    text,
    vectors,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public queries in this package, keyed by function name."""
    return {
        name: function
        for module in (ingest, curation, audit, engagement, text, vectors, generation)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
