"""Test helpers for building and comparing DataFrames."""

from __future__ import annotations

import json
import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# 3-dimensional vectors that cannot be normalized, and vectors that are null or the wrong length.
INVALID_VALUE_VECTORS = [
    [0.0] * 3,
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [1.0, -math.inf, 0.0],
]
INVALID_SHAPE_VECTORS = [None, [], [1.0, 2.0]]


def get_sample_dir(name: str) -> Path:
    """Return the named sample data directory under ``TEST_DATA_DIR``."""
    return Path(os.environ["TEST_DATA_DIR"], name)


def collect_dicts(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to UTC."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _to_utc(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order and floating-point rounding."""
    assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(collect_dicts(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from mappings, filling omitted fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"position int, value {data_type}"
    )
    results = collect_dicts(df.select("position", expression.alias("result")))
    return [row["result"] for row in sorted(results, key=lambda row: row["position"])]


def make_vector_df(
    spark: SparkSession, vectors: Iterable, id_col: str = "vector_id"
) -> DataFrame:
    """Create a DataFrame of float32 vectors with sequential IDs from 0 in ``id_col``."""
    rows = [
        (i, v.tolist() if isinstance(v, np.ndarray) else v)
        for i, v in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, f"{id_col} long, embedding array<float>")


def write_file(path: Path, content: str | bytes) -> None:
    """Write the content verbatim, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def spy_on_model(model: Callable, log_dir: Path) -> tuple[Callable, Callable[[], list]]:
    """Return a model wrapper that logs requests from any process, and a function to read them."""

    def recording_model(request):
        (log_dir / f"{uuid.uuid4()}.call").write_text(json.dumps(request))
        return model(request)

    return recording_model, lambda: [
        json.loads(path.read_text()) for path in log_dir.glob("*.call")
    ]


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(df.select(F.spark_partition_id()).toArrow()[0].to_pylist())
    return max(sizes.values()) / sizes.total()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def utc(*fields: int) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(*fields, tzinfo=timezone.utc)


def _to_utc(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(value):
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    return (
        (0, 0)
        if value is None
        else (1, round(value, 6) if isinstance(value, float) else value)
    )


def _values_match(a, b) -> bool:
    if type(a) is not type(b):
        return False
    if isinstance(a, dict):
        return a.keys() == b.keys() and all(
            _values_match(a[name], b[name]) for name in a
        )
    if isinstance(a, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float):
        return (
            math.isnan(b)
            if math.isnan(a)
            else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
        )
    return a == b
