"""Test corpus builders and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import collect_dicts

EDGE_CASE_TEXTS = [None, "", " \t\n", "one", "é 日本語\x00 🙂 x"]
# Column names the operators use internally. Tests add them to inputs to check for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "count",
    "fields",
    "PLACE",
    "lines",
    "size",
    "node",
    "weight",
    "_salt",
    "a.b",
)


def corpus(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build a DataFrame of documents, numbered from 0 unless ``doc_id`` is provided."""
    ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    rows = collect_dicts(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def random_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    syllables = [c + v for c in "bdfgklmnprst" for v in "aeiou"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate one line of random words."""
    return " ".join(random_words(rng, num_words))


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
