"""Parse FAQ entries from a text model's response."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from echoreel.functions.json_values import json_string, parse_value
from echoreel.functions.text import or_empty

DEFAULT_FAQ_COUNT = 6

_FAQ_ENTRIES_SCHEMA = (
    "array<struct<question:variant, answer:variant, evidence:array<variant>>>"
)
_FENCED_JSON = r"(?s)```json(.*?)```"


def faq_limit(faq_count: Column) -> Column:
    """Return the requested number of FAQ entries, or ``DEFAULT_FAQ_COUNT`` if null."""
    return F.coalesce(faq_count, F.lit(DEFAULT_FAQ_COUNT))


def parse_faqs(reply: Column, limit: Column) -> Column:
    """Parse the first ``limit`` entries of a reply into an array of (question, answer, evidence).

    The reply must be a JSON array, either bare or in a fenced ``json`` block; otherwise the result
    is null. Within an entry, a missing or wrongly typed field defaults to empty.
    """
    parsed = F.coalesce(
        parse_value(reply), parse_value(F.regexp_extract(reply, _FENCED_JSON, 1))
    )
    entries = F.slice(
        F.try_variant_get(parsed, "$", _FAQ_ENTRIES_SCHEMA),
        1,
        F.greatest(limit, F.lit(0)),
    )
    return F.transform(entries, _entry)


def _entry(entry: Column) -> Column:
    evidence = F.array_compact(F.transform(entry["evidence"], json_string))
    return F.struct(
        or_empty(json_string(entry["question"])).alias("question"),
        or_empty(json_string(entry["answer"])).alias("answer"),
        F.coalesce(evidence, F.array().cast("array<string>")).alias("evidence"),
    )
