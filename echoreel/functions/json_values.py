"""Strict JSON parsing for input that may be truncated, wrongly typed or malformed.

``from_json`` returns partial results for a truncated document, ignores trailing content and can
misparse the input after a wrongly typed array element. Text is therefore parsed once into a
VARIANT, which succeeds or fails as a whole, and then cast to the declared schema, where a type
mismatch affects only that field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from echoreel.session import apply_defaults

# Text is parsed as ``[<text>, "<sentinel>"]`` to detect trailing content: the sentinel is the
# second element only if the text was exactly one value.
_END_SENTINEL = "echoreel:end-of-text"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of treating the object as malformed.

    Spark exposes this only as a session config, which it reads at query planning time. The parsers
    below set it on the active session; a streaming query must set it before starting.
    """
    apply_defaults(spark, {"spark.sql.variant.allowDuplicateKeys": "true"})


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def parse_value(text: Column) -> Column:
    """Parse text into a VARIANT, or return null unless it is exactly one JSON value."""

    def unwrap_if_valid(pair: Column) -> Column:
        has_sentinel = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(has_sentinel, F.try_variant_get(pair, "$[0]", "variant"))

    allow_duplicate_json_keys(SparkSession.active())
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    return evaluate_once(F.try_parse_json(wrapped), unwrap_if_valid)


def parse_array(text: Column) -> Column:
    """Parse text into an array of VARIANTs, or return null unless it is exactly one JSON array.

    Each element is a separate VARIANT, so the VARIANT size limit does not apply to the whole array.
    """

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.get(F.get(pair, 1), 0).try_cast("string") == _END_SENTINEL, pair[0]
        )

    allow_duplicate_json_keys(SparkSession.active())
    wrapped = F.concat(F.lit("["), text, F.lit(f',["{_END_SENTINEL}"]]'))
    return evaluate_once(
        F.from_json(wrapped, "array<array<variant>>", _STRICT_JSON_OPTIONS),
        unwrap_if_valid,
    )


def is_object(value: Column) -> Column:
    """Check whether a VARIANT is a JSON object; only objects can be cast to a struct."""
    return F.try_variant_get(value, "$", "struct<any_field:string>").isNotNull()


def json_integer(value: Column) -> Column:
    """Extract a 64-bit integer from a VARIANT; null for numeric strings, decimals and other types."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_string(value: Column) -> Column:
    """Extract a string from a VARIANT; null for other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))
