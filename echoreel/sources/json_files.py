"""Readers that parse untrusted JSON input files against an explicit schema.

Every reader returns the schema's fields plus:

* ``source_file``: the URI of the file that the row came from;
* ``corrupt_text``: null for a valid record, otherwise the input that failed to parse. All schema
  fields of a corrupt row are null.

A missing field or type mismatch yields null without affecting the record's other fields. A number
in a string field keeps its original text representation.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StringType, StructField, StructType, VariantType

from echoreel.functions.json_values import (
    evaluate_once,
    is_object,
    json_integer,
    parse_array,
    parse_value,
)
from echoreel.functions.text import has_text
from echoreel.session import session_settings

# Larger files are split across tasks, except JSON array files, which are not splittable.
MAX_WHOLE_FILE_BYTES = 16 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ARRAY_START_PATTERN = r"\A\p{IsWhite_Space}*+\["
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)\z"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def scan_jsonl(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read JSON Lines files as one row per non-blank line. Large files are split across tasks."""
    line = F.col("value")
    lines_df = spark.read.text(path, recursiveFileLookup=True).filter(
        _is_non_blank(line)
    )
    entry = _parse_line_entry(line, schema)
    return _entries_to_records(
        lines_df.select(_source_file(), F.inline(F.array(entry))), schema
    )


def scan_json_array(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read JSON array files as one row per object. A malformed file yields one corrupt row."""
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    entries = F.inline(_parse_array_entries(F.col("value"), schema))
    return _entries_to_records(files_df.select(_source_file(), entries), schema)


def scan_input_files(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return one row per non-empty file under ``path``, as a batch or streaming DataFrame.

    The columns are ``source_file``, ``is_large`` and ``text``, which is null for large files.
    Compressed files count as large. Any file name is accepted, except that files starting with
    ``_`` or ``.`` are treated as incomplete and skipped.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .load(path, recursiveFileLookup=True)
    )
    # The length is checked before a file is opened, so neither side of the union loads large files.
    is_small = (F.col("length") <= whole_file_bytes) & ~F.col("path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    text = F.col("content").cast("string").alias("text")
    small_files_df = files_df.filter(is_small).select(
        _source_file(), F.lit(False).alias("is_large"), text
    )
    large_files_df = files_df.filter(~is_small).select(
        _source_file(), F.lit(True).alias("is_large")
    )
    return small_files_df.unionByName(large_files_df, allowMissingColumns=True)


def parse_json_files(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the output of ``scan_input_files`` into records.

    Files that start with ``[`` are parsed as JSON arrays, and all others as JSON Lines.
    """
    text = F.col("text")
    lines = F.filter(
        F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), _is_non_blank
    )
    lines = F.transform(lines, lambda line: _parse_line_entry(line, schema))
    entries = F.when(
        text.rlike(_ARRAY_START_PATTERN), _parse_array_entries(text, schema)
    ).otherwise(lines)
    records_df = _entries_to_records(
        files_df.select("source_file", F.inline(entries)), schema
    )

    # Safe to collect: these URIs are a subset of the file listing that Spark has just built.
    large_uris = {
        row.source_file
        for row in files_df.filter("is_large").select("source_file").collect()
    }
    array_uris = (
        _find_json_array_files(files_df.sparkSession, large_uris)
        if large_uris
        else set()
    )
    for scan, uris in (
        (scan_json_array, array_uris),
        (scan_jsonl, large_uris - array_uris),
    ):
        if uris:
            records_df = records_df.unionByName(
                scan(files_df.sparkSession, _uris_to_escaped_globs(uris), schema)
            )
    return records_df


def small_file_read_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily lower the file open cost so a task can read hundreds of small files, not 32."""
    return session_settings(spark, {"spark.sql.files.openCostInBytes": "256k"})


def _find_json_array_files(spark: SparkSession, uris: Iterable[str]) -> set[str]:
    """Return the URIs of the files whose first non-blank line starts a JSON array."""
    line = F.col("value")
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    file_formats_df = (
        spark.read.text(_uris_to_escaped_globs(uris))
        .filter(has_text(line))
        .select(
            _source_file(),
            position.alias("place"),
            line.rlike(_ARRAY_START_PATTERN).alias("is_array"),
        )
        .groupBy("source_file")
        .agg(F.min_by("is_array", "place").alias("is_array"))
    )
    return {row.source_file for row in file_formats_df.filter("is_array").collect()}


def _uris_to_escaped_globs(uris: Iterable[str]) -> list[str]:
    """Convert file URIs to escaped glob patterns that match exactly those files."""
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri)) for uri in sorted(uris)]


def _source_file() -> Column:
    return F.col("_metadata.file_path").alias("source_file")


def _is_non_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t")) != ""


def _entry(parsed: Column, raw_text: Column) -> Column:
    """Build a struct of a candidate record and the raw text to report if it is corrupt."""
    return F.struct(
        parsed.cast("variant").alias("parsed"), raw_text.cast("string").alias("text")
    )


def _parse_line_entry(line: Column, schema: StructType) -> Column:
    return _entry(parse_value(_quote_numbers_in_string_fields(line, schema)), line)


def _quote_numbers_in_string_fields(text: Column, schema: StructType) -> Column:
    """Quote numeric values of string fields so that parsing does not reformat them."""
    field_pattern = "|".join(
        re.escape(field.name) for field in schema if field.dataType == StringType()
    )
    return F.regexp_replace(
        text, rf'("(?:{field_pattern})"\s*+:\s*+)({_JSON_NUMBER_PATTERN})', '$1"$2"'
    )


def _parse_array_entries(text: Column, schema: StructType) -> Column:
    def build_entries(elements: Column) -> Column:
        valid_entries = F.transform(
            elements, lambda element: _entry(element, F.lit(None))
        )
        corrupt_entries = F.array(_entry(F.lit(None), text))
        return F.when(F.forall(elements, is_object), valid_entries).otherwise(
            corrupt_entries
        )

    return evaluate_once(
        parse_array(_quote_numbers_in_string_fields(text, schema)), build_entries
    )


def _entries_to_records(entries_df: DataFrame, schema: StructType) -> DataFrame:
    # Read long fields as VARIANT first, since a direct cast would also accept "37", 12.5 and true.
    long_columns = {field.name for field in schema if field.dataType == LongType()}
    relaxed_fields = [
        StructField(f.name, VariantType()) if f.name in long_columns else f
        for f in schema
    ]
    record = F.col("record")
    return entries_df.withColumn(
        "record", F.col("parsed").try_cast(StructType(relaxed_fields))
    ).select(
        "source_file",
        *(
            (
                json_integer(record[name]) if name in long_columns else record[name]
            ).alias(name)
            for name in schema.names
        ),
        F.when(record.isNull(), F.col("text")).alias("corrupt_text"),
    )
