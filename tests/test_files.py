"""Tests for the JSON, CSV, Parquet and image readers, using valid and malformed synthetic files."""

import base64
import gzip
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echoreel.session import session_settings
from echoreel.sources.guides import scan_csv_documents
from echoreel.sources.images import scan_images
from echoreel.sources.json_files import (
    scan_input_files,
    parse_json_files,
    scan_json_array,
    scan_jsonl,
)
from echoreel.sources.tables import (
    validate_row_counts,
    load_repartitioned,
    scan_parquet,
)
from tests.support import (
    assert_same_rows,
    largest_partition_fraction,
    get_physical_plan,
    collect_sorted_tuples,
    write_file,
)

SCHEMA = StructType().add("name", "string").add("count", "long")

JSON_LINES = (
    '{"name": "a\\u00e9", "count": 1, "extra": []}\r\n'
    ' \t\n{"count": 2}\r'
    '{"name": "quoted", "count": "3"}\n'
    '{"name": "fraction", "count": 4.5}\n'
    '{"name": "huge", "count": 9223372036854775808}\n'
    '{"name": true, "Count": 5}\n'
    '{"name": "trailing"} x\n[{"name": "array"}]\nnull\n{"name": "cut'
)
JSON_ARRAYS = {
    "good": ' [\n {"name": "a", "count": 1},\n {"name": 7, "count": true}, {}\n]\n',
    "empty": "[]",
    "cut": '[{"name": "lost"}, {"na',
    "mixed": '[{"name": "lost"}, 3]',
    "two": "[{}][{}]",
}


def test_malformed_line_or_field_does_not_affect_others(spark, tmp_path):
    write_file(tmp_path / "lines.json", JSON_LINES)
    assert collect_sorted_tuples(
        scan_jsonl(spark, str(tmp_path), SCHEMA).drop("source_file")
    ) == [
        (None, None, '[{"name": "array"}]'),
        (None, None, "null"),
        (None, None, '{"name": "cut'),
        (None, None, '{"name": "trailing"} x'),
        (None, 2, None),
        ("aé", 1, None),
        ("fraction", None, None),
        ("huge", None, None),
        ("quoted", None, None),
        ("true", None, None),
    ]


@pytest.mark.parametrize("scan", [scan_jsonl, scan_json_array])
def test_preserves_numeric_literals_and_allows_duplicate_keys_by_default(
    spark, tmp_path, scan
):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    literals = ["-0", "1.50", "1e3", "2.0"]
    records = [
        f'{{"x": 1, "x": 2, "name" : {number}, "count": 7}}' for number in literals
    ]
    records.append(json.dumps({"name": 'says "name": 1.0', "count": 7}))
    text = "\n".join(records) if scan is scan_jsonl else f"[{','.join(records)}]"
    write_file(tmp_path / "file.json", text)
    actual = collect_sorted_tuples(scan(spark, str(tmp_path), SCHEMA), "name", "count")
    assert actual == [(name, 7) for name in [*literals, 'says "name": 1.0']]


def test_json_array_parsing_is_all_or_nothing(spark, tmp_path):
    for name, text in JSON_ARRAYS.items():
        write_file(tmp_path / f"{name}.json", text)
    assert set(
        collect_sorted_tuples(
            scan_json_array(spark, str(tmp_path), SCHEMA).drop("source_file")
        )
    ) == {
        ("a", 1, None),
        ("7", None, None),
        (None, None, None),
        *((None, None, JSON_ARRAYS[name]) for name in ("cut", "mixed", "two")),
    }


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    for name, text in {"lines": JSON_LINES, "blank": "\n\n", **JSON_ARRAYS}.items():
        write_file(tmp_path / "odd [name] 100%" / f"{name}+.json", text)
    whole_file_df, split_df = (
        parse_json_files(
            scan_input_files(spark.read, str(tmp_path), size_limit), SCHEMA
        )
        for size_limit in (10_000, 0)
    )
    assert whole_file_df.count() == 16
    assert_same_rows(split_df, whole_file_df)


def test_reads_gzipped_jsonl_and_json_arrays(spark, tmp_path):
    write_file(tmp_path / "lines.json.gz", gzip.compress(b'{"count": 1}\n{"count": 2}'))
    write_file(tmp_path / "array.json.gz", gzip.compress(b'[\n{"count": 3}\n]'))
    records = parse_json_files(scan_input_files(spark.read, str(tmp_path)), SCHEMA)
    assert collect_sorted_tuples(records, "count") == [(1,), (2,), (3,)]


def test_large_jsonl_file_is_split_across_partitions(spark, tmp_path):
    write_file(
        tmp_path / "big.json", "\n".join(json.dumps({"count": n}) for n in range(5_000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        records = parse_json_files(
            scan_input_files(spark.read, str(tmp_path), 1_000), SCHEMA
        )
        assert collect_sorted_tuples(records, "count") == [(n,) for n in range(5_000)]
        assert largest_partition_fraction(records) < 0.2


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("encoding", ["UTF-8", "Shift_JIS"])
def test_converts_csv_rows_to_documents(spark, tmp_path, line_end, encoding):
    lines = ['品名,"出し方"', '傘,"one, ""two""\nthree\\"', " 瓶\u3000,", ""]
    write_file(tmp_path / "town.csv", line_end.join(lines).encode(encoding))
    assert collect_sorted_tuples(
        scan_csv_documents(spark, str(tmp_path), encoding)
    ) == [
        (1, "town.csv", '品名: 傘\n出し方: one, "two"\nthree\\'),
        (2, "town.csv", "品名: 瓶\n出し方: "),
    ]


def test_csv_files_with_same_name_get_distinct_sources_and_keys(spark, tmp_path):
    root = tmp_path / "all guides"
    write_file(root / "b é" / "guide.csv", "item\nthird\n")
    write_file(root / "a" / "guide.csv", "item\nfirst\nsecond\n")
    assert collect_sorted_tuples(scan_csv_documents(spark, str(root))) == [
        (1, "a/guide.csv", "item: first"),
        (2, "a/guide.csv", "item: second"),
        (3, "b é/guide.csv", "item: third"),
    ]
    single_file_df = scan_csv_documents(spark, str(root / "b é" / "guide.csv"))
    assert collect_sorted_tuples(single_file_df) == [(1, "guide.csv", "item: third")]


def test_encodes_images_as_data_urls(spark, tmp_path):
    content = bytes(range(256)) * 3
    for name in ("a.PNG", "deep/b.jpeg", "c.gif", "d.jpg.txt"):
        write_file(tmp_path / name, content)
    write_file(tmp_path / "empty.jpg", b"")
    encoded = base64.b64encode(content).decode()
    assert collect_sorted_tuples(scan_images(spark, str(tmp_path)).drop("path")) == [
        (mime_type, len(content), f"data:{mime_type};base64,{encoded}")
        for mime_type in ("image/jpeg", "image/png")
    ]


def test_unions_parquet_files_by_column_name(spark, tmp_path):
    df = spark.createDataFrame([("a", "x"), ("a", "x")], "left string, right string")
    df.write.parquet(str(tmp_path / "one"))
    df.select("right", "left").write.parquet(str(tmp_path / "deep" / "two"))
    write_file(tmp_path / "notes.txt", "not Parquet")
    combined_df = scan_parquet(spark, str(tmp_path))
    assert collect_sorted_tuples(combined_df, "left", "right") == [("a", "x")] * 4
    assert validate_row_counts(combined_df, expected=4) == 4
    with pytest.raises(ValueError, match="5 were expected"):
        validate_row_counts(combined_df, expected=5)


def test_repartitions_only_single_file_table_with_one_row_group(spark, tmp_path):
    df = spark.range(100_000, numPartitions=1).withColumn(
        "text", F.sha2(F.bin("id"), 512)
    )
    df.write.parquet(str(tmp_path / "folder.parquet"))
    (part_file,) = (tmp_path / "folder.parquet").glob("*.parquet")
    write_file(tmp_path / "file.parquet", part_file.read_bytes())
    directory_df, file_df = (
        load_repartitioned(spark, str(tmp_path), name, "id")
        for name in ("folder", "file")
    )
    assert "Exchange" not in get_physical_plan(directory_df)
    assert ("Exchange" in get_physical_plan(file_df)) == (
        spark.sparkContext.defaultParallelism > 2
    )
    assert file_df.count() == 100_000
