"""Tests for timestamp and duration parsing."""

from datetime import date

from pyspark.sql import functions as F

from echoreel.functions.times import (
    cast_timestamp,
    duration_seconds,
    utc_day,
    utc_month,
)
from tests.support import evaluate_expression, utc


def test_iso_timestamps_preserve_fractional_seconds_and_apply_offsets(spark):
    cases = {
        "2024-05-03T10:20:30Z": utc(2024, 5, 3, 10, 20, 30),
        "2024-05-03T10:20:30.274Z": utc(2024, 5, 3, 10, 20, 30, 274_000),
        "2024-05-03T01:20:30+09:00": utc(2024, 5, 2, 16, 20, 30),
        "2024-05-03T10:20:30-0500": utc(2024, 5, 3, 15, 20, 30),
        "20240503T102030Z": utc(2024, 5, 3, 10, 20, 30),
    }
    assert evaluate_expression(spark, cast_timestamp(F.col("value")), cases) == list(
        cases.values()
    )


def test_timestamps_without_offset_parse_as_utc_regardless_of_session_time_zone(spark):
    cases = {
        "2024-05-03": utc(2024, 5, 3),
        "2024-05-03T10:20": utc(2024, 5, 3, 10, 20),
        "2024-05-03 10:20:30.5": utc(2024, 5, 3, 10, 20, 30, 500_000),
    }
    assert evaluate_expression(spark, cast_timestamp(F.col("value")), cases) == list(
        cases.values()
    )


def test_malformed_and_out_of_range_timestamps_parse_as_null(spark):
    malformed = [
        None,
        "",
        "unknown",
        "now",
        "2024",
        "12:30",
        "2024年5月3日",
        "2024-05-03T10:20:30Zx",
    ]
    out_of_range = ["2023-02-29T00:00:00Z", "2024-13-01", "2024-05-03T25:00:00Z"]
    assert set(
        evaluate_expression(
            spark, cast_timestamp(F.col("value")), malformed + out_of_range
        )
    ) == {None}


def test_day_and_month_truncation_uses_utc(spark):
    timestamps = [utc(2024, 3, 1, 0, 30), utc(1969, 12, 31, 23, 59)]
    days = evaluate_expression(spark, utc_day(F.col("value")), timestamps, "timestamp")
    months = evaluate_expression(
        spark, utc_month(F.col("value")), timestamps, "timestamp"
    )
    assert days == [date(2024, 3, 1), date(1969, 12, 31)]
    assert months == [date(2024, 3, 1), date(1969, 12, 1)]


def test_lenient_and_strict_duration_parsing(spark):
    cases = {
        "PT4M10S": (250, 250),
        "PT2H": (7200, 7200),
        "P1DT2H": (7200, 93_600),
        "P0D": (0, 0),
        "PT10S4M": (250, None),
        "pt4m10s": (0, None),
        "PT1.5S": (5, None),
        "PT1234567890S": (1_234_567_890, None),
        f"PT{'9' * 16}H5S": (5, None),
        "PT": (0, None),
        "P": (0, None),
        "": (0, None),
        None: (0, None),
    }
    lenient_and_strict = F.array(
        duration_seconds(F.col("value")), duration_seconds(F.col("value"), strict=True)
    )
    assert evaluate_expression(spark, lenient_and_strict, cases) == [
        list(pair) for pair in cases.values()
    ]
