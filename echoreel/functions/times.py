"""ISO 8601 timestamp and duration helpers, independent of the session time zone and ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_FULL_TIME = rf"\A\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:{_ZONE})\z"
_SHORT_TIME = (
    r"\A(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)(?::?(?<minute>\d\d)(?::?(?<second>\d\d)(?:[.,](?<part>\d+))?)?)?"
    rf"(?<zone>{_ZONE})?)?\z"
)
_FULL_TIME_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${part}0${zone}"
)

_WELL_FORMED_DURATION = (
    r"\AP(?!\z)(?:\d{1,9}D)?(?:T(?!\z)(?:\d{1,9}H)?(?:\d{1,9}M)?(?:\d{1,9}S)?)?\z"
)
# Maximum digits in a duration component, so that converting it to seconds cannot overflow.
_MAX_PART_DIGITS = 15
_SECONDS_PER_DAY = 86_400


def cast_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, defaulting to UTC; null for malformed input or invalid dates.

    A plain cast is not enough: it accepts strings such as ``2024`` or ``12:30``, and it interprets
    timestamps without an offset in the session time zone.
    """
    normalized = F.regexp_replace(text, _SHORT_TIME, _FULL_TIME_REPLACEMENT)
    normalized = F.regexp_replace(normalized, r"(?<=[T:])(?=[:.])", "00")
    normalized = F.regexp_replace(normalized, r"\.\d+\z", "$0Z")
    iso_text = F.when(text.rlike(_FULL_TIME), text).when(
        text.rlike(_SHORT_TIME), normalized
    )
    return iso_text.try_cast("timestamp_ltz")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's UTC calendar month."""
    return F.trunc(utc_day(timestamp), "month")


def duration_seconds(duration: Column, strict: bool = False) -> Column:
    """Convert an ISO 8601 duration such as ``PT4M10S`` to seconds.

    By default, hours, minutes and seconds are extracted from anywhere in the string, days are
    ignored and unparseable input returns 0; this is the ``total_seconds`` of curated videos. With
    ``strict``, days are included and malformed durations return null.
    """
    seconds = (
        _extract_duration_part(duration, "H") * 3600
        + _extract_duration_part(duration, "M") * 60
        + _extract_duration_part(duration, "S")
    )
    if not strict:
        return seconds
    day_seconds = _extract_duration_part(duration, "D") * _SECONDS_PER_DAY
    return F.when(duration.rlike(_WELL_FORMED_DURATION), day_seconds + seconds)


def _extract_duration_part(duration: Column, unit: str) -> Column:
    digits = F.regexp_extract(
        duration, rf"(?<!\d)(?:(\d{{1,{_MAX_PART_DIGITS}}})|\d++){unit}", 1
    )
    return F.coalesce(F.concat(F.lit("0"), digits).cast("long"), F.lit(0))
