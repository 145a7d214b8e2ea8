"""Counter parsing, plus log scaling and correlation for comparing heavy-tailed counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_or_zero(text: Column) -> Column:
    """Cast a string counter to long: 0 if missing, null if it is not a 64-bit integer."""
    return F.coalesce(text, F.lit("0")).try_cast("long")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def zero_to_null(counter: Column) -> Column:
    """Replace non-positive counters with null, because hidden counters are collected as 0."""
    return F.when(counter > 0, counter)


def log_metric(counter: Column) -> Column:
    """Return ``ln(1 + counter)``, or null if the counter is null or non-positive."""
    return F.log(zero_to_null(counter).cast("double") + 1)


def pearson(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation over rows where both values are non-null.

    Returns null if either column is constant, where Spark's ``corr`` fails in ANSI mode.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(
        has_variance,
        correlation_from_sums(F.regr_sxy(y, x), F.regr_sxx(y, x), F.regr_syy(y, x)),
    )


def correlation_from_sums(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Compute correlation from centred sums of products, clamped to [-1, 1] for rounding error."""
    ratio = F.try_divide(sxy, F.sqrt(sxx * syy))
    return F.when(F.abs(ratio) > 1, F.signum(ratio)).otherwise(ratio)
