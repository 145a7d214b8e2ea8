"""Render text templates from column values."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_template(template: str) -> Column:
    """Replace each ``{name}`` placeholder with that column; ``{{`` and ``}}`` are literal braces.

    The template is parsed before any data is read, so braces, ``$`` and ``%`` in substituted values
    are never interpreted.
    """
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column is not None:
            parts.append(F.col(column).cast("string"))
    return F.concat_ws("", *parts)
