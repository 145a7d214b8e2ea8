"""Encode uploaded images as data URLs for multimodal models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def media_type(file_name: Column) -> Column:
    """Return the media type for a PNG or JPEG file extension (case-insensitive), otherwise null."""
    return F.when(file_name.rlike(r"(?i)\.png\z"), "image/png").when(
        file_name.rlike(r"(?i)\.jpe?g\z"), "image/jpeg"
    )


def data_url(file_name: Column, content: Column) -> Column:
    """Encode an image as a ``data:`` URL; null for empty content or an unsupported extension."""
    # Spark inserts line breaks into Base64 output, which are not valid in a URL.
    encoded = F.replace(F.base64(content), F.lit("\r\n"))
    url = F.concat(F.lit("data:"), media_type(file_name), F.lit(";base64,"), encoded)
    return F.when(F.length(content) > 0, url)
