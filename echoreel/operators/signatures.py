"""Encoder signatures, used to check that questions and stored vectors share the same encoder.

An encoder is identified by its output rather than its name: its *signature* is a short digest of
its embedding of a fixed probe text. The signature is stored in the ``embedding`` column's metadata,
so it persists with the vectors in both Parquet files and catalog tables.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from echoreel.models import Encoder
from echoreel.operators.embedding import embed_text
from echoreel.operators.frames import strings_to_dataframe

PROBE_TEXT = "この曲が大好きです。Which encoder made these vectors?"

_DIGEST_VALUES = 16
# Rounding varies with hardware and batch size, but by far less than this tolerance.
_TOLERANCE = 0.05


class EncoderMismatch(ValueError):
    """Raised on an attempt to compare vectors from different encoders."""


def with_encoder_signature(df: DataFrame, encoder: Encoder) -> DataFrame:
    """Attach the encoder's signature to ``embedding``. The encoder runs once, on an executor."""
    probe = strings_to_dataframe(df.sparkSession, "text", [PROBE_TEXT])
    vector = np.array(embed_text(probe, "text", encoder).first().embedding)
    projection = np.random.RandomState(0).standard_normal((_DIGEST_VALUES, len(vector)))
    digest = projection @ vector / (np.linalg.norm(vector) or 1)
    return df.withMetadata(
        "embedding", {"dimensions": len(vector), "digest": digest.tolist()}
    )


def get_signature_dimensions(df: DataFrame) -> int | None:
    """Return the vector length in the encoder signature, or ``None`` if there is no signature."""
    return df.schema["embedding"].metadata.get("dimensions")


def require_same_encoder(incoming: DataFrame, stored: DataFrame) -> None:
    """Raise ``EncoderMismatch`` if both DataFrames have encoder signatures and they differ."""
    dimensions = get_signature_dimensions(incoming), get_signature_dimensions(stored)
    if None in dimensions:
        return
    if dimensions[0] != dimensions[1]:
        raise EncoderMismatch(
            "The encoder gives {} values, but {} are stored.".format(*dimensions)
        )
    digests = (df.schema["embedding"].metadata["digest"] for df in (incoming, stored))
    if not np.allclose(*digests, rtol=0, atol=_TOLERANCE):
        raise EncoderMismatch("The stored vectors were made by another encoder.")
