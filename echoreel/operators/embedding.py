"""Text embedding, vector normalization and vector storage formats.

Parquet encodes and decodes arrays element by element, which costs more than embedding or searching.
Corpora and indexes therefore store each vector *packed* as one binary value. Search and
clustering accept either format.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from echoreel.functions.numbers import or_zero
from echoreel.functions.vectors import is_valid_vector, vector_length
from echoreel.models import Encoder
from echoreel.operators.matrices import (
    PACKED_DTYPE,
    from_matrix,
    slice_batches,
    is_valid_norm,
    squared_norms,
    to_matrix,
    to_packed,
)

# Maximum texts per call for an executor-local model and for a hosted embedding service.
LOCAL_BATCH_SIZE = 64
SERVICE_BATCH_SIZE = 250

# Added to a vector's norm before dividing by it.
_NORM_EPSILON = 1e-12


def embed_text(
    df: DataFrame,
    text_column: str,
    encoder: Encoder,
    batch_size: int = LOCAL_BATCH_SIZE,
    packed: bool = False,
) -> DataFrame:
    """Add a float32 ``embedding`` of each text; null text yields null.

    The encoder receives at most ``batch_size`` texts per call. Common phrases repeat often, so
    texts are deduplicated within each Arrow batch, which needs no shuffle. A task holds one copy of
    that batch's vectors and yields them in slices.
    """

    def encode(texts: list[str]) -> np.ndarray:
        vectors = np.asarray(encoder(texts), dtype=np.float32)
        if vectors.ndim != 2 or len(vectors) != len(texts):
            raise ValueError(
                f"The encoder returned shape {vectors.shape} for {len(texts)} texts."
            )
        return vectors

    to_column = to_packed if packed else from_matrix

    def encode_all(texts: pa.Array) -> pa.Array:
        vectors = np.zeros((0, 0), np.float32)
        for start in range(0, len(texts), batch_size):
            batch_vectors = encode(texts.slice(start, batch_size).to_pylist())
            if start == 0:
                vectors = np.empty((len(texts), batch_vectors.shape[1]), np.float32)
            if batch_vectors.shape[1] != vectors.shape[1]:
                raise ValueError("The encoder returned vectors of different lengths.")
            vectors[start : start + batch_size] = batch_vectors
        return to_column(vectors)

    @F.arrow_udf("binary" if packed else "array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            dict_array = batch.dictionary_encode()
            yield from map(
                encode_all(dict_array.dictionary).take,
                slice_batches([dict_array.indices]),
            )

    return df.withColumn("embedding", embed(text_column))


def pack_vectors(df: DataFrame) -> DataFrame:
    """Pack embeddings as float32 binary values. All must have the same dimensionality."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        return to_packed(to_matrix(vectors))

    return replace_embedding(df, pack("embedding"))


def unpack_vectors(df: DataFrame) -> DataFrame:
    """Unpack binary embeddings into arrays. Spark prunes the UDF if the column is unused."""

    @F.arrow_udf("array<float>")
    def unpack(packed: pa.Array) -> pa.Array:
        buffers = packed.to_numpy(zero_copy_only=False)
        vectors = [
            None if raw is None else np.frombuffer(raw, PACKED_DTYPE) for raw in buffers
        ]
        return pa.array(vectors, pa.list_(pa.float32()))

    return replace_embedding(df, unpack("embedding"))


def replace_embedding(df: DataFrame, vectors: Column) -> DataFrame:
    """Replace ``embedding`` with the same vectors in another format, preserving column metadata."""
    metadata = df.schema["embedding"].metadata
    return df.withColumn("embedding", vectors).withMetadata("embedding", metadata)


def embedding_size(df: DataFrame) -> Column:
    """Return the dimensionality of ``embedding``, packed or unpacked; 0 for null."""
    if df.schema["embedding"].dataType == BinaryType():
        return or_zero((F.length("embedding") / PACKED_DTYPE.itemsize).cast("int"))
    return vector_length(F.col("embedding"))


def filter_by_dimensions(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``embedding`` has ``dimensions`` elements, without validating the values."""
    return df.filter(embedding_size(df) == dimensions)


def filter_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep rows whose ``embedding`` has ``dimensions`` elements, all finite and not all zero."""
    return filter_by_dimensions(df, dimensions).filter(
        is_valid_vector(F.col("embedding"))
    )


def normalize_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Keep valid rows, replacing ``embedding`` with its ``norm`` and ``unit_vector`` of doubles.

    Spark interprets ``transform`` and ``aggregate`` element by element, which is slower than a
    round trip through Arrow.
    """

    def normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            matrix = to_matrix(batch["embedding"])
            norms = np.sqrt(squared_norms(matrix))
            valid_mask = is_valid_norm(norms)
            units = from_matrix(
                matrix[valid_mask] / (norms[valid_mask, None] + _NORM_EPSILON)
            )
            rows = batch.drop_columns("embedding").filter(valid_mask)
            rows = rows.append_column("norm", pa.array(norms[valid_mask]))
            yield rows.append_column("unit_vector", units)

    added_fields = StructType.fromDDL("norm double, unit_vector array<double>")
    schema = StructType([*df.drop("embedding").schema, *added_fields])
    return filter_by_dimensions(df, dimensions).mapInArrow(normalize, schema)


def vector_to_columns(df: DataFrame, dimensions: int) -> DataFrame:
    """Replace ``embedding`` with one column per dimension, named ``000``, ``001`` and so on."""
    other_columns = [f"`{name}`" for name in df.columns if name != "embedding"]
    return df.selectExpr(
        *other_columns,
        *(f"get(embedding, {i}) AS `{i:03d}`" for i in range(dimensions)),
    )


def columns_to_vector(df: DataFrame) -> DataFrame:
    """Assemble the numbered columns, in numeric order, into an ``embedding`` of doubles."""
    other_columns = [f"`{name}`" for name in df.columns if not name.isdecimal()]
    dimension_columns = sorted(
        (name for name in df.columns if name.isdecimal()), key=int
    )
    values = ", ".join(f"`{name}`" for name in dimension_columns)
    return df.selectExpr(
        *other_columns, f"CAST(array({values}) AS ARRAY<DOUBLE>) AS embedding"
    )
