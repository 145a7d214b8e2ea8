"""Split documents into overlapping chunks sized for an encoder. Lengths are in code points."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.text import WHITE_SPACE, strip_space
from echoreel.operators.matrices import slice_batches

CHUNK_SIZE = 2_000
CHUNK_OVERLAP = 400
# Separators in priority order: paragraphs, lines, words.
SEPARATORS = ("\n\n", "\n", " ")


def chunk_fixed(
    df: DataFrame, text_col: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Replace ``text_col`` with ``chunk_no``, ``start_offset`` and ``chunk_text``.

    Returns one row per chunk. Chunks start every ``size - overlap`` characters, until one reaches
    the end of the text.
    """
    stride = _stride(size, overlap)
    # Extract all chunks in one pass; ``substring`` would rescan from the start for each chunk. A
    # match consumes the remaining text if it fits in one chunk, or else advances by the stride.
    pattern = rf"(?s)(?=(.{{1,{size}}}+)(.)?)(?:\1(?!\2)|.{{{stride}}}+)"
    single_chunk = F.when(F.length(text_col).between(1, size), F.array(text_col))
    chunks = _explode_chunks(
        df,
        text_col,
        single_chunk.otherwise(F.regexp_extract_all(text_col, F.lit(pattern), 1)),
    )
    start_offset = ((F.col("chunk_no") - 1) * stride).alias("start_offset")
    return chunks.select(*chunks.columns[:-1], start_offset, "chunk_text")


def chunk_at_boundaries(
    df: DataFrame, text_col: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Replace ``text_col`` with ``chunk_no`` and ``chunk_text``, splitting by separator priority.

    Chunks are trimmed and empty chunks are dropped. Merging splits is sequential, so it runs in a
    Python UDF, which only receives texts that need splitting.
    """
    _stride(size, overlap)

    @F.arrow_udf("array<string>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            chunks = [
                t and list(_split_recursively(t, SEPARATORS, size, overlap))
                for t in texts.to_pylist()
            ]
            yield pa.array(chunks, pa.list_(pa.string()))

    text = F.col(text_col)
    chunks = F.coalesce(
        split_texts(F.when(F.length(text) >= size, text)), F.array(strip_space(text))
    )
    return _explode_chunks(df, text_col, F.filter(chunks, lambda chunk: chunk != ""))


def _stride(size: int, overlap: int) -> int:
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap ({overlap}) must be at least 0 and below the size ({size})."
        )
    return size - overlap


def _explode_chunks(df: DataFrame, text_col: str, chunks: Column) -> DataFrame:
    other_cols = [name for name in df.columns if name != text_col]
    exploded = df.select(
        *other_cols, F.posexplode(chunks).alias("position", "chunk_text")
    )
    return exploded.select(
        *other_cols, (F.col("position") + 1).alias("chunk_no"), "chunk_text"
    )


def _split_recursively(
    text: str, separators: Sequence[str], size: int, overlap: int
) -> Iterator[str]:
    """Split before each top-priority separator, merge short splits and recurse on long ones."""
    matching_separators = [separator for separator in separators if separator in text]
    if not matching_separators:
        for start in range(0, max(len(text) - overlap, 1), size - overlap):
            yield text[start : start + size].strip(WHITE_SPACE)
        return
    separator, *remaining_separators = matching_separators
    first, *rest = text.split(separator)
    splits = [first, *(separator + part for part in rest)]
    for is_short, group in groupby(splits, key=lambda split: len(split) < size):
        if is_short:
            yield from _merge_splits(group, size, overlap)
        else:
            for split in group:
                yield from _split_recursively(
                    split, remaining_separators, size, overlap
                )


def _merge_splits(splits: Iterable[str], size: int, overlap: int) -> Iterator[str]:
    """Greedily merge whole splits into chunks that overlap by up to ``overlap`` characters."""
    chunk: deque[str] = deque()
    length = 0
    for split in splits:
        if length + len(split) > size:
            yield "".join(chunk).strip(WHITE_SPACE)
            while length > min(overlap, size - len(split)):
                length -= len(chunk.popleft())
        chunk.append(split)
        length += len(split)
    yield "".join(chunk).strip(WHITE_SPACE)
