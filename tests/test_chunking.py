"""Tests for document chunking against reference implementations. All texts are synthetic."""

import random
import re

import pytest

from echoreel.functions.text import WHITE_SPACE
from echoreel.operators.chunking import SEPARATORS, chunk_at_boundaries, chunk_fixed
from echoreel.plans import text as text_queries
from echoreel.plans.inputs import load_guide_documents
from tests.support import collect_sorted_tuples


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")


def reference_split_text(
    text: str, size: int, overlap: int, separators=SEPARATORS
) -> list[str]:
    sep_index = next(
        (n for n, separator in enumerate(separators) if separator in text), None
    )
    if sep_index is None:
        splits = list(text)
    else:
        offsets = [
            0,
            *(match.start() for match in re.finditer(separators[sep_index], text)),
            len(text),
        ]
        splits = [text[start:end] for start, end in zip(offsets, offsets[1:])]
    chunks, buffer = [], []
    for split in splits:
        if len(split) >= size:
            chunks += [
                "".join(buffer),
                *reference_split_text(
                    split, size, overlap, separators[sep_index + 1 :]
                ),
            ]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > overlap or len("".join(buffer) + split) > size:
                buffer.pop(0)
        buffer.append(split)
    stripped = (chunk.strip(WHITE_SPACE) for chunk in [*chunks, "".join(buffer)])
    return [chunk for chunk in stripped if chunk]


def expected_chunks(texts, size: int, overlap: int) -> list[tuple]:
    return [
        (doc_id, chunk_no, chunk)
        for doc_id, text in texts
        for chunk_no, chunk in enumerate(
            reference_split_text(text or "", size, overlap), start=1
        )
    ]


@pytest.mark.parametrize(("size", "overlap"), [(10, 4), (7, 0), (5, 4)])
def test_splits_at_highest_priority_separator(spark, size, overlap):
    rng = random.Random(0)
    fragments = ["\n\n", "\n", " ", "\u3000", "a", "bc", "😀ef", "ghijklmnop"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]
    texts += [None, ""]
    chunks = chunk_at_boundaries(documents(spark, texts), "text", size, overlap)
    assert collect_sorted_tuples(chunks) == expected_chunks(
        enumerate(texts), size, overlap
    )


def test_guide_chunks_match_reference(spark, data_dir):
    guides = collect_sorted_tuples(
        load_guide_documents(spark, data_dir), "row_id", "document"
    )
    chunks = text_queries.chunk_at_boundaries(spark, data_dir)
    assert collect_sorted_tuples(chunks) == expected_chunks(guides, 2_000, 400)


def test_fixed_size_chunks_cover_entire_text(spark):
    chunk_count_by_length = {
        0: 0,
        1: 1,
        2_000: 1,
        2_001: 2,
        3_600: 2,
        3_601: 3,
        100_000: 63,
    }
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a 語😀\n", k=length)) for length in chunk_count_by_length
    ]
    chunks = collect_sorted_tuples(
        chunk_fixed(documents(spark, [*texts, None]), "text")
    )
    assert chunks == [
        (doc_id, i + 1, 1_600 * i, text[1_600 * i :][:2_000])
        for doc_id, text in enumerate(texts)
        for i in range(chunk_count_by_length[len(text)])
    ]


def test_overlap_must_be_less_than_chunk_size(spark):
    with pytest.raises(ValueError, match="overlap"):
        chunk_fixed(documents(spark, ["text"]), "text", size=4, overlap=4)
