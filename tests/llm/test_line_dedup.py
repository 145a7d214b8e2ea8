"""Tests for patience diff and deduplication of aligned line blocks."""

import random

from hypothesis import given
from hypothesis import strategies as st

from echoreel.llm.line_dedup import dedup_lines
from echoreel.llm.patience import IndexedSequence, aligned_pairs, common_blocks
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    random_text,
    with_conflicting_columns,
)


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for item_a in a:
        prev_row = row[:]
        for j, item_b in enumerate(b):
            row[j + 1] = max(prev_row[j] + (item_a == item_b), row[j], prev_row[j + 1])
    return row[-1]


@given(st.text("abcdefg", max_size=14), st.text("abcdefg", max_size=14))
def test_alignment_pairs_equal_items_in_order(a, b):
    pairs = aligned_pairs(IndexedSequence(a), IndexedSequence(b))
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


@given(
    st.lists(st.integers(0, 15), unique=True), st.lists(st.integers(0, 15), unique=True)
)
def test_alignment_of_unique_items_is_longest_common_subsequence(a, b):
    assert len(aligned_pairs(IndexedSequence(a), IndexedSequence(b))) == lcs_length(
        a, b
    )


def test_unique_lines_anchor_blocks_and_repeated_lines_extend_them():
    blocks = common_blocks(IndexedSequence("x.AB.y.C"), IndexedSequence("z..AB..wC"))
    assert blocks == [range(2, 6), range(6, 7), range(8, 9)]
    assert common_blocks(IndexedSequence("x...A"), IndexedSequence("A...y")) == [
        range(0, 1)
    ]


def test_removes_duplicate_blocks_only_from_later_documents(spark):
    rng = random.Random(1)
    a, b, c, d, e, f, g = (random_text(rng, 8) for _ in range(7))
    boilerplate = "All rights are reserved by their holders."
    passage = random_text(rng, 55)
    doc_lines = [
        [a, b, "", c, "Yes.", d],
        [e, f"  {b}\r", "", c, f, d],
        [a, b, "", c, "Yes.", d],
        [g, "Yes.", g],
        [f, a],
        *([random_text(rng, 9), boilerplate] for _ in range(30)),
        *([random_text(rng, 9), passage] for _ in range(300)),
        *([boilerplate] for _ in range(2)),
    ]
    actual = collect_by_id(
        dedup_lines(corpus(spark, ["\n".join(doc) for doc in doc_lines]).repartition(5))
    )
    expected = [[], [1, 2, 3, 5], list(range(6)), [], [0, 1]]
    expected += [[], *[[1]] * 29, [], *[[1]] * 299, [0], [0]]
    assert [
        actual[doc_id]["removed_lines"] for doc_id in range(len(doc_lines))
    ] == expected
    for doc_id, (doc, removed) in enumerate(zip(doc_lines, expected)):
        remaining_lines = [
            line for line_no, line in enumerate(doc) if line_no not in removed
        ]
        assert actual[doc_id]["text"] == "\n".join(remaining_lines)


def test_handles_edge_case_rows_and_long_documents(spark):
    rng = random.Random(2)
    long_doc = [random_text(rng, 6) for _ in range(30_000)]
    edited_doc = [
        f"changed {n}" if n % 1_000 == 0 else line for n, line in enumerate(long_doc)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(long_doc),
        "\n".join(long_doc),
        "\n".join(edited_doc),
        "no id",
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts, doc_id=[*range(10), 10, 10, 11, None])
    )
    deduplicated = dedup_lines(docs)
    actual = collect_by_id(deduplicated)
    assert (
        deduplicated.columns == [*docs.columns, "removed_lines"] and len(actual) == 12
    )
    assert [actual[doc_id]["text"] for doc_id in range(11)] == [
        *texts[:8],
        "",
        "",
        texts[10],
    ]
    assert actual[11]["text"] == "\n".join(edited_doc[::1_000])
    assert dedup_lines(docs.limit(0)).count() == 0


def test_long_document_overlapping_thousands_of_earlier_and_later_documents(spark):
    rng = random.Random(3)
    copied_lines, original_lines = (
        [random_text(rng, 8) for _ in range(5_000)] for _ in range(2)
    )
    long_text = "\n".join(
        line for pair in zip(copied_lines, original_lines) for line in pair
    )
    actual = collect_by_id(
        dedup_lines(
            corpus(
                spark,
                [
                    *copied_lines,
                    long_text,
                    *(f"So:\n{line}" for line in original_lines),
                ],
            )
        )
    )
    expected = [
        *copied_lines,
        "\n".join(original_lines),
        *["So:"] * len(original_lines),
    ]
    assert [actual[doc_id]["text"] for doc_id in range(len(expected))] == expected


def test_exact_duplicates_spanning_multiple_groups_are_emptied(spark):
    rng = random.Random(4)
    text = "\n".join(random_text(rng, 8) for _ in range(20))
    actual = collect_by_id(dedup_lines(corpus(spark, [text] * 1_000)))
    assert [actual[doc_id]["text"] for doc_id in range(1_000)] == [text, *[""] * 999]


def get_removed_lines(spark, doc_lines):
    rows = collect_by_id(
        dedup_lines(corpus(spark, ["\n".join(doc) for doc in doc_lines]))
    )
    return [rows[doc_id]["removed_lines"] for doc_id in range(len(doc_lines))]


def test_later_documents_do_not_affect_earlier_results(spark):
    rng = random.Random(5)
    short_lines = ["the first short half", "and the second half"]
    doc_lines = [[line, random_text(rng, 8)] for line in short_lines]
    doc_lines += [
        [random_text(rng, 8), *short_lines, random_text(rng, 8), "x" * 32]
        for _ in range(40)
    ]
    full_result = get_removed_lines(spark, doc_lines)
    assert get_removed_lines(spark, doc_lines[:10]) == full_result[:10]
    assert full_result == [[], [], [], *[[1, 2, 4]] * 39]


def test_removes_reordered_blocks(spark):
    rng = random.Random(6)
    a, b, c, d = (random_text(rng, 8) for _ in range(4))
    doc_lines = [[a, b, c, d], [c, d, a, b], [random_text(rng, 8), c, d, a, b]]
    assert get_removed_lines(spark, doc_lines) == [[], [0, 1, 2, 3], [1, 2, 3, 4]]


def test_removes_shared_block_when_repeated_in_either_document(spark):
    rng = random.Random(7)
    block = [random_text(rng, 8), random_text(rng, 8)]
    doc_lines = [
        ["a", *block, "b", *block, "c"],
        ["d", *block, "e"],
        [*block, "f", *block],
    ]
    assert get_removed_lines(spark, doc_lines) == [[], [1, 2], [0, 1, 3, 4]]


def test_removed_lines_match_brute_force(spark):
    rng = random.Random(8)
    line_pool = [
        "",
        "",
        *(letter * rng.choice([3, 9, 16, 31, 32]) for letter in "abcdefghijkl"),
    ]
    doc_lines = [rng.choices(line_pool, k=rng.randint(1, 14)) for _ in range(600)]
    seen, expected = set(), []
    for doc in doc_lines:
        blocks = {
            range(i, j): tuple(doc[i:j]) for j in range(len(doc) + 1) for i in range(j)
        }
        removed_spans = [
            span
            for span, block in blocks.items()
            if block in seen and len("".join(block)) >= 32
        ]
        if any(doc) and tuple(doc) in seen:
            removed_spans.append(range(len(doc)))
        expected.append(sorted({line_no for span in removed_spans for line_no in span}))
        seen.update(blocks.values())
    assert get_removed_lines(spark, doc_lines) == expected


def test_short_document_is_emptied_only_if_it_fully_matches_an_earlier_block(spark):
    doc_lines = [
        ["b"],
        ["a", "b", "c"],
        ["b"],
        ["a", "b", "c"],
        ["b", "c"],
        ["a", "c"],
        [""],
        [""],
    ]
    assert get_removed_lines(spark, doc_lines) == [
        [],
        [],
        [0],
        [0, 1, 2],
        [0, 1],
        [],
        [],
        [],
    ]
