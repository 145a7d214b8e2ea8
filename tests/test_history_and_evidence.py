"""Tests for the video mart, exact medians and quote verification, using synthetic data."""

import random
from statistics import median

import pytest

from echoreel.datasets import CHANNEL, COMMENT, VIDEO
from echoreel.jobs.mart import MartValidationError, check_versions, load_video_mart
from echoreel.operators.evidence import join_on_substring, verify_evidence
from echoreel.operators.medians import exact_medians
from echoreel.sources.catalog import create_scratch_database
from tests.support import get_physical_plan, table, collect_sorted_tuples


def curated(spark, dataset, columns, rows):
    schema = dataset.curated_schema.add("run_id", "string")
    return table(spark, schema, (dict(zip(("run_id", *columns), row)) for row in rows))


def test_out_of_order_and_repeated_loads_do_not_duplicate_versions(spark, tmp_path):
    videos = [
        ("r1", "v", None, "c", 1),
        ("r2", "v", None, "c", 2),
        ("r4", "v", "new", "c", None),
    ]
    channels = [("r1", "c", "first"), ("r3", "c", None), ("r5", "c", "too late")]
    comments = [
        (f"r{run}", "v", comment_id) for run, comment_id in zip("01235", "xaaba")
    ]
    tables = {
        "video": curated(
            spark, VIDEO, ("video_id", "title", "channel_id", "view_count"), videos
        ),
        "channel": curated(spark, CHANNEL, ("channel_id", "channel_name"), channels),
        "comment": curated(spark, COMMENT, ("video_id", "comment_id"), comments),
    }
    database = create_scratch_database(spark, "test")
    for run_ids in (["r2", "r4", "r5"], ["r0", "r1", "r2", "r3"]):
        load_video_mart(tables, run_ids, str(tmp_path), database)
    assert collect_sorted_tuples(
        spark.table(f"{database}.video_versions").drop("tags", "total_seconds")
    ) == [
        ("v", 1, "r1", "r4", None, "c", "first", 2, None, 2),
        ("v", 2, "r4", None, "new", "c", None, None, None, 1),
    ]


@pytest.mark.parametrize("first", [(2, "r1", "r2"), (1, "r1", "r3"), (1, "r1", None)])
def test_rejects_duplicate_keys_and_overlapping_versions(spark, first):
    schema = "video_id string, version_no int, valid_from string, valid_to string"
    with pytest.raises(MartValidationError):
        check_versions(
            spark.createDataFrame([("v", *first), ("v", 2, "r2", None)], schema)
        )


def test_medians_are_exact_within_and_across_bins(spark):
    rng = random.Random(0)
    groups = {
        "close": [10**9 + rng.randrange(500) for _ in range(400)],
        "apart": [-7, 0, 2**40, 2**62],
        "tied": [5, 5, 5, 9],
        "single": [-(2**63)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame([*rows, ("none", None)], "name string, number long")
    result = exact_medians(df, ["name"], "number")
    assert dict(collect_sorted_tuples(result)) == {
        name: median(values) for name, values in groups.items()
    }


def test_quotes_of_any_length_match_all_comments_containing_them(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aA曲𠀀", k=rng.randint(1, 30))) for _ in range(150)
    ] * 2
    quotes = [text[rng.randrange(4) :][: rng.randint(1, 12)] for text in texts[:60]]
    quotes += [texts[0], "never said", "?!"]
    rows = [(f"{n:03}", f"video {n}", text) for n, text in enumerate(texts)]
    corpus = spark.createDataFrame(
        rows, "comment_id string, video_id string, clean_text string"
    )
    faq_rows = [(1, 1, quotes), (1, 2, []), (2, 0, None)]
    faqs = spark.createDataFrame(
        faq_rows, "reply_id long, faq_no int, evidence array<string>"
    )

    expected = []
    for quote_no, quote in enumerate(quotes, start=1):
        quote = quote.strip("?!")
        matches = [row for row in rows if quote and quote in row[2]]
        match_type = (
            "whole" if quote in texts else "excerpt" if matches else "not_found"
        )
        first_match = matches[0][:2] if matches else (None, None)
        expected.append(
            (
                1,
                1,
                quote_no,
                quote,
                match_type if quote else "empty",
                len(matches),
                *first_match,
            )
        )
    assert collect_sorted_tuples(verify_evidence(faqs, corpus)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_substring_join_returns_distinct_pairs_without_shuffling_texts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("a曲𠀀", k=length)) for length in range(70)] + [
        "a" * 40
    ]
    quotes = {text[rng.randrange(3) :] for text in texts} | {"a" * n for n in range(45)}
    result = join_on_substring(
        spark.createDataFrame(
            [(quote,) for quote in [*quotes, "a", None]], "quote string"
        ),
        spark.createDataFrame(
            list(enumerate([*texts, None])), "text_id int, text string"
        ),
    )
    assert "Exchange" not in get_physical_plan(result).split("BroadcastExchange")[0]
    pairs = [
        (n, quote)
        for n, text in enumerate(texts)
        for quote in quotes - {""}
        if quote in text
    ]
    assert collect_sorted_tuples(result, "text_id", "quote") == sorted(pairs)


def test_batching_quotes_does_not_change_result(spark):
    rows = [("b", "v", "good song"), ("a", "w", "so good"), ("c", "v", "so good")]
    corpus = spark.createDataFrame(
        rows, "comment_id string, video_id string, clean_text string"
    )
    faq_rows = [(1, 1, ["good", "good song", "so g", "bad"])]
    faqs = spark.createDataFrame(
        faq_rows, "reply_id long, faq_no int, evidence array<string>"
    )
    assert collect_sorted_tuples(verify_evidence(faqs, corpus, block_bytes=250)) == [
        (1, 1, 1, "good", "excerpt", 3, "a", "w"),
        (1, 1, 2, "good song", "whole", 1, "b", "v"),
        (1, 1, 3, "so g", "excerpt", 2, "a", "w"),
        (1, 1, 4, "bad", "not_found", 0, None, None),
    ]
    assert verify_evidence(faqs.limit(0), corpus.limit(0)).isEmpty()
