"""Tests for exact and approximate statistics against NumPy and exact counts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from echoreel.jobs.cardinality import estimate_key_cardinality, record_key_sketches
from echoreel.jobs.likes import fit_like_model, score_likes
from echoreel.operators import sketches, statistics
from echoreel.operators.engagement import comment_distribution
from tests.support import collect_dicts, collect_sorted_tuples


def numbers(spark, **columns):
    return spark.createDataFrame(
        pa.table({k: pa.array(v, pa.int64()) for k, v in columns.items()})
    )


def sample_heavy_tailed(size: int, seed: int = 0) -> np.ndarray:
    return np.random.default_rng(seed).lognormal(10, 3, size).astype(np.int64)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quartiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    samples = sample_heavy_tailed(5_002)
    columns = {
        "lumped": np.where(np.arange(len(samples)) % 3, samples, 20_000),
        "spread": samples,
    }
    summary_df = statistics.describe_numeric(
        numbers(spark, **columns), list(columns), accuracy
    )
    for row, values in zip(
        collect_sorted_tuples(summary_df), columns.values(), strict=True
    ):
        quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        moments = len(values), values.mean(), values.std(ddof=1)
        assert row[1:] == pytest.approx((*moments, *quantiles))


def test_describe_numeric_handles_small_samples_and_all_null_columns(spark):
    columns = {"four": [1, 2, 3, 10], "none": [None] * 4, "one": [7, None, None, None]}
    summary_df = statistics.describe_numeric(numbers(spark, **columns), list(columns))
    assert collect_sorted_tuples(summary_df, "metric", "n", "q1", "median", "q3") == [
        ("four", 4, 1.75, 2.5, 4.75),
        ("none", 0, None, None, None),
        ("one", 1, 7.0, 7.0, 7.0),
    ]


def test_histogram_is_exact_and_includes_empty_bins(spark):
    max_value = 3 * 2**61
    columns = {
        "flat": [5] * 4,
        "huge": [0, 2**61 - 1, max_value - 1, max_value],
        "none": [None] * 4,
    }
    bins_df = statistics.histogram(
        numbers(spark, **columns), list(columns), {"rows": F.lit(1)}, 3
    )
    assert collect_sorted_tuples(bins_df, "metric", "bin", "rows") == [
        ("flat", 0, 4),
        ("huge", 0, 2),
        ("huge", 1, 0),
        ("huge", 2, 2),
    ]


def test_weighted_correlation_matches_correlation_of_repeated_rows(spark):
    x = sample_heavy_tailed(200)
    noise = sample_heavy_tailed(200, 1)
    weight = np.arange(200) % 5
    df = numbers(spark, x=x, y=x + noise, flat=[3] * 200, weight=weight)
    matrix_df = statistics.correlation_matrix(
        df, ["x", "y", "flat"], {"all": F.col("weight")}
    )
    actual = {
        (a, b): (n, correlation)
        for _, a, b, n, correlation in collect_sorted_tuples(matrix_df)
    }
    expected = np.corrcoef(x.repeat(weight), (x + noise).repeat(weight))[0, 1]
    assert actual["x", "y"] == actual["y", "x"] == (400, pytest.approx(expected))
    assert actual["x", "flat"] == actual["flat", "flat"] == (400, None)


def test_median_comment_length_ignores_null_text(spark):
    texts_by_video = {
        "even": ["", "😀", "abcd", "abcd", None],
        "mute": [None],
        "odd": ["a", "ab", "abcdef"],
    }
    rows = [
        (video_id, "author", text)
        for video_id, texts in texts_by_video.items()
        for text in texts
    ]
    schema = "video_id string, author_display_name string, text_display string"
    assert collect_sorted_tuples(
        comment_distribution(spark.createDataFrame(rows, schema))
    ) == [
        ("even", 5, 1, 4, 2.25, 2.5, 4),
        ("mute", 1, 1, 0, None, None, None),
        ("odd", 3, 1, 3, 3.0, 2.0, 6),
    ]


def test_approx_quartiles_are_input_values_within_rank_tolerance(spark):
    values = np.unique(sample_heavy_tailed(50_000))
    df = numbers(spark, x=[*np.random.default_rng(0).permutation(values), None])
    (actual,) = collect_dicts(sketches.approx_quartiles(df, ["x"], per=[]))
    assert (actual["n"], actual["minimum"], actual["maximum"]) == (
        len(values),
        values[0],
        values[-1],
    )
    for name, probability in statistics.QUARTILES.items():
        assert values.tolist().index(actual[name]) / len(values) == pytest.approx(
            probability, abs=0.002
        )


def test_cardinality_sketches_deduplicate_values_across_runs(spark, tmp_path):
    rows = [("r1", str(n), None) for n in range(30_000)]
    rows += [("r2", str(n), "") for n in range(20_000, 60_000)]
    raw_df = spark.createDataFrame(rows, "run_id string, many string, few string")
    for run_id in ("r1", "r2"):
        record_key_sketches(
            raw_df.filter(F.col("run_id") == run_id), str(tmp_path), ["many", "few"]
        )
    assert collect_sorted_tuples(estimate_key_cardinality(spark, str(tmp_path))) == [
        ("r1", "few", 0, 0, 0),
        (
            "r1",
            "many",
            30_000,
            pytest.approx(30_000, 0.03),
            pytest.approx(30_000, 0.03),
        ),
        ("r2", "few", 40_000, 1, 1),
        (
            "r2",
            "many",
            40_000,
            pytest.approx(40_000, 0.03),
            pytest.approx(60_000, 0.03),
        ),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"hot": 33_000, "just enough": 500, "just too rare": 399})
    counts.update(f"rare {n}" for n in range(100_000 - counts.total()))
    shuffled = np.random.default_rng(0).permutation(list(counts.elements()))
    words_df = spark.createDataFrame(pa.table({"word": shuffled}))
    assert collect_sorted_tuples(sketches.approx_frequent_words(words_df)) == [
        (word, pytest.approx(counts[word], abs=100), 100_000)
        for word in ("hot", "just enough")
    ]
    assert sketches.approx_frequent_words(words_df.limit(0)).isEmpty()


@pytest.mark.parametrize("degenerate", [False, True], ids=["independent", "collinear"])
def test_like_model_matches_least_squares_fit(spark, tmp_path, degenerate):
    views, likes, comments, seconds = (
        sample_heavy_tailed(100, seed) + 1 for seed in range(4)
    )
    if degenerate:
        comments, seconds = views, np.full(100, 60)
    videos_df = numbers(
        spark,
        video_id=range(102),
        view_count=[*views, 0, 9],
        like_count=[*likes, 9, None],
        comment_count=[*comments, 9, 9],
        total_seconds=[*seconds, 9, 9],
    )
    fit_like_model(videos_df, str(tmp_path))
    _, _, fitted, ratios = np.array(
        collect_sorted_tuples(score_likes(videos_df, str(tmp_path)))
    ).T
    design_matrix = np.c_[np.ones(100), np.log1p(np.c_[views, comments, seconds])]
    assert fitted == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log1p(likes))[0]
    )
    assert ratios == pytest.approx((1 + likes) / np.exp(fitted))
