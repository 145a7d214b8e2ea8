"""Tests for record deduplication and data quality rules."""

from itertools import permutations

import pytest
from pyspark.sql import functions as F

from echoreel.datasets import CHANNEL, COMMENT, VIDEO
from echoreel.jobs.current import merge_runs
from echoreel.operators.audit import video_changes_between_runs
from echoreel.operators.curation import AuditedCuration, curate, get_current_records
from echoreel.operators.frames import strings_to_dataframe
from echoreel.operators.quality import (
    DEFAULT_RULES,
    Rule,
    evaluate_rules,
    rules_from_json,
    summarize_rule_results,
)
from tests.support import assert_same_rows, table, collect_sorted_tuples

OLD = "2024-01-01T00:00:00Z"
NEW = "2024-01-02T00:00:00Z"


@pytest.fixture
def raw_videos(spark):
    columns = ("run_id", "video_id", "published_at", "view_count", "title")
    rows = [
        ("r1", "a", OLD, 99, "older"),
        ("r1", "a", NEW, None, "no views"),
        ("r1", "a", NEW, 1, "A"),
        ("r1", "a", NEW, 1, "a"),
        ("r1", "a", NEW, 1, "a"),
        ("r1", "a", "junk", 500, "no time"),
        ("r1", None, NEW, 1, "no id"),
        ("r1", "b", OLD, 7, "first"),
        ("r2", "a", OLD, 50, "later run, older time"),
        ("r3", "b", OLD, 5, None),
    ]
    return table(spark, VIDEO.run_schema, (dict(zip(columns, row)) for row in rows))


def test_keeps_latest_complete_record_per_key_and_run(raw_videos):
    assert collect_sorted_tuples(
        curate(raw_videos, VIDEO), "run_id", "video_id", "title"
    ) == [
        ("r1", "a", "a"),
        ("r1", "b", "first"),
        ("r2", "a", "later run, older time"),
        ("r3", "b", None),
    ]


def test_channel_timestamp_is_optional(spark):
    rows = [{"run_id": "r", "channel_id": "c", "published_at": "junk"}, {"run_id": "r"}]
    curated = curate(table(spark, CHANNEL.run_schema, rows), CHANNEL)
    assert collect_sorted_tuples(curated, "channel_id", "published_at") == [("c", None)]


def test_tiebreaker_compares_text_by_code_point(spark):
    base_row = {"run_id": "r", "comment_id": "m", "published_at": OLD}
    raw_df = table(
        spark,
        COMMENT.run_schema,
        ({**base_row, "text_display": t} for t in ("😀", "～", None)),
    )
    assert collect_sorted_tuples(curate(raw_df, COMMENT), "text_display") == [("😀",)]


def test_audited_curation_reconciles_row_counts(raw_videos):
    audited = AuditedCuration(raw_videos, VIDEO)
    assert_same_rows(audited.rows(), curate(raw_videos, VIDEO))
    assert collect_sorted_tuples(audited.counts())[0] == ("r1", 8, 2, 4, 2)


def test_current_record_is_entire_latest_row_by_timestamp_then_run(raw_videos):
    current = get_current_records(raw_videos, VIDEO)
    assert collect_sorted_tuples(current, "run_id", "view_count", "title") == [
        ("r1", 1, "a"),
        ("r3", 5, None),
    ]


@pytest.mark.parametrize(
    "order", list(permutations(["r1", "r2", "r3"]))[::5], ids="".join
)
def test_merge_is_order_independent_and_idempotent(raw_videos, tmp_path, order):
    curated = curate(raw_videos, VIDEO)
    for run_id in (*order, order[0]):
        merged = merge_runs(
            curated.filter(F.col("run_id") == run_id), str(tmp_path), VIDEO
        )
    assert_same_rows(merged, get_current_records(raw_videos, VIDEO))


def test_merge_upserts_corrected_run_and_writes_no_rows_on_replay(raw_videos, tmp_path):
    run_df = curate(raw_videos, VIDEO).filter(F.col("run_id") == "r1")
    for likes in (1, 9, 4, 4):
        corrected = run_df.withColumn("like_count", F.lit(likes).cast("long"))
        merged = merge_runs(corrected, str(tmp_path), VIDEO)
        assert set(collect_sorted_tuples(merged, "like_count")) == {(likes,)}
    assert run_df.sparkSession.read.parquet(str(max(tmp_path.iterdir()))).isEmpty()


def test_reappearing_video_is_reported_as_added(raw_videos):
    changes = video_changes_between_runs(
        curate(raw_videos, VIDEO), ["r1", "r2", "r3", "r4"]
    )
    assert collect_sorted_tuples(
        changes, "run_id", "video_id", "change", "views_gained"
    ) == [
        ("r2", "a", "changed", 49),
        ("r2", "b", "removed", None),
        ("r3", "a", "removed", None),
        ("r3", "b", "added", None),
        ("r4", "b", "removed", None),
    ]


def test_rules_pass_at_threshold_and_fail_on_empty_run(spark):
    rows = [("edge", str(n), None if n == 0 else OLD) for n in range(10)]
    rows += [
        ("dirty", "a", OLD),
        ("dirty", "a", None),
        ("dirty", None, OLD),
        ("dirty", "A", OLD),
    ]
    channels = spark.createDataFrame(
        rows, "run_id string, channel_id string, published_at string"
    )
    expected_runs = strings_to_dataframe(spark, "run_id", ["edge", "dirty", "empty"])
    results = evaluate_rules(channels, "channel", expected=expected_runs)
    assert collect_sorted_tuples(
        results.filter(F.col("run_id") == "dirty"), "rule", "metric"
    ) == [
        ("completeness", 0.75),
        ("is_complete", 0.75),
        ("is_unique", 2 / 3),
    ]
    assert collect_sorted_tuples(
        summarize_rule_results(results), "run_id", "failed_rules", "run_passed"
    ) == [
        ("dirty", 3, False),
        ("edge", 0, True),
        ("empty", 3, False),
    ]


def test_configured_rules_override_defaults_per_dataset():
    rules = rules_from_json('{"video": [{"kind": "is_unique", "column": "title"}]}')
    assert rules == {**DEFAULT_RULES, "video": [Rule("is_unique", "title")]}
    with pytest.raises(ValueError, match="Unknown kind"):
        Rule("is_pretty", "title")
    with pytest.raises(ValueError, match="between 0 and 1"):
        Rule("completeness", "title", 90)
