"""Tests for streaming jobs across restarts and replayed batches. All records are synthetic."""

import json
import os
from urllib.parse import unquote

from echoreel.datasets import COMMENT, VIDEO
from echoreel.session import session_settings
from echoreel.sources.versioned import KeyedTable
from echoreel.streaming import records
from echoreel.streaming.arrivals import read_curated_records, curate_on_arrival
from echoreel.streaming.queries import read_batches, read_file_stream
from echoreel.streaming.questions import QUESTION_SCHEMA, stream_question_search
from tests.support import table, collect_sorted_tuples, utc, write_file

MORNING = "2024-01-01T01:00:00Z"
EVENING = "2024-01-01T23:00:00Z"
YEARS_AGO = "2019-06-01T00:00:00Z"


def simulate_crash_before_commit(checkpoint_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after writing the last batch."""
    commits_dir = checkpoint_dir / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def stream_with_replay(
    spark, tmp_path, schema, columns, start_query, first_batch: list, second_batch: list
) -> str:
    """Stream two batches, simulating a crash between them so that the first is replayed."""
    input_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("inbox", "output", "checkpoint")
    )
    for rows in (first_batch, second_batch):
        batch_df = table(spark, schema, (dict(zip(columns, row)) for row in rows))
        batch_df.write.mode("append").parquet(str(input_dir))
        stream_df = read_file_stream(spark, str(input_dir), schema)
        start_query(stream_df, str(output_dir), str(checkpoint_dir)).awaitTermination()
        simulate_crash_before_commit(checkpoint_dir)
    return str(output_dir)


def stream_comments_with_replay(spark, tmp_path, start_query) -> str:
    columns = ("run_id", "comment_id", "video_id", "published_at")
    first_batch = [
        ("r2", "a", "v", EVENING),
        ("r2", "b", "v", EVENING),
        ("r3", "c", None, EVENING),
    ]
    second_batch = [
        ("r2", "a", "v", MORNING),
        ("r1", "b", "v", YEARS_AGO),
        ("r1", None, "v", "junk"),
    ]
    return stream_with_replay(
        spark,
        tmp_path,
        COMMENT.run_schema,
        columns,
        start_query,
        first_batch,
        second_batch,
    )


def test_late_record_updates_first_run_id_without_replacing_latest_record(
    spark, tmp_path
):
    columns = ("run_id", "video_id", "published_at", "title")
    first_batch = [("r2", "a", MORNING, "stays"), ("r2", "b", MORNING, "replaced")]
    second_batch = [
        ("r1", "a", MORNING, "late"),
        ("r1", "b", EVENING, None),
        ("r0", "b", "junk", "bad"),
    ]
    start_query = records.stream_current_videos
    path = stream_with_replay(
        spark,
        tmp_path,
        VIDEO.run_schema,
        columns,
        start_query,
        first_batch,
        second_batch,
    )
    videos_df = KeyedTable(spark, path, records.CURRENT_VIDEO_KEYS).read()
    assert collect_sorted_tuples(
        videos_df, "video_id", "title", "run_id", "first_run_id"
    ) == [
        ("a", "stays", "r2", "r1"),
        ("b", None, "r1", "r1"),
    ]


def test_daily_comment_counts_deduplicate_per_day_and_include_late_data(
    spark, tmp_path
):
    path = stream_comments_with_replay(spark, tmp_path, records.stream_daily_comments)
    daily_df = KeyedTable(spark, path, records.DAILY_COMMENT_KEYS).read()
    assert collect_sorted_tuples(daily_df, "comments", "first_at", "last_at") == [
        (1, utc(2019, 6, 1), utc(2019, 6, 1)),
        (2, utc(2024, 1, 1, 1), utc(2024, 1, 1, 23)),
    ]


def test_duplicate_id_across_batches_triggers_quality_alarm(spark, tmp_path):
    path = stream_comments_with_replay(spark, tmp_path, records.stream_quality_alarms)
    assert collect_sorted_tuples(
        KeyedTable(spark, path, records.QUALITY_ALARM_KEYS).read()
    ) == [
        ("r1", 2, 1, 0, 1, 2, True),
        ("r2", 3, 0, 1, 0, 1, True),
        ("r3", 1, 0, 0, 0, 0, False),
    ]


def test_each_question_is_processed_exactly_once(spark, tmp_path):
    schema = (
        "vector_id long, video_id string, comment_text string, embedding array<float>"
    )
    vector = [1.0] * 384
    corpus_df = spark.createDataFrame(
        [(7, "v", "a", vector), (8, "v", "b", vector)], schema
    )

    def start_query(stream_df, output_dir, checkpoint_dir):
        return stream_question_search(stream_df, corpus_df, output_dir, checkpoint_dir)

    columns = ("question_id", "question", "top_k", "embedding")
    first_batch = [(1, "same", 1, vector), (2, " ", 1, vector)]
    second_batch = [(3, "same", None, vector)]
    path = stream_with_replay(
        spark,
        tmp_path,
        QUESTION_SCHEMA,
        columns,
        start_query,
        first_batch,
        second_batch,
    )
    hits = collect_sorted_tuples(
        read_batches(spark, path), "question_id", "hit_rank", "vector_id"
    )
    assert hits == [(1, 1, 7), (3, 1, 7), (3, 2, 8)]


def test_each_file_is_curated_independently_and_exactly_once(spark, tmp_path):
    landing_dir, output_dir, checkpoint_dir = (
        tmp_path / name for name in ("landing", "output", "checkpoint")
    )
    video_json = json.dumps({"video_id": "v", "published_at": MORNING})

    def process_available_files():
        paths = str(landing_dir), str(output_dir), str(checkpoint_dir)
        with session_settings(
            spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}
        ):
            curate_on_arrival(spark, *paths, whole_file_bytes=1_000).awaitTermination()

    write_file(landing_dir / "video/run_id=r2/large.json", f"{video_json}\n" * 100)
    write_file(landing_dir / "video/run_id=r2/broken.json", "[{")
    write_file(landing_dir / "video/run_id=r2/nothing 100% [é].json", "")
    process_available_files()
    simulate_crash_before_commit(checkpoint_dir)
    write_file(landing_dir / "video/run_id=r1/late+ é.JSON", f"[{video_json}]")
    os.utime(landing_dir / "video/run_id=r1/late+ é.JSON", (1e9, 1e9))
    process_available_files()
    write_file(landing_dir / "video/run_id=r1/alone", "")
    process_available_files()
    process_available_files()

    curated_df = read_curated_records(spark, str(output_dir))
    assert collect_sorted_tuples(curated_df, "run_id", "record_id") == [
        ("r1", "v"),
        ("r2", "v"),
    ]
    results = collect_sorted_tuples(
        read_batches(spark, f"{output_dir}/quality/video"), "source_file", "passed"
    )
    expected = {"broken.json": False, "large.json": True, "late+ é.JSON": True}
    expected |= {"nothing 100% [é].json": False, "alone": False}
    actual = [(os.path.basename(unquote(uri)), passed) for uri, passed in results]
    assert sorted(actual) == sorted([*expected.items()] * 4)
