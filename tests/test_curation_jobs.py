"""Tests for the ingestion, validation and publishing jobs, using synthetic records and failures."""

import json
from dataclasses import asdict

import pytest

from echoreel.datasets import COMMENT, DATASETS, VIDEO
from echoreel.jobs import weekly
from echoreel.jobs.curate import curate_run, curated_store, quarantine_store
from echoreel.jobs.deliveries import curate_landed_files
from echoreel.jobs.ingest import ingest_run, summarize_landed
from echoreel.jobs.reports import QUALITY, ROW_COUNTS
from tests import api
from tests.support import collect_sorted_tuples, write_file


def record(dataset: str, record_id: str, published_at: str = api.TIMESTAMP) -> str:
    return json.dumps({f"{dataset}_id": record_id, "published_at": published_at})


def test_reingesting_a_run_overwrites_only_that_run(spark, tmp_path):
    ingest_run(
        api.stored(spark, *api.make_run_responses("r1"), *api.make_run_responses("r2")),
        str(tmp_path),
    )
    ingest_run(api.stored(spark, api.channel("c", "p")), str(tmp_path), "r1")
    landed = summarize_landed(spark, str(tmp_path), ["r1", "r2"])
    assert collect_sorted_tuples(
        landed, "run_id", "dataset", "row_count", "counter_sum"
    ) == [
        ("r1", "channel", 1, 0),
        ("r1", "comment", 0, 0),
        ("r1", "video", 0, 0),
        ("r2", "channel", 1, 0),
        ("r2", "comment", 2, 3),
        ("r2", "video", 2, 30),
    ]


def test_curation_succeeds_when_catalog_registration_fails(spark, tmp_path, caplog):
    (landed,) = ingest_run(
        api.stored(spark, *api.make_run_responses("r1")), f"{tmp_path}/raw"
    )
    roots = {"output_root": f"{tmp_path}/curated", "report_root": f"{tmp_path}/reports"}
    result = curate_run(spark, **asdict(landed), **roots, database="missing")
    assert collect_sorted_tuples(result, "dataset", "rows_written", "failed_rules") == [
        ("channel", 1, 0),
        ("comment", 2, 0),
        ("video", 2, 0),
    ]
    assert QUALITY.read(spark, roots["report_root"]).count() == 10
    assert "Could not register missing.video" in caplog.text


def test_weekly_refresh_reports_failed_run_and_resumes_from_it(
    spark, tmp_path, monkeypatch
):
    api_responses = api.stored(
        spark, *api.make_run_responses("r1"), *api.make_run_responses("r2")
    )
    failing_runs, ingested_runs = {"r2"}, []

    def flaky_ingest(responses, root, runs):
        if failing_runs.intersection(runs):
            raise OSError("disk full")
        ingested_runs.extend(runs)
        ingest_run(responses, root, runs)

    monkeypatch.setattr(weekly, "ingest_run", flaky_ingest)
    with pytest.raises(weekly.RefreshFailed) as exc_info:
        weekly.weekly_refresh(api_responses, str(tmp_path))
    assert exc_info.value.failures == [
        weekly.StageFailure("ingest", "r2", "OSError: disk full")
    ]
    assert curated_store(spark, f"{tmp_path}/curated", VIDEO).run_ids() == ["r1"]

    failing_runs.clear()
    weekly.weekly_refresh(api_responses, str(tmp_path))
    assert ingested_runs == ["r1", "r2"]
    tables = (
        curated_store(spark, f"{tmp_path}/curated", dataset).read()
        for dataset in DATASETS
    )
    videos = weekly.collected_videos(*tables)
    assert collect_sorted_tuples(
        videos, "run_id", "video_id", "channel_name", "comment_likes"
    ) == [
        (run_id, video_id, "name of c", likes)
        for run_id in ("r1", "r2")
        for video_id, likes in (("v1", 3), ("v2", 0))
    ]


def test_publishes_only_deliveries_that_pass_all_quality_rules(spark, tmp_path):
    files = {
        "channel/run_id=good/1.json": record("channel", "c"),
        "video/run_id=good/2.jsonl": f"{record('video', 'a')}\n{record('video', 'a')}\n{{cut",
        "video/run_id=good/3.TXT": f"[{record('video', 'b')}]",
        "comment/run_id=good/4.ndjson": record("comment", "m"),
        "channel/run_id=bad/5.json": record("channel", "c", "last week"),
        "video/run_id=bad/6.json": record("video", "a"),
    }
    for name, text in files.items():
        write_file(tmp_path / "landing" / name, text)
    roots = (f"{tmp_path}/{name}" for name in ("landing", "curated", "reports"))
    assert collect_sorted_tuples(curate_landed_files(spark, *roots)) == [
        ("bad", "channel", 1, 0, 1, 1, False, 0),
        ("bad", "comment", 0, 0, 0, 3, False, 0),
        ("bad", "video", 1, 0, 1, 0, False, 0),
        ("good", "channel", 1, 0, 1, 0, True, 1),
        ("good", "comment", 1, 0, 1, 0, True, 1),
        ("good", "video", 3, 1, 2, 0, True, 2),
    ]
    quarantined = quarantine_store(spark, f"{tmp_path}/reports", VIDEO).read()
    assert collect_sorted_tuples(quarantined, "run_id", "corrupt_text") == [
        ("good", "{cut")
    ]


def test_curation_reads_json_arrays_and_quarantines_corrupt_input_until_fixed(
    spark, tmp_path
):
    write_file(tmp_path / "channel.json", record("channel", "c"))
    write_file(
        tmp_path / "video.json",
        f"[\n{record('video', 'a')},\n{record('video', 'b')}\n]",
    )
    paths = [f"{tmp_path}/{dataset.name}.json" for dataset in DATASETS]
    report_root = f"{tmp_path}/reports"
    corrupt_line = f"{record('comment', 'x')} junk"
    for corrupt_lines in ([corrupt_line], []):
        write_file(
            tmp_path / "comment.json",
            "\n".join([record("comment", "m"), *corrupt_lines]),
        )
        result = curate_run(spark, *paths, f"{tmp_path}/curated", report_root, "r1")
        counts = collect_sorted_tuples(result, "dataset", "rows_read", "rows_written")
        assert counts == [("channel", 1, 1), ("comment", 1, 1), ("video", 2, 2)]
        quarantined = quarantine_store(spark, report_root, COMMENT).read()
        assert [row.corrupt_text for row in quarantined.collect()] == corrupt_lines
        report_rows = ROW_COUNTS.read(spark, report_root).collect()
        assert sum(row.corrupt_inputs for row in report_rows) == len(corrupt_lines)
