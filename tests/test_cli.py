"""End-to-end CLI tests that chain commands as a scheduler would. Inline inputs are synthetic."""

import shlex

import pytest

from echoreel.cli import COMMANDS, main
from echoreel.datasets import COMMENT, DATASETS
from echoreel.jobs.curate import curated_store
from echoreel.jobs.reports import QUALITY
from echoreel.sources.catalog import create_scratch_database
from echoreel.sources.versioned import load_snapshot
from tests import api
from tests.support import get_sample_dir, collect_sorted_tuples, write_file

STUB_MODELS_MODULE = "echoreel.models.stand_ins"


def run(command_line: str) -> None:
    main(shlex.split(command_line))


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_help_shows_command_docstring(command, capsys):
    with pytest.raises(SystemExit):
        run(f"{command.__name__.replace('_', '-')} --help")
    assert command.__doc__[:30] in capsys.readouterr().out


def test_pipeline_from_api_responses_to_answers(spark, tmp_path, capsys):
    sample_dir = get_sample_dir("sf0.001")
    root = tmp_path
    database = create_scratch_database(spark, "test")
    current_arg = f"--current-root {root}/current"
    corpus_arg = f"--corpus-path {root}/corpus"
    question_rows = list(enumerate(["answer", "faq", "suggest", "summary"]))
    questions_df = spark.createDataFrame(question_rows, "question_id long, app string")
    questions_df.selectExpr("*", "'おすすめは？' AS question").write.parquet(
        f"{root}/questions"
    )

    run(
        f"weekly --responses {sample_dir}/api_responses.parquet --root {root} --database {database}"
    )
    run(f"merge --curated-root {root}/curated {current_arg}")
    run(
        f"report-engagement --curated-root {root}/curated --analysis-path {root}/analysis"
    )
    run(
        f"report-words {current_arg} --lexicon {sample_dir}/lexicon.parquet --weights-path {root}/words"
    )
    run(f"build-corpus {current_arg} {corpus_arg}")
    run(f"refresh-corpus {current_arg} {corpus_arg}")
    model_args = f"--model {STUB_MODELS_MODULE}:quote_lines_as_faqs --concurrency 2"
    run(
        f"answer --questions {root}/questions {corpus_arg} --output-root {root}/replies {model_args}"
    )
    run(f"search {corpus_arg} --text おすすめは？ --hits 2 --output {root}/hits")
    run(
        f"load-mart --curated-root {root}/curated --mart-root {root}/mart --database {database}"
    )
    warehouse_args = f"--array-table {database}.arrays --encoder echoreel.models.encoders:HashingEncoder"
    run(f"load-warehouse {current_arg} --wide-table {database}.wide {warehouse_args}")
    run(
        f"summarize --questions {root}/questions {warehouse_args} --output-path {root}/gist {model_args}"
    )

    stdout = capsys.readouterr().out
    assert all(
        word in stdout for word in ("top_title", "word_rank", "keep", "similarity")
    )
    assert spark.read.parquet(f"{root}/hits").count() == 2
    assert not spark.table(f"{database}.video_versions").isEmpty()
    assert collect_sorted_tuples(
        load_snapshot(spark, f"{root}/gist"), "question_id", "error"
    ) == [(3, None)]
    assert not spark.table(f"{database}.comment").isEmpty()
    for question_id, output_name in enumerate(
        ["answers", "faqs", "suggestions", "summaries"]
    ):
        replies = load_snapshot(spark, f"{root}/replies/{output_name}")
        assert collect_sorted_tuples(replies, "question_id", "error") == [
            (question_id, None)
        ]


def test_stricter_quality_rules_block_ingested_run(spark, tmp_path):
    root = tmp_path
    rules_arg = f"--rules {tmp_path}/rules.json"
    api.stored(
        spark, *api.make_run_responses("r1"), *api.make_run_responses("r2")
    ).write.parquet(f"{root}/api")
    write_file(
        root / "rules.json", '{"video": [{"kind": "is_complete", "column": "title"}]}'
    )
    input_args = " ".join(
        f"--{d.name}-path {root}/raw/{d.name}/run_id=r1" for d in DATASETS
    )
    output_args = f"--curated-root {root}/curated --report-root {root}/reports"

    run(f"ingest --responses {root}/api --raw-root {root}/raw")
    run(
        f"curate {input_args} {output_args} --run-id r1 {rules_arg} --block-failing-runs"
    )
    run(f"curate-deliveries --landing-root {root}/raw {output_args} --run-id r2")

    assert curated_store(spark, f"{root}/curated", COMMENT).run_ids() == ["r2"]
    failed = QUALITY.read(spark, f"{root}/reports").filter("NOT passed")
    assert collect_sorted_tuples(failed, "run_id", "column_name") == [("r1", "title")]


def test_pipeline_from_csv_guides_to_chat_replies(spark, tmp_path):
    write_file(tmp_path / "csv" / "town.csv", "item,bin\nbottle,glass\n")
    turns_path = get_sample_dir("sf0.001") / "chat_turns.parquet"
    index_arg = f"--index-path {tmp_path}/index"
    model_args = f"--model {STUB_MODELS_MODULE}:quote_context --describer {STUB_MODELS_MODULE}:fingerprint_image"
    run(f"index-guides --csv-path {tmp_path}/csv {index_arg}")
    run(
        f"answer-chats --turns {turns_path} {index_arg} --replies-path {tmp_path}/replies {model_args}"
    )
    assert set(
        collect_sorted_tuples(load_snapshot(spark, f"{tmp_path}/replies"), "error")
    ) == {(None,)}


def test_query_writes_result_and_rejects_unknown_name(spark, tmp_path):
    data_arg = f"--data-dir {get_sample_dir('sf0.001')}"
    run(f"query --name top_titles {data_arg} --output {tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 10
    with pytest.raises(SystemExit, match="top_titles"):
        run(f"query --name misspelt {data_arg}")
