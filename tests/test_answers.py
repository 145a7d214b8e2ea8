"""Tests for prompt rendering, model calls and FAQ parsing. All test data is synthetic."""

import pytest
from pyspark.sql import functions as F

from echoreel.functions.faqs import parse_faqs
from echoreel.jobs import answers
from echoreel.operators.prompts import APPS, CONTEXT_LIMIT, AppConfig, render_prompts
from tests.support import (
    evaluate_expression,
    spy_on_model,
    collect_dicts,
    table,
    collect_sorted_tuples,
)

QUESTION_SCHEMA = (
    "question_id long, app string, question string, top_k int, embedding array<float>"
)
LONG_TEXT = "😀" * CONTEXT_LIMIT


@pytest.fixture
def corpus(spark):
    rows = [(1, "v", " best ", [1.0, 0.0]), (2, "v", LONG_TEXT, [1.0, 1.0])]
    schema = (
        "vector_id long, video_id string, comment_text string, embedding array<float>"
    )
    return spark.createDataFrame(rows, schema)


def questions(spark, *app_questions: tuple[str, str], top_k: int | None = None):
    common_fields = {"top_k": top_k, "embedding": [1.0, 0.0]}
    rows = (
        {"question_id": n, "app": a, "question": q, **common_fields}
        for n, (a, q) in enumerate(app_questions)
    )
    return table(spark, QUESTION_SCHEMA, rows)


def test_prompts_include_context_and_question_verbatim(spark, corpus):
    special_chars = "{context} $1 %s \\"
    questions_df = questions(
        spark, *((app, special_chars) for app in [*APPS, "unknown"])
    )
    requests = {
        row["app"]: row
        for row in collect_dicts(render_prompts(questions_df, corpus, dimensions=2))
    }
    assert requests.keys() == APPS.keys()
    for app, row in requests.items():
        truncated = f" best \n{LONG_TEXT}"[:CONTEXT_LIMIT]
        bulleted = f"- best\n- {LONG_TEXT}"
        expected = (bulleted, False) if app == "summary" else (truncated, True)
        assert (row["context"], row["truncated"]) == expected
        assert row["context"] in row["prompt"]
        assert (special_chars in row["prompt"]) == (app != "faq")


def test_supports_custom_templates(spark, corpus):
    apps = {"own": AppConfig(default_k=1, template="{{{question}}}:{context}")}
    requests = render_prompts(
        questions(spark, ("own", "why")), corpus, apps, dimensions=2
    )
    assert collect_sorted_tuples(requests, "prompt") == [("{why}: best ",)]


def test_model_errors_are_isolated_per_row_and_replies_are_materialized(
    spark, corpus, tmp_path
):
    def failing_model(prompt):
        if "unlucky" in prompt:
            raise TimeoutError("no reply")
        return None if "speechless" in prompt else "fine \ud83d"

    model, get_calls = spy_on_model(failing_model, tmp_path)
    app_questions = [
        ("answer", "good"),
        ("ideas", "unlucky"),
        ("answer", "speechless"),
        ("answer", " "),
    ]
    assistant = answers.Assistant(model, concurrency=3, dimensions=2)
    replies = answers.answer_questions(
        questions(spark, *app_questions), corpus, assistant, str(tmp_path)
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            replies, "question_id", "evidence_ids", "reply", "error"
        ) == [
            (0, [1, 2], "fine ?", None),
            (1, [1, 2], None, "TimeoutError: no reply"),
            (
                2,
                [1, 2],
                None,
                "TypeError: The model returned NoneType instead of text.",
            ),
        ]
    assert len(get_calls()) == 3


def test_unparseable_faq_reply_is_preserved(spark, corpus, tmp_path):
    assistant = answers.Assistant(lambda prompt: "Sorry.", dimensions=2)
    questions_df = questions(spark, ("faq", "theme"))
    faqs = answers.generate_faqs(questions_df, corpus, assistant, str(tmp_path))
    assert collect_sorted_tuples(faqs, "faq_limit", "reply", "parsed", "faqs") == [
        (6, "Sorry.", False, [])
    ]


def test_summaries_read_named_table_and_strip_whitespace(spark, corpus, tmp_path):
    corpus.createOrReplaceTempView("archive")
    assistant = answers.Assistant(lambda prompt: "\n gist ")
    questions_df = questions(spark, ("summary", "?"))
    summaries = answers.summarize_similar_comments(
        questions_df, "archive", assistant, str(tmp_path)
    )
    assert collect_sorted_tuples(summaries, "snippets", "reply") == [
        (["best", "😀" * 80], "gist")
    ]


def test_parse_faqs_requires_valid_array_but_tolerates_malformed_entries(spark):
    def make_faq(question="", answer="", evidence=()):
        return {"question": question, "answer": answer, "evidence": list(evidence)}

    cases = {
        '[{"question": " q ", "answer": 1}]': [make_faq(question=" q ")],
        '[{"evidence": ["e", 2, null, "e"]}]': [make_faq(evidence=["e", "e"])],
        '["text", {"evidence": "e"}, {"question": "beyond the limit"}]': [
            make_faq(),
            make_faq(),
        ],
        'Here:\n```json\n[{"answer": "a"}]\n```\n```json\n[]\n```': [
            make_faq(answer="a")
        ],
        "[]": [],
        '"```json [] ```"': None,
        '{"question": "alone"}': None,
        '[{"question": "cut': None,
        "[] and more": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(
        spark, parse_faqs(F.col("value"), F.lit(2)), cases
    ) == list(cases.values())
