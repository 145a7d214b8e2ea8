"""Tests for chat histories and the guide chatbot. Inline turns and images are synthetic."""

import json
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from echoreel.jobs.guides import answer_chat_turns, build_document_index
from echoreel.models.encoders import HashingEncoder
from echoreel.operators import chat
from echoreel.plans import generation, text
from echoreel.plans.inputs import load_guide_documents
from tests.support import (
    largest_partition_fraction,
    get_physical_plan,
    spy_on_model,
    collect_dicts,
    table,
    collect_sorted_tuples,
    write_file,
)

TURN_SCHEMA = (
    "chat_id long, turn_no int, speaker string, message string, guide_file string, "
    "image_name string, image_bytes binary, sent_at timestamp"
)


def turn(
    turn_no: int, speaker: str, message: str | None, chat_id: int = 1, **columns
) -> dict:
    return dict(
        chat_id=chat_id, turn_no=turn_no, speaker=speaker, message=message, **columns
    )


def test_history_is_complete_and_ordered_across_blocks(spark):
    turn_numbers = [-3, *range(0, 200), 1_000, 1_001]
    rows = [
        turn(n, "ai" if n % 3 else "human", None if n == 3 else f"#{n}")
        for n in turn_numbers
    ]
    turns = table(spark, TURN_SCHEMA, [*reversed(rows), *rows[:70]])
    messages = [
        {"speaker": row["speaker"], "message": row["message"] or ""} for row in rows
    ]

    histories = chat.conversation_history(chat.requests(turns), turns)
    assert collect_sorted_tuples(histories, "turn_no", "history_turns", "history") == [
        (turn_no, i, messages[:i])
        for i, turn_no in enumerate(turn_numbers)
        if turn_no % 3 == 0
    ]
    transcript = "\n".join(
        "{speaker}: {message}".format(**row) for row in reversed(messages)
    )
    assert collect_sorted_tuples(chat.transcript_newest_first(turns)) == [
        (1, len(rows), None, transcript)
    ]


def test_large_chat_does_not_skew_history_or_model_call_partitions(spark):
    turns = table(
        spark, TURN_SCHEMA, [turn(n, "human", "?") for n in range(64 * 48)]
    ).coalesce(1)
    histories = chat.conversation_history(chat.requests(turns), turns)
    assert histories.agg(F.sum(F.size("history"))).first()[0] == sum(range(64 * 48))
    assert largest_partition_fraction(histories) < 0.3
    assert not any(
        "said" in line
        for line in get_physical_plan(histories).splitlines()
        if "Window" in line
    )
    assert (
        largest_partition_fraction(
            chat.expand_query_with_image(chat.requests(turns), str)
        )
        < 0.3
    )


def test_model_receives_context_history_and_request_in_order(spark, tmp_path):
    write_file(
        tmp_path / "csv" / "town.csv", "item,bin\numbrella,metal\nbottle,glass\n"
    )
    build_document_index(spark, f"{tmp_path}/csv", f"{tmp_path}/index")
    rows = [
        turn(
            1,
            "human",
            "this?",
            guide_file="town.csv",
            image_name="a.PNG",
            image_bytes=b"123",
        ),
        turn(2, "ai", "metal"),
        turn(
            3,
            "human",
            None,
            guide_file="unknown.csv",
            image_name="a.gif",
            image_bytes=b"123",
        ),
        turn(1, "human", "fail", chat_id=2, image_name="empty.png", image_bytes=b""),
    ]

    def echo_model(messages):
        if messages[-1]["message"] == "fail":
            raise ConnectionError("down")
        return json.dumps([list(message.values()) for message in messages])

    describer, get_calls = spy_on_model(lambda url: "umbrella", tmp_path)
    paths = f"{tmp_path}/index", f"{tmp_path}/replies"
    duplicated_turns = table(spark, TURN_SCHEMA, rows * 2)
    replies = answer_chat_turns(
        duplicated_turns, *paths, describer=describer, model=echo_model
    )
    first, second, failed = collect_sorted_tuples(
        replies, "chat_id", "turn_no", "reply", "error"
    )

    image_url = "data:image/png;base64,MTIz"
    assert json.loads(first[2]) == [
        ["system", "item: umbrella\nbin: metal\n\nitem: bottle\nbin: glass", None],
        ["human", "this?umbrella", image_url],
    ]
    assert json.loads(second[2]) == [
        ["system", "", None],
        ["human", "this?", None],
        ["ai", "metal", None],
        ["human", "", None],
    ]
    assert failed == (2, 1, None, "ConnectionError: down")
    assert get_calls() == [image_url]


def test_sample_turns_are_answered_from_nearest_guide_chunks(spark, data_dir):
    guide_by_row_id = dict(
        collect_sorted_tuples(
            load_guide_documents(spark, data_dir), "row_id", "guide_file"
        )
    )
    chunks = defaultdict(list)
    hit_distances = defaultdict(list)
    for row_id, _, chunk in collect_sorted_tuples(
        text.chunk_at_boundaries(spark, data_dir)
    ):
        chunks[guide_by_row_id[row_id]].append(
            (chunk, HashingEncoder()([chunk])[0].astype(float))
        )
    for chat_id, turn_no, *_, distance in collect_sorted_tuples(
        generation.retrieve_chunks(spark, data_dir)
    ):
        hit_distances[chat_id, turn_no].append(distance)
    requests = chat.requests(spark.read.parquet(f"{data_dir}/chat_turns.parquet"))
    guide_by_turn = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(requests, *chat.TURN_KEYS, "guide_file")
    }

    replies = collect_dicts(generation.answer_chat_turns(spark, data_dir))
    assert len(replies) == len(guide_by_turn)
    for row in replies:
        key, query_vector = (row["chat_id"], row["turn_no"]), HashingEncoder()(
            [row["query_text"]]
        )[0]
        scored = [
            (np.sum((chunk_vector - query_vector) ** 2), chunk)
            for chunk, chunk_vector in chunks[guide_by_turn[key]]
        ]
        nearest = sorted(scored, key=lambda pair: pair[0])[:3]
        assert row["query_vector"] == query_vector.tolist()
        assert row["context"] == "\n\n".join(chunk for _, chunk in nearest)
        assert row["chunk_count"] == len(nearest)
        assert hit_distances[key] == pytest.approx(
            [distance for distance, _ in nearest]
        )
