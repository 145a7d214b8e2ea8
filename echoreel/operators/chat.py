"""Build transcripts, per-request history and chat model messages from chat logs.

A log has ``chat_id``, ``turn_no``, ``speaker``, ``message``, ``guide_file``, an optional upload and
``sent_at``, and may contain duplicate turns. Turns are first grouped into blocks of bounded size,
so that sorting a long chat and building its histories is distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoreel.functions.images import data_url
from echoreel.functions.text import or_empty
from echoreel.models import ImageModel
from echoreel.operators.model_calls import generate_responses, repartition_for_calls

TURN_KEYS = ("chat_id", "turn_no")
TURNS_PER_BLOCK = 64

_BLOCK_KEYS = ["chat_id", "block"]


def requests(turns: DataFrame) -> DataFrame:
    """Return deduplicated human turns with ``message``, ``guide_file`` and any ``image_url``."""
    image_url = data_url(F.col("image_name"), F.col("image_bytes")).alias("image_url")
    human_turns = turns.filter(F.col("speaker") == "human").dropDuplicates(
        list(TURN_KEYS)
    )
    return human_turns.select(
        *TURN_KEYS, or_empty("message").alias("message"), "guide_file", image_url
    )


def conversation_history(requests_df: DataFrame, turns: DataFrame) -> DataFrame:
    """Add each request's full ``history`` of (speaker, message) and its ``history_turns`` count.

    Each block is aggregated with copies of all earlier blocks in its chat. The per-chat window
    handles only block indices, not messages. The result is repartitioned for model calls.
    """
    history_blocks = F.collect_list("block").over(
        Window.partitionBy("chat_id").orderBy("block")
    )
    fanout = turns.select("chat_id", _block_index().alias("block")).distinct()
    fanout = fanout.select(
        "chat_id", F.col("block").alias("target"), history_blocks.alias("blocks")
    )
    fanout = fanout.select("chat_id", "target", F.explode("blocks").alias("block"))
    # Force a sort-merge join: a broadcast would build all of a chat's histories in its window task.
    replicated = fanout.join(_group_turns_by_block(turns).hint("merge"), _BLOCK_KEYS)
    target_keys = ["chat_id", "target"]
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "said")))
    histories = (
        repartition_for_calls(replicated, *target_keys)
        .groupBy(*target_keys)
        .agg(
            F.flatten(sorted_blocks["said"]).alias("said"),
            F.max_by("numbers", "block").alias("numbers"),
        )
    )
    # Never broadcast the histories: Spark estimates their size from the much smaller input log.
    joined = requests_df.withColumn("target", _block_index()).join(
        histories.hint("merge"), target_keys
    )
    position = F.array_position("numbers", F.col("turn_no")).cast("int")
    history_length = F.size("said") - F.size("numbers") + position - 1
    history = F.slice("said", 1, history_length).alias("history")
    return joined.select(
        *requests_df.columns, history_length.alias("history_turns"), history
    )


def chat_messages(context: Column, text: Column) -> Column:
    """Build a message array from the system context, the ``history`` column and the request.

    Only the last message includes an image; images from earlier turns are not resent.
    """

    def build_message(
        speaker: Column, content: Column, image_url: Column | None = None
    ) -> Column:
        image_url = F.lit(image_url).cast("string").alias("image_url")
        return F.struct(speaker.alias("speaker"), content.alias("message"), image_url)

    return F.concat(
        F.array(build_message(F.lit("system"), or_empty(context))),
        F.transform(
            "history", lambda turn: build_message(turn["speaker"], turn["message"])
        ),
        F.array(build_message(F.lit("human"), text, F.col("image_url"))),
    )


def build_chat_messages(turns: DataFrame, context: Column) -> DataFrame:
    """Explode each request's ``chat_messages`` into rows with a 1-based ``message_no``."""
    messages = F.posexplode(chat_messages(context, F.col("message"))).alias(
        "position", "sent"
    )
    exploded = conversation_history(requests(turns), turns).select(*TURN_KEYS, messages)
    return exploded.select(
        *TURN_KEYS, (F.col("position") + 1).alias("message_no"), "sent.*"
    )


def transcript_newest_first(turns: DataFrame) -> DataFrame:
    """Format each chat as ``speaker: message`` lines, latest turn first."""
    lines = F.transform(
        "said", lambda turn: F.concat_ws(": ", turn["speaker"], turn["message"])
    )
    block_text = F.struct("block", F.array_join(F.reverse(lines), "\n").alias("text"))
    sorted_blocks = F.sort_array(F.collect_list(block_text), asc=False)
    return (
        _group_turns_by_block(turns)
        .groupBy("chat_id")
        .agg(
            F.sum(F.size("said")).cast("int").alias("turns"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.array_join(sorted_blocks["text"], "\n").alias("transcript"),
        )
    )


def expand_query_with_image(
    requests_df: DataFrame, model: ImageModel, concurrency: int = 1
) -> DataFrame:
    """Add ``query_text`` by concatenating each request's message and image ``description``.

    The model is only called for requests with an image. If the call fails, ``query_text`` falls
    back to the message and ``image_error`` records the error.
    """
    responses = generate_responses(
        repartition_for_calls(requests_df, *TURN_KEYS), "image_url", model, concurrency
    )
    return responses.select(
        *requests_df.columns,
        F.col("image_url").isNotNull().alias("has_image"),
        or_empty("reply").alias("description"),
        F.concat("message", or_empty("reply")).alias("query_text"),
        F.col("error").alias("image_error"),
    )


def _block_index() -> Column:
    return F.floor(F.col("turn_no") / TURNS_PER_BLOCK)


def _group_turns_by_block(turns: DataFrame) -> DataFrame:
    """Collect deduplicated, sorted turn ``numbers`` and messages (``said``) per chat and block."""
    message = F.struct("speaker", or_empty("message").alias("message")).alias("said")
    sorted_turns = F.sort_array(F.collect_set(F.struct("turn_no", message)))
    return turns.groupBy("chat_id", _block_index().alias("block")).agg(
        sorted_turns["turn_no"].alias("numbers"),
        sorted_turns["said"].alias("said"),
        F.max("sent_at").alias("last_sent_at"),
    )
