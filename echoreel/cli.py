"""Command-line interface for running the main jobs from a scheduler or spark-submit.

Each command is a function below, and its options are that function's parameters. Tables are passed
as paths to Parquet files or directories, and models as ``package.module:name``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoreel.datasets import COMMENT, DATASETS, VIDEO
from echoreel.functions.vectors import WAREHOUSE_DIMENSIONS
from echoreel.jobs import answers, corpus, guides
from echoreel.jobs.curate import curate_run, curated_store
from echoreel.jobs.current import current_table, merge_runs
from echoreel.jobs.deliveries import curate_landed_files
from echoreel.jobs.engagement import engagement_report
from echoreel.jobs.ingest import ingest_run, summarize_landed
from echoreel.jobs.mart import load_video_mart
from echoreel.jobs.warehouse import build_warehouse_embeddings
from echoreel.jobs.weekly import weekly_refresh
from echoreel.jobs.words import comment_word_report
from echoreel.models import ChatModel, Encoder, ImageModel, TextModel, named_model
from echoreel.models.encoders import HashingEncoder
from echoreel.operators.quality import DEFAULT_RULES, RuleSets, rules_from_json
from echoreel.operators.search import DEFAULT_K
from echoreel.plans import named_queries
from echoreel.session import build_session
from echoreel.streaming.arrivals import curate_on_arrival

_PARSERS = {
    "int": int,
    "RuleSets": lambda path: rules_from_json(Path(path).read_text(encoding="utf-8")),
    **dict.fromkeys(["Encoder", "TextModel", "ChatModel", "ImageModel"], named_model),
}


def weekly(
    spark: SparkSession,
    responses: str,
    root: str,
    database: str | None = None,
    rules: RuleSets = DEFAULT_RULES,
) -> None:
    """Ingest and curate all unfinished runs from the stored API responses."""
    weekly_refresh(spark.read.parquet(responses), root, database, rules=rules)


def ingest(
    spark: SparkSession, responses: str, raw_root: str, run_id: str | None = None
) -> DataFrame:
    """Ingest stored API responses as raw JSON Lines, for one run or all runs."""
    landed_runs = ingest_run(spark.read.parquet(responses), raw_root, run_id)
    return summarize_landed(spark, raw_root, [run.run_id for run in landed_runs])


def curate(
    spark: SparkSession,
    channel_path: str,
    video_path: str,
    comment_path: str,
    curated_root: str,
    report_root: str,
    run_id: str,
    database: str | None = None,
    rules: RuleSets = DEFAULT_RULES,
    block_failing_runs: bool = False,
) -> DataFrame:
    """Curate and validate one run's raw JSON Lines, then write and register the tables."""
    paths = (channel_path, video_path, comment_path, curated_root, report_root)
    return curate_run(spark, *paths, run_id, database, rules, block_failing_runs)


def curate_deliveries(
    spark: SparkSession,
    landing_root: str,
    curated_root: str,
    report_root: str,
    database: str | None = None,
    rules: RuleSets = DEFAULT_RULES,
    run_id: str | None = None,
) -> DataFrame:
    """Curate delivered JSON files for one or all runs, and publish runs that pass validation."""
    roots = (landing_root, curated_root, report_root)
    return curate_landed_files(spark, *roots, database, rules, run_id)


def watch_deliveries(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    checkpoint: str,
    rules: RuleSets = DEFAULT_RULES,
    interval: str | None = None,
) -> None:
    """Curate newly delivered files, either once or on a trigger interval until stopped."""
    stream = curate_on_arrival(
        spark, landing_root, output_root, checkpoint, rules, interval
    )
    stream.awaitTermination()


def merge(
    spark: SparkSession, curated_root: str, current_root: str, run_id: str | None = None
) -> None:
    """Merge one or all curated runs into the current video and comment tables."""
    for dataset in (VIDEO, COMMENT):
        store = curated_store(spark, curated_root, dataset)
        curated_df = store.read(
            dataset.curated_schema, None if run_id is None else [run_id]
        )
        merge_runs(curated_df, f"{current_root}/{dataset.name}", dataset)


def load_mart(
    spark: SparkSession,
    curated_root: str,
    mart_root: str,
    database: str,
    run_id: str | None = None,
) -> None:
    """Load one or all curated runs into the data mart that keeps each video's version history."""
    stores = {
        dataset: curated_store(spark, curated_root, dataset) for dataset in DATASETS
    }
    run_ids = sorted({run for store in stores.values() for run in store.run_ids()})
    tables = {
        dataset.name: store.read(dataset.curated_schema)
        for dataset, store in stores.items()
    }
    load_video_mart(
        tables, run_ids if run_id is None else [run_id], mart_root, database
    )


def report_engagement(
    spark: SparkSession, curated_root: str, analysis_path: str
) -> DataFrame:
    """Save every run's videos joined with their comments, and show summary metrics."""
    return engagement_report(spark, curated_root, analysis_path)


def report_words(
    spark: SparkSession,
    current_root: str,
    lexicon: str,
    weights_path: str,
    words: int = 30,
) -> DataFrame:
    """Save word-cloud weights for all nouns, and show the most frequent ones."""
    tables = (*_load_current_tables(spark, current_root), spark.read.parquet(lexicon))
    return comment_word_report(*tables, weights_path, words)


def build_corpus(
    spark: SparkSession,
    current_root: str,
    corpus_path: str,
    encoder: Encoder = HashingEncoder(),
) -> None:
    """Clean, embed and save all current comments for search."""
    corpus.build_comment_corpus(
        *_load_current_tables(spark, current_root), corpus_path, encoder
    )


def refresh_corpus(
    spark: SparkSession,
    current_root: str,
    corpus_path: str,
    encoder: Encoder = HashingEncoder(),
) -> DataFrame:
    """Incrementally refresh a saved corpus, embedding only new and changed comments."""
    actions = corpus.refresh_corpus(
        *_load_current_tables(spark, current_root), corpus_path, encoder
    )
    return actions.groupBy("action").count()


def load_warehouse(
    spark: SparkSession,
    current_root: str,
    wide_table: str,
    array_table: str,
    encoder: Encoder = HashingEncoder(WAREHOUSE_DIMENSIONS),
) -> None:
    """Embed all current comments and overwrite the warehouse's two vector tables."""
    tables = _load_current_tables(spark, current_root)
    build_warehouse_embeddings(*tables, wide_table, array_table, encoder)


def search(
    spark: SparkSession,
    corpus_path: str,
    text: str | None = None,
    questions: str | None = None,
    hits: int = DEFAULT_K,
    encoder: Encoder = HashingEncoder(),
    output: str | None = None,
) -> DataFrame:
    """Show, and optionally save, the comments most similar to a text or a table of questions."""
    if (text is None) == (questions is None):
        raise SystemExit("Give either --text or --questions.")
    text_df = spark.range(1).select(
        F.col("id").alias("question_id"), F.lit(text).alias("question")
    )
    questions_df = spark.read.parquet(questions) if questions else text_df
    hits_df = corpus.search_corpus(questions_df, corpus_path, encoder, hits)
    similarity = F.round("score", 4).alias("similarity")
    result_df = hits_df.select(
        "question_id", "hit_rank", similarity, "title", "clean_text", "comment_id"
    )
    return _write_and_read_back(result_df, output).orderBy("question_id", "hit_rank")


def summarize(
    spark: SparkSession,
    questions: str,
    array_table: str,
    output_path: str,
    model: TextModel,
    encoder: Encoder = HashingEncoder(WAREHOUSE_DIMENSIONS),
    concurrency: int = 1,
) -> None:
    """Save summaries of the warehouse comments most similar to each free-text question."""
    questions_df = corpus.embed_questions(spark.read.parquet(questions), encoder)
    assistant = answers.Assistant(model, concurrency)
    answers.summarize_similar_comments(
        questions_df, array_table, assistant, output_path
    )


def answer(
    spark: SparkSession,
    questions: str,
    corpus_path: str,
    output_root: str,
    model: TextModel,
    encoder: Encoder = HashingEncoder(),
    concurrency: int = 1,
) -> None:
    """Save answers, FAQs, suggestions and summaries for a table of free-text questions."""
    questions_df = corpus.embed_questions(spark.read.parquet(questions), encoder)
    vectors = corpus.load_vector_table(spark, corpus_path)
    vectors.createOrReplaceTempView("corpus")
    assistant = answers.Assistant(model, concurrency)
    answers.answer_questions(questions_df, vectors, assistant, f"{output_root}/answers")
    answers.generate_faqs(questions_df, vectors, assistant, f"{output_root}/faqs")
    answers.suggest_improvements(
        questions_df, vectors, assistant, f"{output_root}/suggestions"
    )
    answers.summarize_similar_comments(
        questions_df, "corpus", assistant, f"{output_root}/summaries"
    )


def index_guides(
    spark: SparkSession,
    csv_path: str,
    index_path: str,
    encoder: Encoder = HashingEncoder(),
    encoding: str = "UTF-8",
) -> None:
    """Chunk, embed and save the rows of CSV guides."""
    guides.build_document_index(spark, csv_path, index_path, encoder, encoding)


def answer_chats(
    spark: SparkSession,
    turns: str,
    index_path: str,
    replies_path: str,
    model: ChatModel,
    describer: ImageModel,
    encoder: Encoder = HashingEncoder(),
    concurrency: int = 1,
) -> None:
    """Save a reply to every human turn in a chat log, grounded in the indexed guides."""
    turns_df = spark.read.parquet(turns)
    guides.answer_chat_turns(
        turns_df, index_path, replies_path, encoder, describer, model, concurrency
    )


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a folder of tables, and optionally save its result to a new folder."""
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return _write_and_read_back(queries[name](spark, data_dir), output)


COMMANDS = (
    weekly,
    ingest,
    curate,
    curate_deliveries,
    watch_deliveries,
    merge,
    load_mart,
    report_engagement,
    report_words,
    build_corpus,
    refresh_corpus,
    load_warehouse,
    search,
    summarize,
    answer,
    index_guides,
    answer_chats,
    query,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result, if any."""
    parser = argparse.ArgumentParser(
        prog="echoreel", description=__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=help_text, description=help_text), command
        )
    options = vars(parser.parse_args(argv))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("echoreel").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = options.pop("command")(spark, **options)
    if result is not None:
        result.show(100, truncate=60)


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation == "bool":
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag,
                type=_PARSERS.get(parameter.annotation, str),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )


def _write_and_read_back(df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return df
    df.write.parquet(output)
    return df.sparkSession.read.parquet(output)


def _load_current_tables(spark: SparkSession, current_root: str) -> list[DataFrame]:
    """Load the current video and comment tables."""
    return [
        current_table(spark, f"{current_root}/{d.name}", d).read()
        for d in (VIDEO, COMMENT)
    ]
