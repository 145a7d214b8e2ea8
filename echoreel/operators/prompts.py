"""Build model prompts from questions and search hits, and parse FAQ replies into rows."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoreel.functions.faqs import faq_limit, parse_faqs
from echoreel.functions.templates import fill_template
from echoreel.operators.frames import union_by_name, with_column_no_pushdown
from echoreel.operators.search import cosine_top_k, retrieve_similar

# Maximum length of a prompt's plain (non-bulleted) context, in characters.
CONTEXT_LIMIT = 12_000


@dataclass(frozen=True)
class AppConfig:
    """Retrieval and prompt settings for one request type.

    Attributes:
        default_k: Number of comments to retrieve when the question has no ``top_k``.
        template: Prompt with ``{question}``, ``{context}`` and ``{faq_limit}`` placeholders.
        distinct_texts: Deduplicate retrieved texts and list them in full as bullets. Otherwise the
            hits are joined with newlines and truncated to ``CONTEXT_LIMIT``.
    """

    default_k: int
    template: str
    distinct_texts: bool = False


APPS: Mapping[str, AppConfig] = {
    "answer": AppConfig(
        default_k=5,
        template=(
            "Answer the question concretely and in its own language, relying only on the viewer "
            "comments below.\n\nQuestion: {question}\n\nViewer comments:\n{context}"
        ),
    ),
    "ideas": AppConfig(
        default_k=8,
        template=(
            "Drawing on the viewer comments below, list three to six ideas that respond to the "
            "question, in its own language. Give a short reason for each idea and, where you can, "
            "a first step.\n\nQuestion: {question}\n\nViewer comments:\n{context}"
        ),
    ),
    "faq": AppConfig(
        default_k=15,
        template=(
            "Write {faq_limit} frequently asked questions that the viewer comments below can "
            "answer, in the language of the comments. Reply with nothing but a JSON array of "
            'objects like {{"question": "...", "answer": "...", "evidence": ["..."]}}, where '
            "evidence quotes up to three of the comments.\n\nViewer comments:\n{context}"
        ),
    ),
    "suggest": AppConfig(
        default_k=12,
        template=(
            "A channel has the problem stated below. Based on its viewers' comments, make five to "
            "seven suggestions for improvement, in the language of the problem, each with a reason "
            "and an action to take.\n\nProblem: {question}\n\nViewer comments:\n{context}"
        ),
    ),
    "summary": AppConfig(
        default_k=8,
        template=(
            "Viewer comments:\n{context}\n\nSummarise what these comments say about the following "
            "question, in its own language.\n\nQuestion: {question}"
        ),
        distinct_texts=True,
    ),
}


def render_prompts(
    questions: DataFrame,
    corpus: DataFrame,
    apps: Mapping[str, AppConfig] = APPS,
    dimensions: int | None = None,
) -> DataFrame:
    """Render a prompt for each question that belongs to one of ``apps`` and has search hits.

    Questions have ``question_id``, ``app``, ``question``, ``embedding`` and optionally ``top_k``
    and ``faq_count``. The result adds ``faq_limit``, ``hits`` (the corpus rows in rank order),
    ``context``, a ``truncated`` flag and ``prompt``. Apps with the same retrieval strategy share
    one scan of the corpus.
    """
    missing_cols = [
        name for name in ("top_k", "faq_count") if name not in questions.columns
    ]
    questions = questions.withColumns(
        {name: F.lit(None).cast("int") for name in missing_cols}
    )
    request_dfs = []
    for distinct_texts in sorted({app.distinct_texts for app in apps.values()}):
        configs = {
            name: app
            for name, app in apps.items()
            if app.distinct_texts == distinct_texts
        }
        app_questions = questions.filter(F.col("app").isin(list(configs)))
        default_k = _by_app(
            {name: F.lit(app.default_k) for name, app in configs.items()}
        )
        k = F.coalesce("top_k", default_k)
        if distinct_texts:
            contexts = build_context(
                retrieve_similar(app_questions, corpus, k), bullet="- "
            )
        else:
            hits = cosine_top_k(app_questions, corpus, k, dimensions)
            contexts = build_context(hits, limit=CONTEXT_LIMIT)
        request_dfs.append(
            app_questions.drop("embedding").join(contexts, "question_id")
        )
    prompt = _by_app({name: fill_template(app.template) for name, app in apps.items()})
    requests = union_by_name(request_dfs).withColumn(
        "faq_limit", faq_limit(F.col("faq_count"))
    )
    return requests.withColumn("prompt", prompt)


def _by_app(values: Mapping[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("app") == name, value) for name, value in values.items())
    )


def build_context(
    hits: DataFrame,
    keys: tuple[str, ...] = ("question_id",),
    text_col: str = "comment_text",
    separator: str = "\n",
    bullet: str = "",
    limit: int | None = None,
) -> DataFrame:
    """Collect each question's ``hits`` in rank order and concatenate their texts as ``context``."""
    hit = F.struct(
        "hit_rank", *(name for name in hits.columns if name not in (*keys, "hit_rank"))
    )
    grouped_hits = hits.groupBy(*keys).agg(
        F.sort_array(F.collect_list(hit)).alias("hits")
    )
    context = F.concat(
        F.lit(bullet), F.array_join(F.col("hits")[text_col], separator + bullet)
    )
    if limit is None:
        return grouped_hits.withColumns({"context": context, "truncated": F.lit(False)})
    return grouped_hits.withColumns(
        {
            "context": F.substring(context, 1, limit),
            "truncated": F.length(context) > limit,
        }
    )


def extract_faqs(replies: DataFrame) -> DataFrame:
    """Explode each stored reply into one row per FAQ entry, numbered from 1 in ``faq_no``.

    A reply without entries yields one row with ``faq_no`` 0. If parsing failed, ``parsed`` is false
    and the reply is preserved in ``raw_text``, so that no model output is lost.
    """
    faqs = parse_faqs(F.col("reply_text"), faq_limit(F.col("faq_count")))
    entries = with_column_no_pushdown(replies, "faqs", faqs).select(
        "reply_id",
        F.col("faqs").isNotNull().alias("parsed"),
        F.when(F.col("faqs").isNull(), F.col("reply_text")).alias("raw_text"),
        F.posexplode_outer("faqs").alias("position", "entry"),
    )
    faq_no = F.coalesce(F.col("position") + 1, F.lit(0)).alias("faq_no")
    return entries.select("reply_id", faq_no, "parsed", "entry.*", "raw_text")
