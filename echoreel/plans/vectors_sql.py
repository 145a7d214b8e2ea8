"""DuckDB reference SQL for the vector queries. Searches use brute-force pairwise comparison."""

from echoreel.plans.curation_sql import current
from echoreel.plans.text_sql import LIGHT_TEXT, STRICT_TEXT, stripped

_IS_FINITE = "len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"
_IS_VALID_VECTOR = f"{_IS_FINITE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0"
_NORM = "sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE)))"
_COSINE = (
    "list_dot_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) / (q.norm * c.norm)"
)


def _valid_vectors_sql(table: str, text_col: str, condition: str) -> str:
    return f"SELECT *, {_NORM} AS norm FROM {table} WHERE {stripped(text_col)} <> '' AND {condition}"


def _ranking_sql(
    questions_sql: str, comments_sql: str, score_expr: str, sort_order: str
) -> str:
    return f"""
        SELECT question_id, app, top_k, faq_count, asked_at, vector_id, video_id, title,
               comment_text, {score_expr} AS score,
               (row_number() OVER (
                   PARTITION BY question_id ORDER BY score {sort_order}, vector_id))::INT AS hit_rank
        FROM ({questions_sql}) q JOIN ({comments_sql}) c ON len(q.embedding) = len(c.embedding)"""


# All candidate comments for each question, ranked by cosine similarity.
COSINE_RANKING = _ranking_sql(
    _valid_vectors_sql(
        "search_questions", "question", f"len(embedding) = 384 AND {_IS_VALID_VECTOR}"
    ),
    _valid_vectors_sql(
        "comment_vectors",
        "comment_text",
        f"len(embedding) = 384 AND {_IS_VALID_VECTOR}",
    ),
    _COSINE,
    "DESC",
)

_FIRST_ROW_PER_TEXT = f"""(
    SELECT * REPLACE ({stripped("comment_text")} AS comment_text) FROM comment_vectors v
    QUALIFY row_number() OVER (
        PARTITION BY len(embedding), {stripped("v.comment_text")} ORDER BY vector_id) = 1)"""

DISTINCT_TEXT_RANKING = _ranking_sql(
    _valid_vectors_sql("search_questions", "question", _IS_VALID_VECTOR),
    _valid_vectors_sql(_FIRST_ROW_PER_TEXT, "comment_text", _IS_VALID_VECTOR),
    f"greatest(-1, least(1, {_COSINE}))",
    "DESC",
)

_DISTANCE_RANKING = _ranking_sql(
    _valid_vectors_sql(
        "search_questions", "question", f"len(embedding) = 384 AND {_IS_FINITE}"
    ),
    _valid_vectors_sql(
        "comment_vectors", "comment_text", f"len(embedding) = 384 AND {_IS_FINITE}"
    ),
    "list_distance(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) ** 2",
    "ASC",
)

MOST_SIMILAR_COMMENTS = f"""
    SELECT question_id, hit_rank, vector_id, round(score, 4) AS similarity, video_id, title,
           comment_text
    FROM ({COSINE_RANKING}) WHERE hit_rank <= 5"""

MOST_SIMILAR_TEXTS = f"""
    SELECT question_id, hit_rank, vector_id, round(score, 6) AS score,
           left(comment_text, 80) AS snippet
    FROM ({DISTINCT_TEXT_RANKING}) WHERE hit_rank <= 8"""

NEAREST_COMMENTS = f"""
    SELECT question_id, hit_rank, vector_id, score AS distance, comment_text
    FROM ({_DISTANCE_RANKING}) WHERE hit_rank <= 3"""

SIMILARITY_DISTRIBUTION = f"""
    SELECT question_id, count(*) AS candidates, avg(score) AS mean_similarity,
           stddev_pop(score) AS std_similarity, min(score) AS min_similarity,
           max(score) AS max_similarity, avg(score) FILTER (hit_rank <= 8) AS top_mean
    FROM ({COSINE_RANKING}) GROUP BY question_id"""

EMBEDDING_HEALTH = f"""
    WITH sound AS MATERIALIZED (
        SELECT *, len(embedding) AS dimensions, {_NORM} AS norm FROM comment_vectors WHERE {_IS_VALID_VECTOR})
    SELECT dimensions::INT AS dimensions, vectors, coalesce(n, 0) AS sound_vectors, min_norm,
           mean_norm, max_norm, mean_pair_cosine
    FROM (SELECT coalesce(len(embedding), 0) AS dimensions, count(*) AS vectors
          FROM comment_vectors GROUP BY ALL)
    LEFT JOIN (SELECT dimensions, count(*) AS n, min(norm) AS min_norm, avg(norm) AS mean_norm,
                      max(norm) AS max_norm
               FROM sound GROUP BY dimensions) USING (dimensions)
    LEFT JOIN (SELECT dimensions, avg({_COSINE}) AS mean_pair_cosine
               FROM sound q JOIN sound c USING (dimensions)
               WHERE q.vector_id < c.vector_id GROUP BY dimensions) USING (dimensions)"""

UNIT_VECTORS = f"""
    SELECT vector_id, norm,
           list_transform(embedding, lambda x: x::DOUBLE / (norm + 1e-12)) AS unit_vector
    FROM (SELECT *, {_NORM} AS norm FROM comment_vectors WHERE len(embedding) = 384 AND {_IS_VALID_VECTOR})"""

DOUBLE_PRECISION_VECTORS = """
    SELECT vector_id, comment_text, embedding::DOUBLE[] AS embedding
    FROM comment_vectors WHERE len(embedding) = 384"""

DISTINCT_TEXTS = f"""
    SELECT vector_id, video_id, text AS comment_text, count(*) OVER (PARTITION BY text) AS copies
    FROM (SELECT *, {stripped("comment_text")} AS text FROM comment_vectors)
    WHERE text <> '' QUALIFY vector_id = min(vector_id) OVER (PARTITION BY text)"""


def _corpus_sql(clean_text_expr: str, run_filter: str = "true") -> str:
    return f"""
        SELECT comment_id, video_id, title, {clean_text_expr} AS clean_text
        FROM ({current("comment", f"(FROM raw_comments WHERE {run_filter})")})
        JOIN ({current("video", f"(FROM raw_videos WHERE {run_filter})")}) USING (video_id)
        WHERE clean_text <> ''"""


# Both queries exclude the ``embedding`` column, which depends on the encoder.
CORPUS_TEXTS = _corpus_sql(STRICT_TEXT)
WAREHOUSE_TEXTS = f"SELECT comment_id, clean_text FROM ({_corpus_sql(LIGHT_TEXT)})"

_EARLIER_RUNS = """run_id < (
    SELECT max(run_id)
    FROM (SELECT run_id FROM raw_videos UNION SELECT run_id FROM raw_comments))"""

CORPUS_CHANGES = f"""
    SELECT comment_id,
           CASE WHEN a.clean_text IS NULL THEN 'insert' WHEN b.clean_text IS NULL THEN 'delete'
                WHEN a.clean_text <> b.clean_text THEN 'reembed'
                WHEN a.video_id <> b.video_id OR a.title IS DISTINCT FROM b.title THEN 'update'
                ELSE 'keep' END AS action,
           b.video_id, b.title, b.clean_text
    FROM ({_corpus_sql(STRICT_TEXT, _EARLIER_RUNS)}) a
    FULL JOIN ({CORPUS_TEXTS}) b USING (comment_id)"""
