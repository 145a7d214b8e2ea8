"""Brute-force DuckDB SQL reference implementations of the corpus queries, used in tests."""

_VALID_VECTORS_CTE = """
sound AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(x) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
)"""

# Connected components, labelled by their smallest node. Requires symmetric ``links(a, b)`` edges.
_COMPONENTS_CTE = """
reached(node, other) AS (
    SELECT a, a FROM links UNION SELECT node, b FROM reached JOIN links ON a = other
),
components AS (SELECT node, min(other) AS component FROM reached GROUP BY node)"""

LARGEST_INNER_PRODUCTS = f"""
WITH {_VALID_VECTORS_CTE}
SELECT q.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY q.vec_id ORDER BY list_inner_product(q.v, c.v) DESC, c.vec_id
    )::INT AS rank,
    c.vec_id, list_inner_product(q.v, c.v) AS score
FROM sound q JOIN sound c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
WHERE q.vec_id % 20 = 0
QUALIFY rank <= 20
"""

SHINGLE_COMPONENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)
), {_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component, doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON node = doc_id
"""

COSINE_COMPONENTS = f"""
WITH RECURSIVE {_VALID_VECTORS_CTE},
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM sound x JOIN sound y ON len(x.v) = len(y.v)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.95
), {_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(component, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON node = vec_id
"""
