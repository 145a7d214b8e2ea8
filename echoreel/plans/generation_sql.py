"""DuckDB reference SQL for the generation queries, excluding prompts and model responses."""

from echoreel.plans.text_sql import STRICT_TEXT
from echoreel.plans.vectors_sql import (
    CORPUS_TEXTS,
    COSINE_RANKING,
    DISTINCT_TEXT_RANKING,
)

_CONTEXTS = f"""
    SELECT *, if(app = 'summary', whole, left(whole, 12000)) AS context
    FROM (
        SELECT question_id, app, coalesce(faq_count, 6) AS faq_limit, count(*)::INT AS hit_count,
               list(vector_id ORDER BY hit_rank) AS evidence_ids,
               list(video_id ORDER BY hit_rank) AS evidence_videos,
               list(left(comment_text, 80) ORDER BY hit_rank) AS snippets,
               string_agg(if(app = 'summary', '- ', '') || comment_text, chr(10) ORDER BY hit_rank)
                   AS whole
        FROM (FROM ({COSINE_RANKING}) WHERE app <> 'summary'
              UNION ALL FROM ({DISTINCT_TEXT_RANKING}) WHERE app = 'summary')
        JOIN (VALUES ('answer', 5), ('ideas', 8), ('faq', 15), ('suggest', 12), ('summary', 8))
            apps(app, default_k) USING (app)
        WHERE hit_rank <= coalesce(top_k, default_k)
        GROUP BY question_id, app, faq_count)"""

PROMPT_CONTEXTS = f"""
    SELECT question_id, app, hit_count, context, context <> whole AS truncated FROM ({_CONTEXTS})"""

ANSWER_EVIDENCE = f"""
    SELECT question_id, app, evidence_ids, context FROM ({_CONTEXTS})
    WHERE app IN ('answer', 'ideas')"""

FAQ_EVIDENCE = f"""
    SELECT question_id, faq_limit, evidence_ids, context FROM ({_CONTEXTS}) WHERE app = 'faq'"""

SUGGESTION_EVIDENCE = f"""
    SELECT question_id, evidence_ids, evidence_videos, context FROM ({_CONTEXTS})
    WHERE app = 'suggest'"""

SUMMARY_EVIDENCE = f"""
    SELECT question_id, evidence_ids, snippets, context FROM ({_CONTEXTS}) WHERE app = 'summary'"""

FAQ_ENTRIES = """
    WITH replies AS (
        SELECT *, coalesce(json_type(doc) = 'ARRAY', false) AS parsed,
               if(parsed, least(json_array_length(doc)::INT, coalesce(faq_count, 6)), 0) AS kept
        FROM (SELECT *, coalesce(
                  try_cast(reply_text AS JSON),
                  try_cast(regexp_extract(reply_text, '(?s)```json(.*?)```', 1) AS JSON)) AS doc
              FROM faq_replies)),
    entries AS (
        SELECT reply_id, place, json_extract(doc, place) AS entry
        FROM (SELECT *, unnest(range(kept)) AS place FROM replies))
    SELECT reply_id, (place + 1)::INT AS faq_no, true AS parsed,
           if(json_type(entry, '$.question') = 'VARCHAR', entry ->> '$.question', '') AS question,
           if(json_type(entry, '$.answer') = 'VARCHAR', entry ->> '$.answer', '') AS answer,
           [(e ->> '$') FOR e IN json_extract(entry, '$.evidence[*]') IF json_type(e) = 'VARCHAR']
               AS evidence,
           NULL::VARCHAR AS raw_text
    FROM entries
    UNION ALL
    SELECT reply_id, 0, parsed, NULL, NULL, NULL, if(parsed, NULL, reply_text)
    FROM replies WHERE kept <= 0"""

QUOTE_SOURCES = f"""
    WITH quotes AS MATERIALIZED (
        SELECT reply_id, faq_no, evidence_no, {STRICT_TEXT} AS quote
        FROM (SELECT reply_id, faq_no, generate_subscripts(evidence, 1)::INT AS evidence_no,
                     unnest(evidence) AS text_display
              FROM ({FAQ_ENTRIES}))),
    corpus AS MATERIALIZED ({CORPUS_TEXTS})
    SELECT reply_id, faq_no, evidence_no, quote,
           CASE WHEN quote = '' THEN 'empty' WHEN bool_or(clean_text = quote) THEN 'whole'
                WHEN count(comment_id) > 0 THEN 'excerpt' ELSE 'not_found' END AS status,
           count(comment_id) AS matching_comments, min(comment_id) AS comment_id,
           arg_min(video_id, comment_id) AS video_id
    FROM quotes LEFT JOIN corpus ON quote <> '' AND contains(clean_text, quote)
    GROUP BY reply_id, faq_no, evidence_no, quote"""

# Deduplicated chat turns, with each upload encoded as a data URL if it is a supported image.
TURNS = r"""
    SELECT DISTINCT * REPLACE (coalesce(message, '') AS message),
           CASE regexp_extract(lower(image_name), '\.([a-z]+)$', 1)
               WHEN 'png' THEN 'image/png'
               WHEN 'jpg' THEN 'image/jpeg' WHEN 'jpeg' THEN 'image/jpeg'
           END AS media_type,
           'data:' || media_type || ';base64,' || nullif(base64(image_bytes), '') AS image_url
    FROM chat_turns"""

CONVERSATION_HISTORIES = f"""
    WITH turns AS ({TURNS})
    SELECT r.chat_id, r.turn_no, r.message, count(e.turn_no)::INT AS history_turns,
           coalesce(list(struct_pack(speaker := e.speaker, message := e.message) ORDER BY e.turn_no)
                        FILTER (e.turn_no IS NOT NULL), []) AS history
    FROM turns r LEFT JOIN turns e ON e.chat_id = r.chat_id AND e.turn_no < r.turn_no
    WHERE r.speaker = 'human' GROUP BY r.chat_id, r.turn_no, r.message"""

TRANSCRIPTS = f"""
    SELECT chat_id, count(*)::INT AS turns, max(sent_at) AS last_sent_at,
           string_agg(speaker || ': ' || message, chr(10) ORDER BY turn_no DESC) AS transcript
    FROM ({TURNS}) GROUP BY chat_id"""

CHAT_MESSAGES = f"""
    WITH turns AS ({TURNS})
    SELECT chat_id, turn_no, 1 AS message_no, 'system' AS speaker,
           coalesce(guide_file, '') AS message, NULL::VARCHAR AS image_url
    FROM turns WHERE turns.speaker = 'human'
    UNION ALL
    SELECT r.chat_id, r.turn_no,
           (1 + row_number() OVER (PARTITION BY r.chat_id, r.turn_no ORDER BY e.turn_no))::INT,
           e.speaker, e.message, if(e.turn_no = r.turn_no, e.image_url, NULL)
    FROM turns r JOIN turns e ON e.chat_id = r.chat_id AND e.turn_no <= r.turn_no
    WHERE r.speaker = 'human'"""

HUMAN_TURNS = f"""
    SELECT chat_id, turn_no, message, image_url IS NOT NULL AS has_image
    FROM ({TURNS}) WHERE speaker = 'human'"""
