"""DuckDB reference SQL for the text queries."""

from echoreel.plans.curation_sql import CURRENT_COMMENTS, CURRENT_VIDEOS

_SPACE_CHARS = r"\t-\r\x{85}\p{Z}"
_SPACE = f"[{_SPACE_CHARS}]"
_TIMECODE = r"(?:\p{Nd}{1,2}[:：]){1,2}\p{Nd}{2}"
_WORD_START = r"(^|[^\p{L}\p{N}_])"
_STOP_WORDS = "('さん', 'の', 'こと', 'ん', '人', '笑', '私', 'です', 'さ')"


def stripped(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _apply_replacements(expr: str, *rules: tuple[str, str]) -> str:
    for pattern, replacement in (*rules, (f"{_SPACE}+", " ")):
        expr = f"regexp_replace({expr}, '{pattern}', '{replacement}', 'g')"
    return f"trim({expr}, ' ')"


# Applied twice: without lookahead, a match consumes the whitespace needed to match the next timecode.
_STANDALONE_TIMECODE_RULE = (
    f"(^|{_SPACE}){_TIMECODE}({_SPACE}?[-–—~〜]{_SPACE}?{_TIMECODE})?({_SPACE}|$)",
    "  ",
)

STRICT_TEXT = _apply_replacements(
    "coalesce(text_display, '')",
    ("<.*?>", ""),
    (rf"\[{_TIMECODE}\]", " "),
    _STANDALONE_TIMECODE_RULE,
    _STANDALONE_TIMECODE_RULE,
    (f"http{_SPACE}+", ""),
    (r"@\w+", ""),
    (rf"[^\p{{L}}\p{{N}}{_SPACE_CHARS}]", ""),
)

LIGHT_TEXT = _apply_replacements(
    "translate(coalesce(text_display, ''), '：　', ': ')",
    ("<.*?>", " "),
    (f"http[^{_SPACE_CHARS}]+", " "),
    (f"#[^{_SPACE_CHARS}]+", " "),
    (r"@\w+", " "),
    ("[『【(（][^】』)）]{1,40}[】』)）]", " "),
    (f"{_WORD_START}ポルメリオ{_SPACE}*/{_SPACE}*[^ ]+", r"\1 "),
    ("チャンネル登録|高評価|配信中|公開中|コメントしてね", " "),
    (f"{_WORD_START}{_TIMECODE}({_SPACE}*[-–—~〜]{_SPACE}*{_TIMECODE})?", r"\1 "),
)

STRICTLY_CLEANED = (
    f"SELECT comment_id, {STRICT_TEXT} AS clean_text FROM ({CURRENT_COMMENTS})"
)
LIGHTLY_CLEANED = (
    f"SELECT comment_id, {LIGHT_TEXT} AS clean_text FROM ({CURRENT_COMMENTS})"
)

CLEANING_LOSS = " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS comments, count(*) - count(text) AS null_texts,
               count(*) FILTER (blank) AS blank_texts,
               count(DISTINCT text) FILTER (NOT blank) AS distinct_texts,
               coalesce(max(copies) FILTER (NOT blank), 0) AS commonest_text_count,
               coalesce(sum(length(text)), 0)::BIGINT AS characters
        FROM (SELECT text, {stripped("text")} = '' AS blank,
                     count(*) OVER (PARTITION BY text) AS copies
              FROM (SELECT {text_expr} AS text FROM ({CURRENT_COMMENTS})))"""
    for stage, text_expr in [
        ("raw", "text_display"),
        ("strict", STRICT_TEXT),
        ("light", LIGHT_TEXT),
    ]
)

COMMENT_NOUNS = f"""
    WITH RECURSIVE texts AS MATERIALIZED ({STRICTLY_CLEANED}),
    places AS MATERIALIZED (
        SELECT comment_id, start,
               substr(clean_text, start, (SELECT max(length(surface)) FROM lexicon)) AS ahead
        FROM (SELECT *, unnest(generate_series(1, length(clean_text))) AS start FROM texts)),
    longest AS MATERIALIZED (
        SELECT comment_id, start, start + coalesce(length(surface), 1) AS after, base_form,
               word_class
        FROM places LEFT JOIN lexicon
            ON left(ahead, 1) = left(surface, 1) AND starts_with(ahead, surface)
        QUALIFY row_number() OVER (PARTITION BY comment_id, start ORDER BY after DESC) = 1),
    visited AS (
        SELECT comment_id, 1::BIGINT AS start FROM texts
        UNION ALL SELECT comment_id, after FROM visited JOIN longest USING (comment_id, start))
    SELECT comment_id,
           coalesce(list(base_form ORDER BY start) FILTER (word_class = 'noun'), []) AS nouns,
           count(word_class)::INT AS token_count
    FROM visited LEFT JOIN longest USING (comment_id, start)
    GROUP BY comment_id"""

_NOUN_OCCURRENCES = f"""
    SELECT * FROM (SELECT comment_id, unnest(nouns) AS word FROM ({COMMENT_NOUNS}))
    JOIN ({CURRENT_COMMENTS}) USING (comment_id)"""

NOUN_FREQUENCIES = f"""
    SELECT word, count(*) AS occurrences, count(DISTINCT comment_id) AS comments,
           count(*) / sum(count(*)) OVER () AS share, word IN {_STOP_WORDS} AS is_stop_word
    FROM ({_NOUN_OCCURRENCES}) GROUP BY word"""

TRENDING_NOUNS = f"""
    WITH monthly AS MATERIALIZED (
        SELECT date_trunc('month', make_timestamp(epoch_us(published_at)))::DATE AS month_start,
               word, count(DISTINCT comment_id) AS comments
        FROM ({_NOUN_OCCURRENCES}) WHERE word NOT IN {_STOP_WORDS} GROUP BY ALL),
    rises AS (
        SELECT a.*, coalesce(b.comments, 0) AS previous_comments,
               a.comments - previous_comments AS rise
        FROM monthly a LEFT JOIN monthly b
            ON a.word = b.word AND b.month_start = a.month_start - INTERVAL 1 MONTH)
    SELECT month_start, word,
           (row_number() OVER (PARTITION BY month_start ORDER BY rise DESC, word))::INT
               AS trend_rank,
           comments, previous_comments, rise
    FROM rises WHERE rise > 0 QUALIFY trend_rank <= 10"""

WORD_WEIGHTS = f"""
    SELECT word, count(*) AS occurrences, count(*) / max(count(*)) OVER () AS weight
    FROM ({_NOUN_OCCURRENCES}) SEMI JOIN ({CURRENT_VIDEOS}) USING (video_id)
    WHERE word NOT IN {_STOP_WORDS} GROUP BY word"""

MOST_FREQUENT_WORDS = f"""
    SELECT word, (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS word_rank,
           occurrences, weight
    FROM ({WORD_WEIGHTS}) QUALIFY word_rank <= 30"""

FIXED_SIZE_CHUNKS = """
    SELECT doc_id, (start // 1600 + 1)::INT AS chunk_no, start::INT AS start_offset,
           substr(text, start + 1, 2000) AS chunk_text
    FROM (SELECT *, unnest(range(0, length(text), 1600)) AS start FROM documents)
    WHERE start = 0 OR start + 400 < length(text)"""
