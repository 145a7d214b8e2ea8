"""Comment cleaning and whitespace handling, using Unicode digit, letter and whitespace classes."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Nouns too common in comments to indicate the topic.
STOP_WORDS = ("さん", "の", "こと", "ん", "人", "笑", "私", "です", "さ")
# Calls to action (subscribe, like, stream, watch, comment) that channels post under their videos.
PROMOTION_PHRASES = ("チャンネル登録", "高評価", "配信中", "公開中", "コメントしてね")
# The artist name to match in "artist / song" credits.
ARTIST = "ポルメリオ"

_SPACE = r"\p{IsWhite_Space}"
_NOT_SPACE = r"\P{IsWhite_Space}"
# Java lookbehind counts UTF-16 code units, so {1,2} is needed to match letters outside the BMP.
_WORD_START = r"(?<![\p{L}\p{N}_]{1,2})"

# Markup and references found in comments.
_TAG = r"<[^>\n]*+>"
_URL = rf"http{_NOT_SPACE}+"
_HASHTAG = rf"#{_NOT_SPACE}+"
_MENTION = r"@[A-Za-z0-9_]+"
_OPENERS, _CLOSERS = "『【(（", "】』)）"
_BRACKETED_TITLE = f"[{_OPENERS}][^{_CLOSERS}]{{1,40}}[{_CLOSERS}]"
_TIMECODE = r"(?:\p{Nd}{1,2}[:：]){1,2}\p{Nd}{2}"
_RANGE_SEPARATOR = "[-–—~〜]"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing whitespace; Spark's ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check that text is not null, empty or whitespace-only."""
    return text.isNotNull() & (strip_space(text) != "")


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_array(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal that keeps its type when empty."""
    return F.lit(list(values)).cast("array<string>")


def clean_text_strict(text: Column, strip_urls: bool = False) -> Column:
    """Keep only letters, numbers and single spaces, for word analysis and search.

    Tags, timecodes and mentions are removed entirely. URLs only lose their punctuation, unless
    ``strip_urls`` is set. Case is preserved and HTML entities are not decoded.
    """
    timecode_or_range = (
        rf"{_TIMECODE}(?:{_SPACE}?{_RANGE_SEPARATOR}{_SPACE}?{_TIMECODE})?"
    )
    standalone_timecode = (
        rf"(?=\p{{Nd}})(?<!{_NOT_SPACE}){timecode_or_range}(?!{_NOT_SPACE})"
    )
    rules = [
        _Rule(_TAG, ["<"], ""),
        _Rule(rf"\[{_TIMECODE}\]", ["["]),
        _Rule(standalone_timecode, [":", "："]),
        _Rule(_URL if strip_urls else rf"http{_SPACE}+", ["http"], ""),
        _Rule(_MENTION, ["@"], ""),
    ]
    cleaned = _apply_rules(or_empty(text), rules)
    return _normalize_whitespace(
        F.regexp_replace(cleaned, rf"[^\p{{L}}\p{{N}}{_SPACE}]+", "")
    )


def clean_text_light(
    text: Column,
    artist: str | None = ARTIST,
    phrases: Sequence[str] = PROMOTION_PHRASES,
) -> Column:
    """Remove markup and boilerplate but keep punctuation and emoji, which sentence models use.

    Tags, URLs, hashtags, mentions, bracketed titles, ``artist / song`` credits, the promotional
    ``phrases`` and timecodes are each replaced with a space, in that order.
    """
    rules = [
        _Rule(_TAG, ["<"]),
        _Rule(_URL, ["http"]),
        _Rule(_HASHTAG, ["#"]),
        _Rule(_MENTION, ["@"]),
        _Rule(_BRACKETED_TITLE, list(_OPENERS)),
    ]
    if artist:
        name = re.escape(artist)
        rules.append(
            _Rule(rf"(?={name}){_WORD_START}{name}{_SPACE}*/{_SPACE}*[^ ]+", ["/"])
        )
    if phrases := [phrase for phrase in phrases if phrase]:
        rules.append(_Rule("|".join(map(re.escape, phrases)), phrases))
    timecode_or_range = (
        rf"{_TIMECODE}(?:{_SPACE}*{_RANGE_SEPARATOR}{_SPACE}*{_TIMECODE})?"
    )
    rules.append(_Rule(rf"(?=\p{{Nd}}){_WORD_START}{timecode_or_range}", [":"]))

    normalized = or_empty(text)
    for full_width, half_width in (("：", ":"), ("\u3000", " ")):
        normalized = F.replace(normalized, F.lit(full_width), F.lit(half_width))
    return _normalize_whitespace(_apply_rules(normalized, rules))


def remove_stopwords(words: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove exact stop word matches from an array, preserving order and duplicates."""
    return F.filter(words, lambda word: ~word.isin(list(stop_words)))


def distinct_words(words: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Deduplicate an array of words and remove stop words."""
    return F.array_except(words, text_array(stop_words))


class _Rule(NamedTuple):
    """A regex replacement rule. Any match must contain one of the substrings in ``clues``."""

    pattern: str
    clues: Sequence[str]
    replacement: str = " "


def _apply_rules(text: Column, rules: Sequence[_Rule]) -> Column:
    """Apply rules in order, using cheap substring checks on ``clues`` to skip most regex calls.

    Folding over the rules passes each one its input as an evaluated value. Nested conditions would
    instead duplicate the entire preceding expression three times per rule.
    """

    def apply_rule(acc: Column, rule_index: Column) -> Column:
        result = acc
        for index, (pattern, substrings, replacement) in enumerate(rules):
            should_apply = (rule_index == index) & reduce(
                or_, map(acc.contains, substrings)
            )
            replaced = F.regexp_replace(acc, pattern, replacement)
            result = F.when(should_apply, replaced).otherwise(result)
        return result

    return F.aggregate(F.lit(list(range(len(rules)))), text, apply_rule)


def _normalize_whitespace(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, rf"{_SPACE}+", " "))
