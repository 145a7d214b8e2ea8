"""Tests for strict and light comment cleaning. All sample comments are synthetic."""

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from echoreel.functions.text import (
    clean_text_light,
    clean_text_strict,
    distinct_words,
    has_text,
    remove_stopwords,
    strip_space,
)
from echoreel.plans.text_sql import LIGHT_TEXT, STRICT_TEXT
from tests.support import evaluate_expression

FRAGMENTS = [
    *"<>[]【】()@#_-〜/:：\n\t \u3000\xa0\u200b\u0301a語𠮷😀",
    *["<br>", "http", "https://a.example/x", "1:23", "１２：３４", "1:02:03", "12"],
    *["ポルメリオ", "高評価"],
]


def test_strict_cleaning(spark):
    cases = {
        None: "",
        "a<br>b": "ab",
        "a<b\n>c": "ab c",
        "x[1:23]y": "x y",
        "from 0:10〜0:30 on": "from on",
        "1:02:03 ５：５０": "",
        "at1:23": "at123",
        "see https://a.example/b": "see httpsaexampleb",
        "http  then": "then",
        "@some_one さん、ありがとう！😀❤️": "さんありがとう",
        "snake_case &amp; Cafe\u0301": "snakecase amp Cafe",
        " wide\u3000\xa0gap\n": "wide gap",
    }
    assert evaluate_expression(spark, clean_text_strict(F.col("value")), cases) == list(
        cases.values()
    )


def test_strict_cleaning_can_strip_urls(spark):
    without_urls = clean_text_strict(F.col("value"), strip_urls=True)
    assert evaluate_expression(
        spark, without_urls, ["see https://a.example/b now"]
    ) == ["see now"]


def test_light_cleaning(spark):
    cases = {
        None: "",
        "a<br>b!😀": "a b!😀",
        "https://a.example/b #tag @name rest": "rest",
        "【LIVE】良い(demo)": "良い",
        f"({'x' * 41})": f"({'x' * 41})",
        "ポルメリオ / 曲名 最高": "最高",
        "新ポルメリオ/曲名": "新ポルメリオ/曲名",
        "今すぐチャンネル登録して": "今すぐ して",
        "1：23 - 2:34から": "から",
        "𠮷1:23": "𠮷1:23",
    }
    assert evaluate_expression(spark, clean_text_light(F.col("value")), cases) == list(
        cases.values()
    )


def test_artist_and_phrases_are_matched_literally(spark):
    cleaner = clean_text_light(F.col("value"), artist="A.B", phrases=["buy (now", ""])
    assert evaluate_expression(
        spark, cleaner, ["A.B/song AxB/song buy (now 高評価"]
    ) == ["AxB/song 高評価"]


@pytest.mark.parametrize(
    ("cleaner", "expression"),
    [(clean_text_strict, STRICT_TEXT), (clean_text_light, LIGHT_TEXT)],
    ids=["strict", "light"],
)
def test_cleaners_match_sql_on_random_markup(spark, cleaner, expression):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(5_000)]
    with duckdb.connect() as connection:
        connection.register("comments", pa.table({"text_display": texts}))
        expected = connection.sql(f"SELECT {expression} FROM comments").fetchall()
    assert evaluate_expression(spark, cleaner(F.col("value")), texts) == [
        text for (text,) in expected
    ]


def test_handles_unicode_whitespace(spark):
    texts = [None, "", "\u3000\n\xa0", "\u200b", "\u3000a b\r\n"]
    assert evaluate_expression(spark, strip_space(F.col("value")), texts) == [
        None,
        "",
        "",
        "\u200b",
        "a b",
    ]
    assert evaluate_expression(spark, has_text(F.col("value")), texts) == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_stop_words_match_exactly(spark):
    words = [["曲", "人", "人々", "曲", "の"]]
    value = F.col("value")
    assert evaluate_expression(
        spark, remove_stopwords(value), words, "array<string>"
    ) == [["曲", "人々", "曲"]]
    assert evaluate_expression(
        spark, distinct_words(value), words, "array<string>"
    ) == [["曲", "人々"]]
