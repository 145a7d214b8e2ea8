"""Tests for noun extraction against a character-by-character reference, using synthetic text."""

import random
import sys
from types import SimpleNamespace

import pytest

from echoreel.models.analyzers import JanomeAnalyzer, analyze_by_script
from echoreel.operators.nouns import extract_nouns, extract_terms
from echoreel.plans import text as text_queries
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

LEXICON_SCHEMA = "surface string, base_form string, word_class string"


def comments(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "comment_id int, text string")


def reference_extract_nouns(
    text: str, lexicon: list[tuple[str, str, str]]
) -> tuple[list[str], int]:
    matches = []
    while text:
        candidates = [
            entry for entry in lexicon if entry[0] and text.startswith(entry[0])
        ]
        matches += sorted(candidates)[-1:]
        text = text[len(max(candidates)[0]) if candidates else 1 :]
    return [base for _, base, word_class in matches if word_class == "noun"], len(
        matches
    )


@pytest.mark.parametrize(
    "broadcast_characters", [10_000, 0], ids=["broadcast", "joined"]
)
def test_matches_longest_surface_form_at_each_position(spark, broadcast_characters):
    rng = random.Random(0)

    def make_word(max_length: int, alphabet: str = "abあ𠮷") -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

    surfaces = sorted({make_word(5) for _ in range(80)} - {"a", "b"} | {"", "a b"})
    lexicon = [
        (surface, make_word(2), rng.choice(["noun", "verb"])) for surface in surfaces
    ]
    texts = [None, "", "ab" * 500, *(make_word(40, "abあ𠮷A ") for _ in range(300))]
    comments_df = comments(spark, texts)
    lexicon_df = spark.createDataFrame(lexicon, LEXICON_SCHEMA)
    result = extract_nouns(
        comments_df, "text", lexicon_df, "comment_id", broadcast_characters
    )
    expected = [
        (n, text, *reference_extract_nouns(text, lexicon))
        for n, text in enumerate(texts)
    ]
    assert collect_sorted_tuples(result) == expected


def test_empty_lexicon_yields_no_tokens(spark):
    result = extract_nouns(
        comments(spark, ["text"]), "text", spark.createDataFrame([], LEXICON_SCHEMA)
    )
    assert collect_sorted_tuples(result, "nouns", "token_count") == [([], 0)]


def test_accepts_custom_analyzer(spark):
    def tag_title_case_as_nouns(sentence):
        return [
            (word.lower(), "noun" if word.istitle() else "other")
            for word in sentence.split()
        ]

    comments_df = comments(
        spark, ["a Song of Songs", None, "a Song of Songs"]
    ).coalesce(1)
    assert collect_sorted_tuples(
        extract_terms(comments_df, "text", tag_title_case_as_nouns).drop("text")
    ) == [
        (0, ["song", "songs"], 4),
        (1, [], 0),
        (2, ["song", "songs"], 4),
    ]


def test_analyzer_is_called_once_per_distinct_text(spark):
    call_count = spark.sparkContext.accumulator(0)

    def counting_analyzer(sentence):
        call_count.add(1)
        return [(sentence, "noun")]

    texts = ["stock"] * 12_000 + ["rare"]
    result = extract_terms(
        comments(spark, texts).repartition(4), "text", counting_analyzer
    )
    assert collect_sorted_tuples(result) == [
        (n, text, [text], 1) for n, text in enumerate(texts)
    ]
    assert call_count.value == 2


def test_native_script_tokenization_matches_python_analyzer_without_udf(spark):
    rng = random.Random(1)
    alphabet = "歌々𠮷メローーｦﾟあゖaÉ한я3３٣²Ⅷ〇_ ・\n\u0301🙂"
    texts = [None, "", "a𠮷" * 9, "𝐀a" * 20_000]
    texts += ["".join(rng.choices(alphabet, k=30)) for _ in range(500)]
    result = extract_terms(comments(spark, texts), "text", analyze_by_script)
    assert "EvalPython" not in get_physical_plan(result)
    tokenized = [list(analyze_by_script(text or "")) for text in texts]
    assert collect_sorted_tuples(result.drop("text")) == [
        (n, [word for word, word_class in tokens if word_class == "noun"], len(tokens))
        for n, tokens in enumerate(tokenized)
    ]


def test_fallback_analyzer_splits_on_script_boundaries():
    nouns = [
        word
        for word, word_class in analyze_by_script("新曲のメロディーとMVが3回")
        if word_class == "noun"
    ]
    assert nouns == ["新曲", "メロディ", "MV", "回"]


def test_maps_janome_pos_tags_to_word_classes(monkeypatch):
    tagged = [("歌", "名詞,一般"), ("を", "助詞,格助詞"), ("聴く", "動詞,自立")]
    tokens = [
        SimpleNamespace(base_form=base, part_of_speech=tag) for base, tag in tagged
    ]
    stub_module = SimpleNamespace(
        Tokenizer=lambda: SimpleNamespace(tokenize=lambda _: tokens)
    )
    monkeypatch.setitem(sys.modules, "janome.tokenizer", stub_module)
    assert list(JanomeAnalyzer()("歌を聴いた")) == [
        ("歌", "noun"),
        ("を", "other"),
        ("聴く", "verb"),
    ]


def test_analyzes_every_cleaned_comment(spark, data_dir):
    analyzed_rows = collect_dicts(text_queries.analyze_morphology(spark, data_dir))
    assert len(analyzed_rows) == text_queries.clean_text_strict(spark, data_dir).count()
    for row in analyzed_rows:
        tokens = list(analyze_by_script(row["clean_text"]))
        assert row["nouns"] == [
            word for word, word_class in tokens if word_class == "noun"
        ]
