"""Word segmentation for Japanese text, which has no spaces between words."""

from __future__ import annotations

import re
from collections.abc import Iterator

NOUN = "noun"

# Match runs of kanji, katakana, hiragana, digits or other letters.
_KANJI = "々㐀-鿿豈-﫿\U00020000-\U0003ffff"
_KATAKANA = "ァ-ヺーｦ-ﾟ"
_HIRAGANA = "ぁ-ゖ"
_SCRIPT_RUNS = re.compile(
    rf"(?P<other>[{_HIRAGANA}][{_HIRAGANA}ー]*|\d+)"
    rf"|(?P<noun>[{_KANJI}]+|[{_KATAKANA}]+|[^\W\d_{_KANJI}{_KATAKANA}{_HIRAGANA}]+)"
)
# Equivalent pattern in Spark's regex syntax. Group 1 is empty unless the match is a noun.
SCRIPT_RUN_PATTERN = (
    rf"[{_HIRAGANA}][{_HIRAGANA}ー]*+|\p{{Nd}}++"
    rf"|([{_KANJI}]++|[{_KATAKANA}]++"
    rf"|[\p{{L}}\p{{Nl}}\p{{No}}&&[^{_KANJI}{_KATAKANA}{_HIRAGANA}]]++)"
)

# Top-level part-of-speech tags in the IPA dictionary.
_WORD_CLASSES = {"名詞": NOUN, "動詞": "verb", "形容詞": "adjective"}


def analyze_by_script(text: str) -> Iterator[tuple[str, str]]:
    """Split text at script boundaries, as a dictionary-free substitute for a full analyser.

    Kanji, katakana and alphabetic runs are tagged as nouns, matching how full analysers treat
    unknown words. A trailing long-vowel mark is stripped from words over three characters long to
    normalise loanword spelling variants.
    """
    for match in _SCRIPT_RUNS.finditer(text):
        word = match.group()
        yield (word.removesuffix("ー") if len(word) > 3 else word), match.lastgroup


class JanomeAnalyzer:
    """Morphological analyser backed by the optional ``janome`` package, loaded once per task."""

    def __init__(self) -> None:
        self._tokenizer = None

    def __getstate__(self) -> dict:
        return {"_tokenizer": None}

    def __call__(self, text: str) -> Iterator[tuple[str, str]]:
        if self._tokenizer is None:
            try:
                from janome.tokenizer import Tokenizer
            except ImportError as error:
                raise ImportError(
                    "JanomeAnalyzer needs janome on every executor."
                ) from error
            self._tokenizer = Tokenizer()
        for token in self._tokenizer.tokenize(text):
            yield token.base_form, _WORD_CLASSES.get(
                token.part_of_speech.split(",")[0], "other"
            )
