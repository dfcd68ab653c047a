"""Test ``TextBatch`` character classification against Python's string methods."""

import re

from hypothesis import example, given
from hypothesis import strategies as st

from reeltally.llm.characters import (
    CAPITAL,
    DIGIT,
    IDEOGRAPH,
    LETTER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    TextBatch,
)

CHAR_CLASS_PREDICATES = {
    SPACE: str.isspace,
    LETTER: str.isalpha,
    CAPITAL: str.isupper,
    DIGIT: str.isdigit,
}


@given(st.lists(st.text()))
@example(["\x00İǅ😀\U0010ffff", ""])
def test_char_classes_and_lowercasing_match_python(texts):
    batch = TextBatch([text.encode() for text in texts])
    joined_text = "\n".join([*texts, ""])
    for char_class, predicate in CHAR_CLASS_PREDICATES.items():
        assert batch.is_kind(char_class).tolist() == list(map(predicate, joined_text))
    assert batch.lowered().tolist() == [
        ord(character.lower()[0]) for character in joined_text
    ]


def test_distinguishes_punctuation_from_symbols():
    char_classes = TextBatch(["!。#😀".encode()]).kinds
    assert char_classes.tolist() == [PUNCTUATION, PUNCTUATION, SYMBOL, SYMBOL, SPACE]


@given(st.text("a漢字か ."))
def test_each_ideograph_forms_separate_run(text):
    batch = TextBatch([text.encode()])
    starts, stops, _ = batch.runs(batch.is_kind(LETTER), alone=batch.is_kind(IDEOGRAPH))
    assert [text[a:b] for a, b in zip(starts, stops)] == re.findall(
        "[漢字]|[aか]+", text
    )
