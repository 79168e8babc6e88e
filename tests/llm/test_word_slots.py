"""Words as numbers, text by text and for many texts at once."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa

from tremor.llm import word_slots
from tremor.llm.mixing import WholeWords

# Made-up texts, with white space and symbols of all kinds.
TEXTS = ["", None, " a b  c d\x1ce\x85f　g ", "...!!! x__y _ ", "\n", "é" * 3000, "a,b;;c\r\n12x3 A Aa AA", None]


def test_many_texts_at_once_have_the_slots_of_each(monkeypatch):
    for size in (word_slots.BYTES_AT_ONCE, 10):
        monkeypatch.setattr(word_slots, "BYTES_AT_ONCE", size)
        for kind in (word_slots.WordSlots, WholeWords):
            found = list(kind().of_each(pd.Series(TEXTS)))
            assert len(found) == len(TEXTS)
            assert all(np.array_equal(slots, kind().of(text)) for slots, text in zip(found, TEXTS, strict=True))
    assert list(WholeWords().of_each(pd.Series([], dtype=object))) == []
    assert [len(slots) for slots in WholeWords().of_each(pd.Series([None, None]))] == [0, 0]


def test_a_word_of_many_texts_is_looked_up_once():
    class Counted(WholeWords):
        lookups = 0

        def __getitem__(self, unit):
            self.lookups += 1
            return super().__getitem__(unit)

    words = Counted()
    assert [len(slots) for slots in words.of_each(pd.Series(["sun rain sun"] * 500))] == [3] * 500
    assert words.lookups == 2


def test_arrow_texts_have_the_same_slots():
    for kind in (pa.string(), pa.large_string()):
        found = list(WholeWords().of_each(pa.array(TEXTS, kind)))
        assert all(np.array_equal(slots, WholeWords().of(text)) for slots, text in zip(found, TEXTS, strict=True))


def test_many_different_words_take_little_memory(monkeypatch):
    monkeypatch.setattr(word_slots, "REMEMBERED", 0)
    texts = pd.Series([" ".join(f"w{i}x" for i in range(at, at + 1000)) for at in range(0, 100_000, 1000)])  # made-up words
    tracemalloc.start()
    try:
        assert sum(len(slots) for slots in word_slots.WordSlots().of_each(texts)) == 300_000
        assert tracemalloc.get_traced_memory()[1] < 5e6
    finally:
        tracemalloc.stop()
