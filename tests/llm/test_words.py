import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.buffers import iter_row_slices
from loanloom.llm.words import split_terms, split_words

TEXTS = st.lists(st.none() | st.text(" \t\n\r\v\fabé \x00😀", max_size=12), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [re.findall(rb"[^ \t-\r]+", (text or "").encode()) for text in texts]
    assert words.phrases(words.firsts[:-1], words.firsts[1:]) == list(
        map(b" ".join, expected)
    )
    text_bytes = "".join(filter(None, texts)).encode()
    all_words = [word for row_words in expected for word in row_words]
    assert all(
        text_bytes.startswith(word, offset)
        for word, offset in zip(all_words, words.origins, strict=True)
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_slices_cover_every_row_once(texts, size):
    slices = iter_row_slices(pa.array(texts, pa.string()), size)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


def test_split_terms_lowercases_and_strips_unicode_punctuation():
    terms = split_terms(pa.array(["«ÉTÉ»—Über-2x!!", None, "..."]))
    assert terms.phrases(terms.firsts[:-1], terms.firsts[1:]) == [
        "été über 2x".encode(),
        b"",
        b"",
    ]
