import re
import string

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tiffin.llm.frames import iter_text_slices
from tiffin.llm.words import ALPHANUMERIC, NON_SPACE_PATTERN, Words

batches = st.lists(
    st.none() | st.text("aAbZ9 \t\n\x0b\x1c\x00.é Я😀", max_size=40),
    min_size=1,
    max_size=6,
)

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spelled(words: Words) -> list[list[str]]:
    tokens = [word.decode() for word in words.spelled().to_pylist()]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(batches)
def test_tokenization_matches_regex(texts):
    batch = pa.array(["cut off", *texts], pa.string())[1:]
    assert spelled(Words(batch)) == [
        re.findall(NON_SPACE_PATTERN, text or "") for text in texts
    ]
    lowercase_tokens = [
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(ASCII_LOWERCASE_TABLE),
        )
        for text in texts
    ]
    assert spelled(Words(batch, ALPHANUMERIC, fold=True)) == lowercase_tokens


@given(batches)
def test_removing_no_words_preserves_text(texts):
    words = Words(pa.array(texts, pa.string()), fold=True)
    assert words.without(np.zeros(len(words), bool)).to_pylist() == [
        text or "" for text in texts
    ]


def test_hash_depends_on_every_byte_and_its_position():
    variants = {
        "a" * position + "b" + "a" * (length - position - 1)
        for length in range(1, 40)
        for position in range(length)
    }
    variants |= {"a" + "\0" * length for length in range(20)}
    hashes = Words(pa.array([" ".join(variants)] * 2)).hashes
    assert len(set(hashes)) == len(variants)


def test_slices_cover_each_row_exactly_once():
    texts = pa.array(["x" * length for length in (0, 3, 50, 1, 1, 9, 0)] + [None])
    assert [
        text
        for row_slice in iter_text_slices(texts, 10)
        for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
    assert list(iter_text_slices(texts[:0])) == []
