"""Test word splitting and hashing against reference regular expressions."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.arrays import iter_slices
from duebook.llm.words import WHITESPACE_WORD_TABLE, ALPHANUMERIC_WORD_TABLE, hash_words

TEXTS = st.lists(st.text("aAbZ1é😀\x00 \n\x0b.-", max_size=60), max_size=6)


@pytest.mark.parametrize(
    ("folding", "pattern"),
    [
        (WHITESPACE_WORD_TABLE, rb"[^\x20\x09-\x0d]+"),
        (ALPHANUMERIC_WORD_TABLE, rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"),
    ],
    ids=["between spaces", "letters and digits"],
)
@settings(database=None, deadline=None)
@given(texts=TEXTS)
def test_hashes_match_iff_words_match(folding, pattern, texts):
    words = hash_words(pa.array(["skipped", *texts])[1:], folding)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert words.counts.tolist() == [len(matches) for matches in expected]
    pairs = set(
        zip(
            words.hashes.tolist(),
            (word for matches in expected for word in matches),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_iter_slices_limits_size_without_splitting_texts():
    texts = ["ab", "", "cde", "f" * 50, "g", "h"]
    assert [chunk.to_pylist() for chunk in iter_slices([pa.array(texts)], 5)] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]
