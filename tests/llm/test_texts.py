"""Tests for TextBlock tokenization and shingling against a regex reference."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    WHITE_SPACE_SPLIT_TABLE,
    TextBlock,
)

TEXT_LIST_STRATEGY = st.lists(st.text("aAbÉé\x00 \n. ", max_size=40), max_size=6)
TOKENIZER_CASES = [
    (WHITE_SPACE_SPLIT_TABLE, rb"[^ \t-\r]+"),
    (PUNCTUATION_SPLIT_TABLE, rb"[0-9a-z\x80-\xff]+"),
]


@settings(deadline=None, database=None)
@given(TEXT_LIST_STRATEGY, st.sampled_from(TOKENIZER_CASES), st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, tokenizer_case, shingle_size):
    split_table, pattern = tokenizer_case
    shingles = TextBlock.of(texts).words(split_table).shingles(shingle_size)
    expected, actual = [], []
    for text, start, end in zip(texts, shingles.offsets, shingles.offsets[1:]):
        words = re.findall(pattern, text.encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        expected.append(Counter(tuple(words[n : n + shingle_size]) for n in starts))
        actual.append(set(shingles.hashes[start:end]))
        assert sorted(shingles.counts[start:end]) == sorted(expected[-1].values())
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_split_preserves_text_boundaries_and_order():
    texts = pa.array(["skipped", "ab", None, "c" * 20, "", "de", "f"])[1:]
    blocks = [list(block) for block in TextBlock.of(texts).split(4)]
    assert blocks == [[b"ab", b""], [b"c" * 20], [b"", b"de", b"f"]]
