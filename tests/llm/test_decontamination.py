"""Tests for suffix arrays and benchmark matching, using brute force as the reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybook.llm.decontamination import (
    drop_contaminated,
    longest_match_per_item,
    with_benchmark_matches,
)
from tallybook.llm.suffix_arrays import SENTINEL, SuffixArray
from tests.frames import collect_dicts, create_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_passthrough_columns,
    random_text,
    random_words,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_longest_matches(
    text: str | None, items: set[tuple], min_match_length: int
) -> list[tuple]:
    doc_words, matches = tokenize_words(text), []
    for item_id, item_words in (
        (str(n), tokenize_words(item_text)) for n, item_text in items
    ):
        for doc_start in range(len(doc_words)):
            for item_start in range(len(item_words)):
                is_equal = [
                    a == b
                    for a, b in zip(doc_words[doc_start:], item_words[item_start:])
                ]
                length = [*is_equal, False].index(False)
                extends_left = (
                    doc_start
                    and item_start
                    and doc_words[doc_start - 1] == item_words[item_start - 1]
                )
                if (
                    length >= min(min_match_length, len(item_words))
                    and not extends_left
                ):
                    matches.append((doc_start, length, item_id, item_start))
    return sorted(matches)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([SENTINEL, 1, 1, 1, 2, 2, 3]), max_size=80))
def test_suffixes_are_sorted_up_to_next_sentinel(symbols):
    symbols = [*symbols, SENTINEL]
    starts = [n for n, symbol in enumerate(symbols) if symbol != SENTINEL]
    expected = sorted(starts, key=lambda n: symbols[n : symbols.index(SENTINEL, n)])
    assert SuffixArray.build(np.array(symbols)).suffixes.tolist() == expected


@pytest.mark.parametrize("bytes_per_pass", [2**20, 150])
def test_matches_equal_brute_force(spark, bytes_per_pass):
    rng = random.Random(0)

    def generate_text(count: int) -> str:
        return "".join(rng.choice(["a ", "A, ", "b\n", "é-"]) for _ in range(count))

    items = [
        (n, generate_text(size)) for n, size in zip(range(8, 14), [3, 4, 5, 9, 14, 20])
    ]
    items += [(1, "a " * 8), (1, "a " * 8), (1, "two words"), (2, None), (3, "?!")]
    texts = [
        *(generate_text(n) for n in range(40)),
        "a " * 30,
        "a " * 30,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    benchmark_df = create_df(spark, BENCHMARK_ITEM_SCHEMA, items)
    rows = collect_dicts(
        with_benchmark_matches(docs_df, benchmark_df, 5, bytes_per_pass=bytes_per_pass)
    )

    assert len(rows) == len(texts) and preserves_passthrough_columns(rows)
    for row in rows:
        expected = find_longest_matches(row["text"], set(items), 5)
        matched_positions = {
            n for start, length, *_ in expected for n in range(start, start + length)
        }
        assert [tuple(match.values()) for match in row["matches"]] == expected
        assert (row["n_words"], row["n_hit"]) == (
            len(tokenize_words(row["text"])),
            len(matched_positions),
        )
        assert row["item_ids"] == sorted({match[2] for match in expected})
        assert row["contaminated"] == bool(matched_positions)


def test_locates_matches_and_drops_contaminated_documents(spark):
    item_words = random_words(30, 1)
    benchmark_df = create_df(
        spark, BENCHMARK_ITEM_SCHEMA, [(4, " ".join(item_words)), (None, "no id")]
    )
    long_text = f"{random_text(400_000, 2)} {' '.join(item_words[5:25]).upper()}"
    texts = [
        " ".join(item_words[:9]),
        " ".join(item_words[:10]),
        long_text,
        None,
        "it has no id",
    ]
    docs_df = documents(spark, enumerate(texts))

    longest_matches_df = longest_match_per_item(
        with_benchmark_matches(docs_df, benchmark_df)
    )
    assert collect_sorted_tuples(longest_matches_df) == [
        (None, 1, 2, 4, 2, 0),
        ("4", 2, 20, 2, 400_000, 5),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(0,), (3,)]


def test_empty_inputs_produce_no_matches(spark):
    docs_df = documents(spark, [(1, "some text")])
    benchmark_df = create_df(spark, BENCHMARK_ITEM_SCHEMA, [(1, "some")])
    unmatched_df = with_benchmark_matches(
        docs_df, create_df(spark, BENCHMARK_ITEM_SCHEMA, [])
    )
    assert collect_sorted_tuples(unmatched_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
    assert (
        collect_dicts(with_benchmark_matches(documents(spark, []), benchmark_df)) == []
    )
