"""Tests for BPE encoding, decoding and token counting, using `tokenizers` as the reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallybook.llm.bpe import ByteBpe, with_decoded_text, with_token_ids
from tallybook.llm.texts import TextBlock
from tallybook.llm.token_counts import count_tokens_in_chunks, with_token_counts
from tests.frames import collect_by_key, collect_dicts, create_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_passthrough_columns,
    random_text,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [
        *"' \n\tstremvld1!é日  😀",
        "  ",
        "'ll",
        "the",
        "aaa",
        "====",
        "<|endoftext|>",
        "<|",
    ]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=30).map("".join) | st.text(
    max_size=30
)


@settings(deadline=None, database=None, max_examples=200)
@given(texts=st.lists(TEXT_STRATEGY, max_size=8))
def test_encoding_matches_library_and_round_trips(tokenizer, library_tokenizer, texts):
    ids, offsets = tokenizer.encode(TextBlock.of(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert ids[start:end].tolist() == library_tokenizer.encode(text).ids
    assert tokenizer.decode(ids, offsets).to_pylist() == texts


def test_splits_inside_word_at_unmergeable_byte_pair(tokenizer):
    assert not any(b"qz" in token for token in tokenizer.tokens)
    assert tokenizer.certain_cuts(TextBlock.of(["theqzone"])).tolist() == [0, 4, 8]


def test_load_rejects_non_byte_level_tokenizer(tokenizer):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe.load("word_bpe_49k.json")


@pytest.mark.parametrize(("chunk", "overlap"), [(64, 1), (97, 70), (1000, 256)])
def test_chunked_counts_match_unchunked_counts(
    tokenizer, library_tokenizer, chunk, overlap
):
    unsplittable_texts = ["a" * 700, " " * 500 + "x", "=" * 400 + " the end", "é" * 333]
    mixed_text = "".join(filter(None, EDGE_CASE_TEXTS[:-1])) * 4
    for text in [
        *unsplittable_texts,
        mixed_text,
        "<|endoftext|>" * 50,
        random_text(80, 1) + "0" * 300 + mixed_text,
    ]:
        token_count = count_tokens_in_chunks(
            tokenizer, TextBlock.of([text]).data, chunk, overlap
        )
        assert token_count == len(library_tokenizer.encode(text).ids)


def test_encodes_and_counts_edge_case_rows(spark, tokenizer, library_tokenizer):
    texts = [*EDGE_CASE_TEXTS, random_text(30_000, 2), "word"]
    docs_df = documents(spark, [(None, text) for text in texts]).withColumn(
        "n_tokens", F.lit("old")
    )
    encoded_rows = collect_dicts(with_token_ids(docs_df, tokenizer, decode=True))
    count_rows = collect_dicts(with_token_counts(docs_df, tokenizer))

    assert len(encoded_rows) == len(count_rows) == len(texts)
    assert preserves_passthrough_columns(encoded_rows + count_rows)
    for row, count_row in zip(encoded_rows, count_rows):
        text = row["text"] or ""
        assert row["token_ids"] == library_tokenizer.encode(text).ids
        assert row["n_tokens"] == count_row["n_tokens"] == len(row["token_ids"])
        assert (row["decoded"], count_row["n_bytes"]) == (text, len(text.encode()))


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenizer):
    # The 0xFF byte is deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert (
        with_token_ids(invalid_df, tokenizer, decode=True).first()["decoded"] == "a�b"
    )


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, library_tokenizer):
    random_id_lists = np.random.default_rng(0).integers(0, 300, (20, 12)).tolist()
    id_lists = [None, [], [50256, 99999, 64], [64, None, 65], *random_id_lists]
    ids_df = create_df(spark, "n int, token_ids array<int>", list(enumerate(id_lists)))
    for n, row in collect_by_key(with_decoded_text(ids_df, tokenizer), "n").items():
        ids = [token_id for token_id in id_lists[n] or [] if token_id is not None]
        assert row["decoded"] == library_tokenizer.decode(
            ids, skip_special_tokens=False
        )


def test_empty_input_returns_no_rows(spark, tokenizer):
    empty_df = documents(spark, [])
    assert collect_dicts(with_token_ids(empty_df, tokenizer)) == []
    assert collect_dicts(with_token_counts(empty_df, tokenizer)) == []
