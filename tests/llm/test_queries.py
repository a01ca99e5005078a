"""Tests for the built-in queries on the sample corpus."""

from hashlib import sha256

import pytest

from tallybook.llm import queries, queries_sql
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.frames import collect_dicts


def join_query_with_table(
    spark, corpus_dir, query, table: str, join_key: str = "doc_id"
) -> list[dict]:
    source_df = queries.read_table(spark, corpus_dir, table).drop("n_chars", "url")
    rows = collect_dicts(query(spark, corpus_dir).join(source_df, join_key))
    assert len(rows) == source_df.count()
    return rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicates", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, statement):
    result = query(spark, corpus_dir).drop("longest_match").toArrow()
    assert_matches_sql(result, connect_duckdb(corpus_dir), statement)


def test_tokens_match_reference_tokenizer(spark, corpus_dir, library_tokenizer):
    counts_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(queries.token_counts(spark, corpus_dir))
    }
    for row in join_query_with_table(
        spark, corpus_dir, queries.token_round_trips, "documents"
    ):
        token_ids = library_tokenizer.encode(row["text"]).ids
        count_row = counts_by_id[row["doc_id"]]
        assert row["n_tokens"] == count_row["n_tokens"] == len(token_ids)
        assert count_row["over_limit"] == (len(token_ids) > 512)
        assert (
            row["ids_sha256"]
            == sha256(",".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == sha256(row["text"].encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "table", "predicted", "actual"),
    [
        (queries.quality_scores, "labels", "predicted", "quality"),
        (queries.languages, "documents", "lang_pred", "lang"),
    ],
)
def test_held_out_accuracy(spark, corpus_dir, query, table, predicted, actual):
    held_out = [
        row
        for row in join_query_with_table(spark, corpus_dir, query, table)
        if row["held_out"]
    ]
    assert sum(row[predicted] == row[actual] for row in held_out) > 0.95 * len(held_out)


def test_page_texts_have_one_block_per_headline_and_paragraph(spark, corpus_dir):
    for row in join_query_with_table(
        spark, corpus_dir, queries.page_texts, "pages", "page_id"
    ):
        assert len(row["text"].split("\n\n")) == 1 + row["html"].count("<p>")
        assert row["n_chars"] == len(row["text"]) and "©" not in row["text"]
