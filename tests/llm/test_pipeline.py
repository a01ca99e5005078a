"""End-to-end tests for the corpus pipeline on a small synthetic corpus with known edge cases."""

import corpus_pipeline
from tests.frames import collect_by_key, collect_dicts, create_df
from tests.llm.samples import random_text

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_corpus(spark, corpus_dir, texts: dict, benchmark_items: list) -> str:
    rows = [(n, text, "en", None, len(text or ""), "own") for n, text in texts.items()]
    create_df(spark, DOCUMENT_SCHEMA, rows + rows[:1]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, library_tokenizer):
    clean_texts = {n: random_text(120, n) for n in range(10)}
    passage = random_text(80, 100)
    question = random_text(15, 101)
    texts = clean_texts | {
        20: None,
        21: "12345 !!!",
        22: clean_texts[1] + " and more",
        23: f"{random_text(100, 23)} {passage}",
        24: f"{random_text(100, 24)} {passage} {random_text(100, 25)}",
        25: f"{random_text(100, 26)} {question}",
        26: f"{random_text(60, 27)} {random_text(400, 28)} {random_text(60, 27)} {random_text(60, 29)}",
        27: f"{random_text(60, 27)} {random_text(60, 29)}",
    }
    corpus_dir = write_corpus(spark, tmp_path, texts, [(1, question)])
    rows = collect_by_key(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    output_texts = {
        n: library_tokenizer.decode(row["token_ids"]) for n, row in rows.items()
    }

    shortened = output_texts.pop(24)
    assert output_texts == {n: texts[n] for n in [*clean_texts, 23, 26]}
    assert shortened.startswith(random_text(100, 24)) and shortened.endswith(
        random_text(100, 25)
    )
    assert len(shortened.split()) < 225 and rows[24]["n_chars"] == len(shortened)
    assert all(row["round_trips"] and row["score"] == "own" for row in rows.values())


def test_pipeline_handles_empty_tables(spark, tmp_path, tokenizer):
    assert (
        collect_dicts(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])))
        == []
    )
