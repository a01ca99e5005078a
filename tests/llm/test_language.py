"""Tests for language identification, using three synthetic languages."""

import math

import numpy as np
import pytest

from tallybook.llm.language import (
    SpectrumKernel,
    drop_unidentified_languages,
    fit_language_model,
    with_language,
)
from tallybook.llm.texts import TextBlock
from tests.frames import collect_dicts, create_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_passthrough_columns,
    random_words,
)

ALPHABETS = {"aa": "aeistnrlk", "bb": "aeoutmrdp", "cc": "абвгдеиор"}
LABELLED_TEXT_SCHEMA = "text string, lang string"


def random_text_in_language(lang: str, count: int, seed: int) -> str:
    return " ".join(random_words(count, seed, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    sample_sizes = {"aa": 300, "bb": 20, "cc": 5}
    rows = [
        (random_text_in_language(lang, 60, n), lang)
        for lang, size in sample_sizes.items()
        for n in range(size)
    ]
    rows += [(None, "aa"), ("123", "dd"), ("no label", None), *[rows[0]] * 100]
    return fit_language_model(
        create_df(spark, LABELLED_TEXT_SCHEMA, rows), max_passages=120, n_landmarks=24
    )


def test_kernel_equals_cosine_similarity_of_ngram_sets():
    texts = ["Banana", "bandana band", "xyz"]
    ngram_sets = [
        {
            f" {text.lower()}   "[n : n + size]
            for n in range(len(text) + 1)
            for size in (1, 2, 3)
        }
        for text in texts
    ]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngram_sets]
        for a in ngram_sets
    ]
    [(presence, scale)] = SpectrumKernel(hash_bits=20).presence(TextBlock.of(texts))
    assert (presence * scale) @ (presence * scale).T == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_classifies_unseen_documents_using_full_text(spark, model):
    cases = [
        (lang, random_text_in_language(lang, 15, 1000 + n))
        for lang in ALPHABETS
        for n in range(20)
    ]
    cases.append(
        (
            "bb",
            random_text_in_language("aa", 2000, 1)
            + " "
            + random_text_in_language("bb", 100_000, 2),
        )
    )
    docs_df = documents(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    assert model.languages == tuple(ALPHABETS)
    assert collect_sorted_tuples(
        with_language(docs_df, model), "doc_id", "lang_pred"
    ) == [(n, lang) for n, (lang, _) in enumerate(cases)]


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    docs_df = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    rows = collect_dicts(with_language(docs_df, model))
    filtered_df = drop_unidentified_languages(docs_df, model)
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and preserves_passthrough_columns(rows)
    for row in rows:
        assert (row["lang_pred"] != "und") == any(map(str.isalpha, row["text"] or ""))
        assert 0 <= row["score"] <= 1
    assert filtered_df.columns == docs_df.columns
    expected_rows = [
        r for r in rows if r["familiarity"] >= (0.4 if r["score"] >= 0.5 else 0.8)
    ]
    assert collect_sorted_tuples(filtered_df, "text") == sorted(
        (r["text"],) for r in expected_rows
    )


def test_keeps_mixed_language_texts_and_drops_unknown_scripts(spark, model):
    mixed_text = " ".join(
        random_text_in_language(lang, 500 if lang == "cc" else 900, 7)
        for lang in ALPHABETS
    )
    greek_texts = [" ".join(random_words(2 + n, n, "αβγδεζηθικλμ")) for n in range(30)]
    docs_df = documents(
        spark,
        enumerate([mixed_text, random_text_in_language("aa", 8, 1), *greek_texts]),
    )
    assert with_language(docs_df, model).where("doc_id = 0").first()["score"] < 0.5
    filtered_df = drop_unidentified_languages(docs_df, model)
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(0,), (1,)]
    assert (
        filtered_df._jdf.queryExecution().executedPlan().toString().count("by_blocks(")
        == 1
    )


def test_handles_empty_inputs(spark, model):
    untrained_model = fit_language_model(create_df(spark, LABELLED_TEXT_SCHEMA, []))
    docs_df = documents(spark, [(1, "word")])
    assert collect_sorted_tuples(
        with_language(docs_df, untrained_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert drop_unidentified_languages(docs_df, untrained_model).count() == 1
    assert collect_dicts(with_language(documents(spark, []), model)) == []
