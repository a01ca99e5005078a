"""Tests for pairwise quality ranking. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from tallybook.llm import quality
from tallybook.llm.texts import TextBlock
from tests.frames import collect_by_key, collect_dicts, create_df, collect_sorted_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, documents, random_text, random_words

LABEL_SCHEMA = "doc_id long, quality int"
TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(text.split()[:2] * 40),
]


def fit_quality_ranking(corpus_df, labels_df):
    ranker = quality.fit_ranker(corpus_df, quality.preferences_from_labels(labels_df))
    strengths_df = ranker.strengths(corpus_df)
    quantiles = quality.StrengthQuantiles.of(strengths_df, labels_df)
    return strengths_df, quantiles, quantiles.quantile(quantiles.best_share())


def test_fit_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.5, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))
    # Compare every row against the same baseline: a final all-zero row.
    offsets = np.append(3 * np.arange(20_001), 60_000)
    features = quality.Features(np.tile(range(3), 20_000), differences.ravel(), offsets)
    winners, losers = np.where([first_wins, ~first_wins], np.arange(20_000), 20_000)
    ranker = quality.Ranker.fit(features, winners, losers, 1e-6)
    assert ranker.weights[:3] == pytest.approx(weights, abs=0.06)


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, random_text(50_000, 1), None]
    batched = quality.Features.of(TextBlock.of(texts)).to_arrow().to_pylist()
    unbatched = [
        quality.Features.of(TextBlock.of([text])).to_arrow()[0].as_py()
        for text in texts
    ]
    assert batched == unbatched and max(map(len, batched)) <= quality.N_FEATURES


def test_preference_pairs_rank_positives_over_negatives_and_scale_linearly(spark):
    rows = [(n, int(n % 4 > 0)) for n in range(1000)]
    rows += [(1, 1), (2, 0), (2000, None), (None, 1)]
    pairs = collect_sorted_tuples(
        quality.preferences_from_labels(create_df(spark, LABEL_SCHEMA, rows), rivals=2)
    )
    assert {winner for winner, _ in pairs} == {
        n for n in range(1000) if n % 4 and n != 2
    }
    assert {loser for _, loser in pairs} == set(range(0, 1000, 4))
    assert len(pairs) <= 2 * 1000


def test_ranks_unlabelled_and_edge_case_documents(spark):
    texts = [
        (
            random_text(30 + n, n)
            if n % 4
            else TEXT_CORRUPTIONS[n % 3](random_text(30 + n, n))
        )
        for n in range(200)
    ]
    texts += [random_text(300, 1) + " " + TEXT_CORRUPTIONS[0](random_text(100_000, 2))]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    corpus_df = documents(spark, [*enumerate(texts), *edge_case_rows])
    labels_df = create_df(
        spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(200) if n % 5]
    )

    strengths_df, quantiles, threshold = fit_quality_ranking(corpus_df, labels_df)
    scored_df = quality.score_documents(strengths_df, threshold, pass_score=0.3)
    rows_by_id = collect_by_key(scored_df.where("doc_id IS NOT NULL"), "doc_id")
    assert [rows_by_id[n]["predicted"] for n in range(201)] == [
        int(n % 4 > 0) for n in range(201)
    ]
    scores = [
        score
        for (score,) in collect_sorted_tuples(
            scored_df.where("doc_id IS NULL"), "score"
        )
    ]
    assert (
        len(scores) == len(edge_case_rows)
        and scores[::2] == scores[1::2]
        and 0 <= scores[0] <= scores[-1] <= 1
    )

    median_split_df = quality.score_documents(strengths_df, quantiles.quantile(0.5))
    assert median_split_df.where("predicted = 1").count() == pytest.approx(
        strengths_df.count() / 2, abs=3
    )


def test_detects_prose_like_spam_by_vocabulary(spark):
    clean_words = random_words(500, 1)
    # Reversing preserves word lengths and letter frequencies, so only the vocabulary differs.
    spam_words = [word[::-1] for word in clean_words[:40]] + clean_words[40:]
    frequencies = [4] * 40 + [1] * 460
    texts = [
        " ".join(
            random.Random(n).choices(
                clean_words if n % 2 else spam_words, frequencies, k=100
            )
        )
        for n in range(400)
    ]
    labels_df = create_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(300)])
    strengths_df, _, threshold = fit_quality_ranking(
        documents(spark, enumerate(texts)), labels_df
    )
    held_out_df = quality.score_documents(strengths_df, threshold).where(
        "doc_id >= 300"
    )
    assert held_out_df.where("predicted = doc_id % 2").count() >= 98


def test_empty_labels_pass_all_documents_and_empty_corpus_returns_no_rows(spark):
    labels_df = create_df(spark, LABEL_SCHEMA, [])
    for rows in ([(1, "some text"), (2, None)], []):
        strengths_df, _, threshold = fit_quality_ranking(
            documents(spark, rows), labels_df
        )
        scored_df = quality.score_documents(strengths_df, threshold)
        assert [row["predicted"] for row in collect_dicts(scored_df)] == [1] * len(rows)
