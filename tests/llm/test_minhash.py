"""Tests for near-duplicate detection, the Hamming index and connected components vs brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from tallybook.llm import groups
from tallybook.llm.components import connected_components
from tallybook.llm.minhash import (
    HammingIndex,
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tallybook.llm.texts import TextBlock
from tests.frames import collect_dicts, create_df, collect_sorted_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    preserves_passthrough_columns,
    random_text,
    random_words,
)


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}


def edited(words: list[str], num_edits: int, seed: int) -> str:
    words = list(words)
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    for position, word in zip(positions, random_words(num_edits, 1000 + seed)):
        words[position] = word
    return " ".join(words)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_probes_cover_all_error_patterns_within_radius(chunk_errors):
    index = HammingIndex(length=14, radius=5, chunk_errors=chunk_errors)
    for errors in map(set, combinations(range(14), 5)):
        assert any(errors.isdisjoint(probe) for probe in index.probes)


def test_signature_distances_at_threshold_follow_binomial_distribution():
    config = MinHashConfig(shingle_words=1, percent=85)
    texts = [
        " ".join(f"w{pair}x{n}" for n in range(shift, shift + 185))
        for pair in range(400)
        for shift in (0, 15)
    ]
    signatures = (
        config.sketches(TextBlock.of(texts)).field("signature").flatten().to_numpy()
    )
    pairs = signatures.reshape(400, 2, config.n_hashes)
    distances = np.sum(pairs[:, 0] != pairs[:, 1], axis=1)
    assert distances.mean() == pytest.approx(96 * 0.15, rel=0.05)
    assert distances.var() == pytest.approx(96 * 0.15 * 0.85, rel=0.25)
    assert distances.max() <= config.index.radius


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 500)),
        (500, 499),
    ]
    edges += [tuple(rng.sample(range(100, 200), 2)) for _ in range(60)]
    result_df = connected_components(
        create_df(spark, "a long, b long", [*edges, (900, 900)])
    )
    assert collect_sorted_tuples(result_df) == sorted(
        components({n for edge in edges for n in edge}, edges).items()
    )


def test_clusters_match_brute_force_across_tiles(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(groups, "BLOCK_MEMBERS", 16)
    base_words = random_words(150, 1)
    window_words = random_words(400, 2)
    texts = [edited(base_words, seed % 7, seed) for seed in range(90)]
    texts += [
        " ".join(window_words[start : start + 187]) for start in (0, 15, 30, 45, 61, 76)
    ]
    texts += [
        random_text(60, 3) + " " + random_text(20, 100 + seed) for seed in range(30)
    ]
    texts += [
        random_text(40_000, 4),
        random_text(40_000, 4) + " end",
        "two WORDS",
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)

    sets = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 185 * len(sets[a] & sets[b]) >= 85 * (len(sets[a]) + len(sets[b]))
    ]
    cluster_ids = components(range(len(sets)), edges)
    result_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), MinHashConfig(3, 85)
    )
    assert collect_sorted_tuples(result_df) == [
        (n, len(sets[n]), min_id, n == min_id) for n, min_id in cluster_ids.items()
    ]


def create_single_group_df(spark, signatures: list[list[int]]):
    rows = [(0, n, signature, 1, -n) for n, signature in enumerate(signatures)]
    schema = (
        "group long, id long, payload array<smallint>, weight long, centrality long"
    )
    return create_df(spark, schema, rows)


def test_hub_pruning_links_large_clusters_in_one_bucket_without_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "BLOCK_MEMBERS", 16)
    signatures = [[cluster] * 11 + [n] for cluster in range(3) for n in range(200)]
    nodes_df = create_single_group_df(spark, signatures)
    hub_edges_df, unresolved_df = groups.prune_by_hub_distance(
        nodes_df, nodes_df, HammingIndex(12, radius=2)
    )
    assert collect_sorted_tuples(hub_edges_df) == [
        (n, n - n % 200) for n in range(600) if n % 200
    ]
    assert unresolved_df.where("open").isEmpty()


def test_hub_pruning_preserves_connectivity_at_boundaries_and_between_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(groups, "BLOCK_MEMBERS", 16)
    signatures = [[cluster] * 11 + [n] for cluster in range(4) for n in range(30)]
    # Add two chains of maximum-distance edges starting at the first cluster; one has a gap.
    signatures += [[1] * count + [0] * (12 - count) for count in (2, 4, 6, 8, 10)]
    signatures += [[2] * count + [0] * (12 - count) for count in (2, 4, 7, 9)]
    ids = range(len(signatures))
    distances = (np.array(signatures)[:, None] != np.array(signatures)).sum(axis=2)
    expected = components(
        ids, [pair for pair in combinations(ids, 2) if distances[pair] <= 2]
    )
    assert set(expected.values()) == {0, 60, 90}

    nodes_df = create_single_group_df(spark, signatures)
    edges_df = groups.find_spanning_edges(
        nodes_df, nodes_df, HammingIndex(12, radius=2)
    )
    assert components(ids, collect_sorted_tuples(edges_df)) == expected


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text_a, text_b, text_c = (random_text(100, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (5, text_b),
        (6, text_b + " more"),
        (None, text_a),
        (None, text_c),
    ]
    rows += [(None, text_c), (None, text_c + " more"), (7, None), (8, ""), (8, "")]
    deduplicated = collect_dicts(drop_near_duplicates(documents(spark, rows)))
    assert len(deduplicated) == 5 and preserves_passthrough_columns(deduplicated)
    actual = {(row["doc_id"], row["text"]) for row in deduplicated}
    expected_with_ids = {(5, text_a), (5, text_b), (7, None), (8, "")}
    assert actual in [
        expected_with_ids | {(None, text)} for text in (text_c, text_c + " more")
    ]


def test_null_id_row_links_documents_transitively(spark):
    words = random_words(217, 2)
    texts = [" ".join(words[start : start + 187]) for start in (0, 15, 30)]
    rows = [*zip([1, None, 2], texts), (None, "on its own")]
    assert collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, rows), MinHashConfig(3, 85))
    ) == [
        (None, 1, None, False),
        (None, 185, 1, False),
        (1, 185, 1, True),
        (2, 185, 1, False),
    ]
